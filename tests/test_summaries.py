"""Sales summaries and audits of one small landing, with results worked out by hand."""

import datetime as dt

import pytest

from refinery.plans import entrypoints as E
from refinery.plans.schemas import ENTITIES, text_schema

D = dt.date
EARLY, LATE = (dt.datetime(2024, 2, day, 12, tzinfo=dt.timezone.utc) for day in (3, 5))

# Shop data made up for these tests.
LANDED = {
    "customers": [
        ("C1", "ana", "A@x.test", None, "lima", "usa", "2024-01-05", "30", EARLY),
        ("C2", "bo", " a@X.test", None, "lima", "U.S.A.", "2024-01-20", "40", EARLY),
        ("C3", "cy", "c@x.test", None, None, "peru", None, None, EARLY),
        ("C3", "cy", "c@x.test", None, None, "peru", None, None, EARLY),
    ],
    "products": [
        ("P1", "novel", "books", "5", "1", EARLY), ("P2", "ball", "toys", "2", "1", EARLY), ("P2", "zeppelin", "toys", "2", "1", LATE),
        ("P3", "cup", None, "3", "1", EARLY), ("P4", "pan", "kitchen", "N/A", "1", EARLY),
    ],
    "orders": [
        ("O1", "C1", "2024-01-31", "Shipped ", "upi", "bangalore", EARLY), ("O2", "C2", "2024-02-01", "cancelled", "cod", "lima", EARLY),
        ("O3", "C1", None, "shipped", "UPI", None, EARLY), ("O4", "C9", "2024-02-01", "shipped", "upi", None, EARLY),
    ],
    "order_items": [
        ("I1", "O1", "P1", "2", "5", EARLY), ("I2", "O1", "P2", "1", "3", EARLY), ("I3", "O2", "P1", "1", "4", LATE),
        ("I4", "O3", "P2", "5", "1", EARLY), ("I5", "O1", "P3", "1", "1", EARLY), ("I6", "O1", "P4", "1", "1", EARLY),
        ("I7", "O1", "P9", "1", "1", EARLY), ("I7", "O1", "P9", "1", "1", EARLY), ("I8", "O4", "P1", "1", "1", EARLY),
    ],
}

EXPECTED = {
    "monthly_sales": {(D(2024, 1, 1), 1, 3, 13.0), (D(2024, 2, 1), 1, 1, 4.0)},
    "sales_by_category": {("Books", 1, 2, 3, 14.0), ("Toys", 1, 2, 6, 8.0)},
    "sales_by_payment_method": {("UPI", 2, 8, 18.0), ("COD", 1, 1, 4.0)},
    "sales_by_status": {("shipped", 2, 8, 18.0), ("cancelled", 1, 1, 4.0)},
    "sales_by_shipping_city": {("Bengaluru", 1, 3, 13.0), ("Lima", 1, 1, 4.0), (None, 1, 5, 5.0)},
    "sales_by_country": {("USA", 2, 3, 9, 22.0)},
    "top_products_by_revenue": {(1, "P1", "Novel", "Books", 2, 3, 14.0), (2, "P2", "Ball", "Toys", 2, 6, 8.0)},
    "top_customers_by_spend": {
        (1, "C1", "Ana", 2, 8, 18.0, D(2024, 1, 31), D(2024, 1, 31)), (2, "C2", "Bo", 1, 1, 4.0, D(2024, 2, 1), D(2024, 2, 1)),
    },
    "signup_month_sales": {(D(2024, 1, 1), 2, 2, 3, 22.0), (None, 1, 0, 0, 0.0)},
    "landing_delay_profile": {(3, 2, 1, 3, 13.0), (4, 1, 1, 1, 4.0)},
    "order_lines_enriched": {
        ("I1", "O1", "P1", 2, 5.0, "C1", D(2024, 1, 31), "shipped", "UPI", "Bengaluru", "Novel", "Books", 10.0),
        ("I2", "O1", "P2", 1, 3.0, "C1", D(2024, 1, 31), "shipped", "UPI", "Bengaluru", "Ball", "Toys", 3.0),
        ("I3", "O2", "P1", 1, 4.0, "C2", D(2024, 2, 1), "cancelled", "COD", "Lima", "Novel", "Books", 4.0),
        ("I4", "O3", "P2", 5, 1.0, "C1", None, "shipped", "UPI", None, "Ball", "Toys", 5.0),
    },
    "conflicting_duplicates": {
        ("raw_customers", "C3", 2, 1, 1, False), ("raw_products", "P2", 2, 2, 2, True), ("raw_order_items", "I7", 2, 1, 1, False),
    },
    "shared_emails": {("a@x.test", 2, ("C1", "C2"))},
    "quarantine_summary": {
        ("bronze_orders", "invalid_customer_id", 1, 1, 1, 0), ("bronze_order_items", "invalid_order_id", 1, 1, 1, 0),
        ("bronze_order_items", "invalid_product_id", 4, 3, 3, 0),
    },
    "stage_row_counts": {("customers", 4, 3, 3), ("products", 5, 4, 2), ("orders", 4, 4, 3), ("order_items", 9, 8, 4)},
    "product_rejection_cascade": {("P3", 1, "no_category"), ("P4", 1, "bad_price"), ("P9", 2, "absent")},
    "rejection_summary_by_day": {
        (D(2024, 2, 3), "not_survivor", 1), (D(2024, 2, 3), "unknown_product", 3), (D(2024, 2, 3), "unknown_order", 1),
    },
}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    for entity, (table, fields, _) in ENTITIES.items():
        spark.createDataFrame(LANDED[entity], text_schema(fields)).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


def _rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect()), key=repr)


@pytest.mark.parametrize("name", EXPECTED)
def test_hand_worked_results(spark, landing, name):
    assert _rows(getattr(E, name)(spark, landing)) == sorted(EXPECTED[name], key=repr)


def test_column_profile(spark, landing):
    got = {row[:2]: row[2:] for row in _rows(E.column_null_profile(spark, landing))}
    assert got["raw_customers", "city"] == (4, 2, 0, 0, 0, 1)
    assert got["raw_customers", "email"] == (4, 0, 0, 0, 1, 3)
    assert got["raw_orders", "status"] == (4, 0, 0, 0, 1, 3)


def test_landing_days_are_those_of_utc(spark, landing):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    rows = _rows(E.rejection_summary_by_day(spark, landing))
    spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == sorted(EXPECTED["rejection_summary_by_day"], key=repr)
