"""Sales as known at each month's close, against a rebuild from the rows landed by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.plans import gold
from refinery.plans.restatements import monthly_close_restatements, sales_at_close
from refinery.plans.retail import RetailModel, read_landed_tables
from refinery.plans.schemas import ENTITIES, text_schema

UTC = dt.timezone.utc


def _rebuilt(landed, month):
    """The month's row from a model that holds only what had landed when it closed."""
    close = F.lit(str(month)).cast("date") + F.expr("INTERVAL 1 MONTH")
    model = RetailModel.from_landed({e: df.filter(F.col("landed_at") < close) for e, df in landed.items()})
    return gold.monthly_sales(model.silver_orders, model.silver_order_items).filter(F.col("order_month") == str(month))


def _at_close(landed):
    return {r["order_month"]: tuple(r)[1:] for r in sales_at_close(*(landed[e] for e in ("customers", "products", "orders", "order_items"))).collect()}


def _landed(spark, **rows):
    return {e: spark.createDataFrame(rows[e], text_schema(fields)) for e, (_, fields, _) in ENTITIES.items()}


@pytest.mark.parametrize("time_zone", ["UTC", "America/Lima"])
def test_late_copies_lines_and_parents_restate_a_month(spark, time_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", time_zone)
    jan, feb, mar = (dt.datetime(2024, m, 10, tzinfo=UTC) for m in (1, 2, 3))
    first_of_february = dt.datetime(2024, 2, 1, tzinfo=UTC)
    landed = _landed(
        spark,
        customers=[("C1", *[None] * 7, jan), ("C2", *[None] * 7, feb)],
        products=[("P1", "Mug", "Home", "5", "1", jan), ("P2", "Ball", "Toys", "5", "1", feb), ("P1", "Cup", None, "5", "1", mar)],
        orders=[
            ("O1", "C1", "2024-01-05", None, None, None, jan), ("O2", "C2", "2024-01-06", None, None, None, jan),
            ("O3", "C1", "2024-02-01", None, None, None, jan), ("O3", "C1", "2024-01-31", None, None, None, feb),
            ("O4", "C1", "2024-01-07", None, None, None, first_of_february),
        ],
        order_items=[
            ("I1", "O1", "P1", "2", "5", jan), ("I1", "O1", "P1", "1", "5", feb), ("I2", "O1", "P2", "1", "7", jan),
            ("I3", "O2", "P1", "1", "9", jan), ("I4", "O3", "P1", "1", "3", jan), ("I5", "O4", "P1", "1", "1", jan),
        ],
    )
    # In January only O1 with its first line counts: O2's customer, P2 and O4 came later.
    # O3 moves from February to January before February closes, so neither month has it.
    got = _at_close(landed)
    spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {dt.date(2024, 1, 1): (1, 2, 10.0)}


def test_every_month_equals_a_rebuild_at_its_close(spark, data_root):
    landed = {e: df.cache() for e, df in read_landed_tables(spark, f"{data_root}/odd").items()}
    got = _at_close(landed)
    for month in sorted(got)[:: max(1, len(got) // 6)]:
        (row,) = _rebuilt(landed, month).collect()
        assert got[month] == pytest.approx(tuple(row)[1:])


def test_months_known_on_one_side_only_get_zeros(spark):
    def months(*rows):
        return spark.createDataFrame(rows, "order_month date, total_orders long, total_items_sold long, total_revenue double")

    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    got = monthly_close_restatements(months((jan, 2, 3, 4.5), (feb, 1, 1, 1.0)), months((feb, 2, 2, 2.5), (mar, 3, 3, 3.0)))
    assert {tuple(r) for r in got.collect()} == {(jan, 2, 4.5, 0, 0.0), (feb, 1, 1.0, 2, 2.5), (mar, 0, 0.0, 3, 3.0)}
