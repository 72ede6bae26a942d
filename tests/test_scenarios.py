"""Hand-built landings, one per semantic rule of the pipeline that is easy to get wrong."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from refinery.plans.retail import RetailModel
from refinery.plans.schemas import ENTITIES, text_schema
from refinery.sources.files import csv_ingest

T = dt.datetime(2024, 3, 1, 8, tzinfo=dt.timezone.utc)

# Invented shop data for these tests only.
CUSTOMERS = [
    ("C1", "ana", "a@x", "unknown", "lima", "peru", "2024-01-05", "30", T),
    ("C2", "bo", "b@x", " unknown", "N/A", "usa", None, "150", T),
]
PRODUCTS = [
    ("P1", "lamp", "home", "$5", "1", T),
    ("P2", "book", "books", "N/A", "1", T),      # no price: dropped, its lines become orphans
    ("P3", "unsold", "toys", "2.00", "1", T),     # never sold: no gold row
]
ORDERS = [
    ("O1", "C1", "2024-02-01", "Cancelled", "cod", "bangalore", T),
    ("O2", "C1", None, "shipped", "upi", None, T),            # undated
    ("O3", None, "2024-02-02", "shipped", "upi", None, T),     # no customer: logged
    ("O4", "C9", "2024-02-02", "shipped", "upi", None, T),     # unknown customer: logged
    ("O4", "C9", "2024-02-02", "shipped", "upi", None, T),     # repeated: logged again
]
ITEMS = [
    ("I1", "O1", "P1", "2", "$5", T),     # charged price keeps its $: dropped, not logged
    ("I2", "O1", "P1", "3", "0", T),      # zero charged price is kept
    ("I3", "O2", "P1", "1", "10.00", T),  # undated order: counts outside the daily table
    ("I4", "O1", "P2", "1", "4.00", T),   # product dropped for its price: logged
    ("I5", None, "P1", "1", "4.00", T),   # no order id: not logged for that key
    ("I6", "O4", "P1", "1", "4.00", T),   # order not in silver: logged
    ("I6", "O4", "P1", "1", "4.00", T),   # repeated: logged again, one survivor
    (None, "O9", "P1", "1", "4.00", T),   # no line id, unknown order: logged with NULL record_id
    ("I7", "O1", "P1", "-1", "4.00", T),  # bad quantity: dropped, logged nowhere
]


@pytest.fixture(scope="module")
def model(spark):
    def frame(entity, rows):
        return spark.createDataFrame(rows, text_schema(ENTITIES[entity][1]))

    landed = {"customers": frame("customers", CUSTOMERS), "products": frame("products", PRODUCTS),
              "orders": frame("orders", ORDERS), "order_items": frame("order_items", ITEMS)}
    return RetailModel.from_landed(landed, as_of=dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc))


def _ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_quarantine_logs_key_failures_only_and_before_dedup(model):
    q = model.silver_quarantine
    rows = sorted((r.rejection_reason, r.record_id or "", r.related_id or "") for r in q.collect())
    assert rows == sorted([
        ("invalid_customer_id", "O3", ""), ("invalid_customer_id", "O4", "C9"),
        ("invalid_customer_id", "O4", "C9"),
        ("invalid_order_id", "I6", "O4"), ("invalid_order_id", "I6", "O4"), ("invalid_order_id", "", "O9"),
        ("invalid_product_id", "I4", "P2"),
    ])


def test_lines_need_silver_parents_and_usable_values(model):
    assert _ids(model.silver_order_items, "order_item_id") == ["I2", "I3"]
    assert _ids(model.silver_products, "product_id") == ["P1", "P3"]
    assert _ids(model.silver_orders, "order_id") == ["O1", "O2"]
    price = {r.product_id: r.price for r in model.silver_products.collect()}
    assert price["P1"] == 5.0  # the catalogue price drops its $


def test_revenue_ignores_status_and_daily_leaves_undated_orders_out(model):
    daily = model.gold_daily_sales.collect()
    assert [(r.order_date, r.total_orders, r.total_items_sold, r.total_revenue) for r in daily] == [
        (dt.date(2024, 2, 1), 1, 3, 0.0)]
    product = {r.product_id: r for r in model.gold_product_sales.collect()}
    assert set(product) == {"P1"}  # the unsold product has no row
    assert (product["P1"].total_orders, product["P1"].total_quantity_sold, product["P1"].total_revenue) == \
        (2, 4, 10.0)
    customer = model.gold_customer_sales.collect()
    assert [(r.customer_id, r.total_orders, r.total_spent, r.first_order_date, r.last_order_date)
            for r in customer] == [("C1", 2, 10.0, dt.date(2024, 2, 1), dt.date(2024, 2, 1))]


def test_rules_apply_to_their_own_columns(model):
    c = {r.customer_id: r for r in model.silver_customers.collect()}
    assert c["C1"].phone is None and c["C2"].phone == " unknown"
    assert c["C2"].city is None and c["C1"].city == "Lima"
    assert c["C2"].age is None and c["C2"].country == "USA"
    o = {r.order_id: r for r in model.silver_orders.collect()}
    assert o["O1"].shipping_city == "Bengaluru" and o["O1"].status == "cancelled"
    assert o["O1"].payment_method == "COD"


def test_text_schema_keeps_leading_zeros_that_inference_loses(spark):
    path = tempfile.mkdtemp(prefix="refinery-zeros-") + "/c.csv"
    with open(path, "w") as f:
        f.write("customer_id,phone\nC1,0044123\nC2,0099\n")
    text = csv_ingest(spark, path, schema="customer_id string, phone string")
    inferred = csv_ingest(spark, path, infer=True)
    assert _ids(text, "phone") == ["0044123", "0099"]
    assert dict(inferred.dtypes)["phone"] != "string"
    assert inferred.filter(F.col("phone").cast("string").startswith("0")).count() == 0
