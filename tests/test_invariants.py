"""Properties the tables must have whatever the data: keys, laws, stamps, determinism."""

import pytest
from pyspark.sql import functions as F

from refinery.plans import audits, entrypoints as E
from refinery.plans.retail import RetailModel


@pytest.fixture(scope="module")
def model(spark, data_root):
    return RetailModel.from_folder(spark, f"{data_root}/odd")


@pytest.mark.parametrize("table,key", [("silver_customers", "customer_id"), ("silver_products", "product_id"),
                                       ("silver_orders", "order_id"), ("silver_order_items", "order_item_id")])
def test_silver_keys_unique_and_present(model, table, key):
    df = model.table(table)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"),
                   F.count_if(F.col(key).isNull()).alias("nulls")).first()
    assert stats["n"] == stats["d"] and stats["nulls"] == 0


def test_silver_has_no_orphans(model):
    assert model.silver_orders.join(model.silver_customers, "customer_id", "left_anti").count() == 0
    items = model.silver_order_items
    assert items.join(model.silver_orders, "order_id", "left_anti").count() == 0
    assert items.join(model.silver_products, "product_id", "left_anti").count() == 0


def test_reconciliation_laws(model):
    r = audits.gold_reconciliation(model).first()
    assert r["lines_units"] == r["product_units"] == r["customer_units"] == r["daily_units"] + r["undated_units"]
    n_daily = model.gold_daily_sales.count()
    n_product = model.gold_product_sales.count()
    n_customer = model.gold_customer_sales.count()
    assert abs(r["product_revenue"] - r["lines_revenue"]) <= 0.005 * n_product + 0.01
    assert abs(r["customer_revenue"] - r["lines_revenue"]) <= 0.005 * n_customer + 0.01
    assert abs(r["daily_revenue"] - (r["lines_revenue"] - r["undated_revenue"])) <= 0.005 * n_daily + 0.01


def test_run_stamps_are_single_values(model):
    for table, col in [("bronze_orders", "ingestion_timestamp"), ("silver_orders", "silver_timestamp"),
                       ("silver_quarantine", "quarantine_timestamp"), ("gold_daily_sales", "gold_timestamp")]:
        df = model.table(table)
        assert df.agg(F.count_distinct(col)).first()[0] == 1
        assert df.filter(F.col(col).isNull()).count() == 0


def test_bronze_keeps_every_row_as_text(spark, data_root):
    path = f"{data_root}/odd"
    raw = spark.read.parquet(f"{path}/raw_orders.parquet")
    bronze = E.bronze_orders(spark, path)
    assert bronze.count() == raw.count()
    assert all(t == "string" for c, t in bronze.dtypes if c not in ("landed_at", "ingestion_timestamp"))
    cols = [c for c in raw.columns]
    assert bronze.select(*cols).exceptAll(raw.select(*cols)).count() == 0


def test_partitions_and_reruns_do_not_change_results(spark, data_root):
    path = f"{data_root}/odd"
    cols = ["order_date", "total_orders", "total_items_sold", "total_revenue"]
    first = sorted(E.gold_daily_sales(spark, path).select(*cols).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(E.gold_daily_sales(spark, path).select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second


def test_fates_agree_with_silver(model):
    for fate, table, key in [(audits.customer_fate, "silver_customers", "customer_id"),
                             (audits.product_fate, "silver_products", "product_id"),
                             (audits.order_fate, "silver_orders", "order_id"),
                             (audits.item_fate, "silver_order_items", "order_item_id")]:
        kept = fate(model).filter(F.col("fate") == "kept").select(key)
        assert kept.count() == model.table(table).count()
        assert kept.exceptAll(model.table(table).select(key)).count() == 0


def test_unsold_and_inactive_partition_silver(spark, data_root, model):
    path = f"{data_root}/odd"
    sold = E.gold_product_sales(spark, path).select("product_id")
    unsold = E.unsold_products(spark, path).select("product_id")
    assert sold.unionByName(unsold).exceptAll(model.silver_products.select("product_id")).count() == 0
    assert sold.count() + unsold.count() == model.silver_products.count()
    buyers = E.gold_customer_sales(spark, path).select("customer_id")
    inactive = E.inactive_customers(spark, path).select("customer_id")
    assert buyers.count() + inactive.count() == model.silver_customers.count()
    assert buyers.join(inactive, "customer_id").count() == 0


@pytest.mark.parametrize("approx,exact,key,units", [
    ("approx_daily_sales", "gold_daily_sales", "order_date", "total_items_sold"),
    ("approx_product_sales", "gold_product_sales", "product_id", "total_quantity_sold"),
])
def test_approximate_counts_within_tolerance(spark, data_root, approx, exact, key, units):
    path = f"{data_root}/odd"
    a = {r[key]: r for r in getattr(E, approx)(spark, path).collect()}
    e = {r[key]: r for r in getattr(E, exact)(spark, path).collect()}
    assert set(a) == set(e)
    for k, row in e.items():
        est, true = a[k]["total_orders"], row["total_orders"]
        assert abs(est - true) <= (2 if true < 100 else 0.05 * true)
        assert a[k]["total_revenue"] == row["total_revenue"]
        assert a[k][units] == row[units]
