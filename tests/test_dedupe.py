"""Survivor choice: deterministic, before validation, and the same in both operators."""

import datetime as dt

from pyspark.sql import functions as F

from refinery.operators.dedupe import dedupe_by_key, mark_survivors
from refinery.plans import silver

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
SCHEMA = "product_id string, product_name string, category string, price string, stock_quantity string, landed_at timestamp"


def _products(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_bad_copy_that_wins_loses_the_id(spark):
    # "Alpha" sorts before "beta", so the copy without a price wins and the id is lost.
    rows = [("P1", "Alpha", "Books", "N/A", "1", T0), ("P1", "beta", "Books", "9.99", "1", T1),
            ("P2", "gamma", "Toys", "5", "1", T0)]
    out = silver.silver_products(silver.dedupe_products(_products(spark, rows)).transform(lambda d: d))
    assert [r.product_id for r in out.collect()] == ["P2"]


def test_nulls_sort_last_and_code_point_order(spark):
    rows = [("P1", None, "Books", "1", "1", T0), ("P1", "b", "Books", "2", "1", T0),
            ("P1", "B", "Books", "3", "1", T0), ("P1", "é", "Books", "4", "1", T0)]
    out = silver.dedupe_products(_products(spark, rows)).collect()
    assert [r.price for r in out] == ["3"]


def test_null_ids_are_dropped_and_never_survive(spark):
    rows = [(None, "a", "Books", "1", "1", T0), (None, "a", "Books", "1", "1", T0)]
    df = _products(spark, rows)
    assert silver.dedupe_products(df).count() == 0
    marked = mark_survivors(df, ["product_id"], silver.product_survivor_order(), "s")
    assert marked.filter("s").count() == 0 and marked.count() == 2


def test_mark_survivors_flags_exactly_the_deduped_rows(spark):
    # Many exact copies of one hot id spread over several input partitions.
    hot = [("P9", "x", "Books", "1", "1", T0)] * 500
    rows = hot + [("P9", "a", "Books", "2", "1", T1)] + [(f"Q{i}", "n", "Toys", str(i), "1", T0)
                                                         for i in range(50)]
    df = _products(spark, rows).repartition(7)
    order = silver.product_survivor_order()
    marked = mark_survivors(df, ["product_id"], order, "s")
    assert marked.count() == len(rows)
    kept = marked.filter("s").drop("s")
    assert kept.count() == 51
    assert kept.exceptAll(dedupe_by_key(df, ["product_id"], order)).count() == 0
    assert kept.filter(F.col("product_id") == "P9").first().product_name == "a"


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(f"P{i % 13}", f"n{i % 5}", "Books", str(i), "1", T0) for i in range(300)]
    df = _products(spark, rows)
    order = silver.product_survivor_order()
    a = dedupe_by_key(df.repartition(1), ["product_id"], order)
    b = dedupe_by_key(df.repartition(9), ["product_id"], order)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_marking_reads_the_input_once(spark, data_root):
    items = spark.read.parquet(f"{data_root}/sf0.001/raw_order_items.parquet")
    marked = mark_survivors(items, ["order_item_id"], ["order_id", "quantity"])
    plan = marked._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1
