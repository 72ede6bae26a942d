"""Generic operators on small hand-built tables."""

import datetime as dt

from refinery.operators import aggregates as A
from refinery.operators import quality as Q
from refinery.session import cluster_conf

LINES = [
    ("O1", "P1", 2, 1.25, dt.date(2024, 1, 1)),
    ("O1", "P2", 1, 0.10, dt.date(2024, 1, 1)),
    ("O2", "P1", 3, 2.00, None),
    ("O3", "P1", 1, 0.005, dt.date(2024, 1, 3)),
]
SCHEMA = "order_id string, product_id string, quantity int, unit_price double, order_date date"


def test_sales_building_blocks(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    units = {r.product_id: r.total_quantity for r in A.sum_quantity(df, ["product_id"]).collect()}
    orders = {r.product_id: r.total_orders for r in A.count_distinct_orders(df, ["product_id"]).collect()}
    revenue = {r.product_id: r.total_revenue for r in A.sum_revenue(df, ["product_id"]).collect()}
    dates = {r.product_id: (r.first_order_date, r.last_order_date)
             for r in A.first_last_date(df, ["product_id"]).collect()}
    assert units == {"P1": 6, "P2": 1}
    assert orders == {"P1": 3, "P2": 1}
    assert revenue == {"P1": 8.51, "P2": 0.1}  # 2.5 + 6.0 + 0.005, rounded once at the end
    assert dates == {"P1": (dt.date(2024, 1, 1), dt.date(2024, 1, 3)), "P2": (dt.date(2024, 1, 1),) * 2}
    per_order = A.order_line_totals(df, by=("product_id",))
    measures = {r.product_id: (r.total_orders, r.total_items_sold, r.total_revenue)
                for r in A.sales_measures(per_order, ["product_id"]).collect()}
    assert measures == {"P1": (3, 6, 8.51), "P2": (1, 1, 0.1)}


def test_row_filters_and_layer_summary(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("b", 0, "y"), ("c", None, ""), (None, 5, None)], "k string, n int, c string")
    assert [r.k for r in Q.require_positive(df, "n").collect()] == ["a", None]
    assert [r.k for r in Q.require_not_blank(df, "c").collect()] == ["a", "b"]
    assert [r.k for r in Q.require_not_null(df, "k", "n").collect()] == ["a", "b"]
    summary = {r.table_name: r.n_rows for r in A.layer_summary(spark, {"all": df, "some": df.limit(1)}).collect()}
    assert summary == {"all": 4, "some": 1}


def test_orphans_with_and_without_null_keys(spark):
    child = spark.createDataFrame([("1", "A"), ("2", None), ("3", "Z")], "id string, k string")
    parent = spark.createDataFrame([("A",)], "k string")
    assert sorted(r.id for r in Q.find_orphans(child, parent, "k", include_null=True).collect()) == ["2", "3"]
    assert [r.id for r in Q.find_orphans(child, parent, "k", include_null=False).collect()] == ["3"]
    assert [r.id for r in Q.enforce_foreign_key(child, parent, "k").collect()] == ["1"]


def test_cluster_sizing_grows_with_the_input():
    small, large = cluster_conf(10 * 2**30), cluster_conf(100 * 2**40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (512 * 2**20)
    assert int(cluster_conf(20 * 2**40)["spark.sql.shuffle.partitions"]) == 20 * 2**40 // (512 * 2**20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
