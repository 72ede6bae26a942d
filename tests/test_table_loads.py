"""Load jobs: each writes its table and parents, replaces old contents and reports its rows."""

import uuid

import pytest

from refinery.plans import entrypoints, table_loads


def _schema():
    return f"t_load_{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("table", ["bronze_orders", "silver_order_items", "silver_quarantine", "gold_daily_sales"])
def test_load_stores_what_the_query_computes(spark, data_root, table):
    schema = _schema()
    stored = getattr(table_loads, table)(spark, f"{data_root}/odd", schema)
    columns = [c for c in stored.columns if c == "landed_at" or not c.endswith("_timestamp")]
    computed = getattr(entrypoints, table)(spark, f"{data_root}/odd")
    assert stored.columns == computed.columns
    expected = sorted(map(str, computed.select(columns).collect()))
    assert sorted(map(str, stored.select(columns).collect())) == expected
    assert sorted(map(str, spark.table(f"{schema}.{table}").select(columns).collect())) == expected


def test_second_load_replaces_the_first_and_reports_rows(spark, data_root):
    schema = _schema()
    table_loads.silver_orders(spark, f"{data_root}/sf0.001", schema)
    again = table_loads.silver_orders(spark, f"{data_root}/odd", schema).count()
    landed = spark.read.parquet(f"{data_root}/odd/raw_orders.parquet").count()
    assert spark.table(f"{schema}.bronze_orders").count() == landed
    report = {r["table_name"]: (r["rows_in"], r["rows_out"]) for r in spark.table(f"{schema}.load_report").collect()}
    assert report["silver_orders"] == (landed, again)
    assert report["bronze_orders"] == (None, landed)
    assert set(report) == {"bronze_customers", "bronze_orders", "silver_customers", "silver_orders"}
