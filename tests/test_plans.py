"""Physical plans: pruned scans, no Python evaluation, no Cartesian products, early dedup limits."""

import pytest

from refinery.plans import entrypoints as E


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["gold_daily_sales", "gold_customer_sales", "item_fate",
                                  "column_null_profile", "sales_by_country"])
def test_no_python_or_cartesian(spark, data_root, name):
    text = plan_text(getattr(E, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_dedup_limits_rows_before_the_shuffle(spark, data_root):
    df = E.silver_orders(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = E.status_values(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("status" in s and "customer_id" not in s for s in scan)
