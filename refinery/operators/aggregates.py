"""Sales measures and row-count reports.

Sales summaries avoid a global ``count(DISTINCT order_id)``: lines are first
pre-aggregated per (group, order), which the map side combines before the
shuffle, and the distinct order count then becomes a plain ``count(*)`` over
those partial rows.  This is the shape Spark would choose for a single
distinct aggregate anyway, but written out it lets several summaries share
the per-order step and keeps a hot product or customer from landing in one
task: the first shuffle is keyed by (group, order), not by group alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.numbers import line_amount, money


def order_line_totals(
    lines: DataFrame,
    by: Sequence[str] = (),
    order_col: str = "order_id",
    quantity: str = "quantity",
    unit_price: str = "unit_price",
) -> DataFrame:
    """Units, unrounded amount and line count per (``by`` ..., order)."""
    return lines.groupBy(*by, order_col).agg(
        F.sum(quantity).cast("long").alias("units"),
        F.sum(line_amount(quantity, unit_price)).alias("amount"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def sales_measures(
    per_order: DataFrame,
    by: Sequence[str | Column],
    orders_name: str = "total_orders",
    units_name: str = "total_items_sold",
    revenue_name: str = "total_revenue",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Roll per-order partials up to ``by``: distinct orders, units and rounded revenue.

    ``per_order`` has one row per (``by``, order) with ``units`` and ``amount``.
    """
    return per_order.groupBy(*by).agg(
        F.count(F.lit(1)).alias(orders_name),
        F.sum("units").cast("long").alias(units_name),
        money(F.sum("amount")).alias(revenue_name),
        *extra,
    )


def sum_quantity(df: DataFrame, by: Sequence[str], quantity: str = "quantity") -> DataFrame:
    """Units per group."""
    return df.groupBy(*by).agg(F.sum(quantity).cast("long").alias("total_quantity"))


def count_distinct_orders(df: DataFrame, by: Sequence[str], order_col: str = "order_id") -> DataFrame:
    """Exact distinct orders per group, via a (group, order) pre-aggregation."""
    return df.select(*by, order_col).distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("total_orders"))


def sum_revenue(df: DataFrame, by: Sequence[str], quantity: str = "quantity",
                unit_price: str = "unit_price") -> DataFrame:
    """Summed line amounts per group, rounded once to cents."""
    return df.groupBy(*by).agg(money(F.sum(line_amount(quantity, unit_price))).alias("total_revenue"))


def first_last_date(df: DataFrame, by: Sequence[str], date_col: str = "order_date") -> DataFrame:
    """Earliest and latest non-NULL date per group; NULL when the group has none."""
    return df.groupBy(*by).agg(
        F.min(date_col).alias("first_order_date"), F.max(date_col).alias("last_order_date")
    )


def layer_summary(spark, tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """Row count of each named table, one row per table, as a DataFrame.

    Each count is its own aggregate over the table; the union of one-row
    results never gathers table rows on the driver.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(name).alias(name_col), "n_rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
