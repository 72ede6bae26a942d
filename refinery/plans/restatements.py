"""How sales looked when their month closed, against what is known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.dates import utc_day
from refinery.operators.aggregates import order_line_totals, sales_measures
from refinery.operators.dedupe import ascending_nulls_last, dedupe_by_key
from refinery.plans import cleaning as C
from refinery.plans import silver


def survivors_by_month(rows: DataFrame, key: str, order_by: list[Column]) -> DataFrame:
    """The rows of each key that survived at the end of some month, with ``from_month`` and ``to_month``.

    Only rows landed by then compete.  A row that lands later takes over if it
    comes first in the survivor order; ``to_month`` is the last month that the
    earlier one held, NULL for today's survivor.
    """
    landed = rows.withColumn("from_month", F.trunc(utc_day("landed_at"), "month"))
    # At most one row for each month is left, so a key sent very often doesn't gather in one task.
    monthly = dedupe_by_key(landed, [key, "from_month"], order_by)
    own = Window.partitionBy(key)
    place = F.row_number().over(own.orderBy(*ascending_nulls_last(order_by)))
    first_so_far = F.min("place").over(own.orderBy("from_month"))
    following = F.lead("from_month").over(own.orderBy("from_month"))
    return (
        monthly.withColumn("place", place).withColumn("first", first_so_far).filter("place = first")
        .withColumn("to_month", F.add_months(following, -1)).drop("place", "first")
    )


def _held(month: str = "order_month") -> Column:
    return (F.col("from_month") <= F.col(month)) & (F.col("to_month").isNull() | (F.col(month) <= F.col("to_month")))


def sales_at_close(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and revenue of each calendar month from only the bronze rows that had landed when it ended.

    Survivors, cleaning and key checks all follow from those rows.  Every
    month is worked out in the same pass, since an order can only count in the
    month of its own date.
    """
    dated = (
        survivors_by_month(orders, "order_id", silver.order_survivor_order())
        .withColumn("order_month", F.trunc(C.clean_order_date("order_date"), "month")).filter(_held())
        .select("order_id", "customer_id", "order_month")
    )
    known = customers.groupBy("customer_id").agg(F.trunc(utc_day(F.min("landed_at")), "month").alias("known_from"))
    placed = dated.join(known, "customer_id").filter("known_from <= order_month").select("order_id", "order_month")

    lines = survivors_by_month(items, "order_item_id", silver.order_item_survivor_order()).select(
        "order_id", "product_id", "from_month", "to_month",
        C.clean_quantity("quantity").alias("quantity"), C.clean_unit_price("unit_price").alias("unit_price"),
    ).filter(C.quantity_keeps_row("quantity") & F.col("unit_price").isNotNull())
    sellable = survivors_by_month(products, "product_id", silver.product_survivor_order()).filter(
        C.price_keeps_row(C.clean_product_price("price")) & C.category_keeps_row(C.clean_category("category"))
    ).select("product_id", "from_month", "to_month")

    sold = lines.join(placed, "order_id").filter(_held()).drop("from_month", "to_month")
    valid = sold.join(sellable, "product_id").filter(_held())
    return sales_measures(order_line_totals(valid, by=["order_month"]), ["order_month"])


def monthly_close_restatements(at_close: DataFrame, now: DataFrame) -> DataFrame:
    """Orders and revenue of each month when it closed and now; 0 where there were none."""
    measures = {"orders": "total_orders", "revenue": "total_revenue"}
    then, today = (
        df.select("order_month", *[F.col(c).alias(f"{name}_{suffix}") for name, c in measures.items()])
        for df, suffix in ((at_close, "at_close"), (now, "now"))
    )
    return then.join(today, "order_month", "full").select("order_month", "orders_at_close", "revenue_at_close", "orders_now", "revenue_now").fillna(0)
