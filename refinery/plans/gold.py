"""Silver to gold: sales summaries and the analyses built on them.

All summaries start from :func:`lines_per_order`, the silver lines rolled up
to one row per (group, order).  That step runs with map-side partial
aggregation, so the join to orders, products or customers happens on rows
that are already far fewer than lines, and the distinct order count becomes
``count(*)``.  Revenue is the unrounded sum of quantity x unit price, rounded
once to cents at the end; order status never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.dates import utc_day
from refinery.functions.numbers import line_amount, money
from refinery.operators.aggregates import order_line_totals, sales_measures
from refinery.operators.quality import audit_stamp


def lines_per_order(items: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Units and amount per (``by``, order_id) over silver lines."""
    return order_line_totals(items, by=by)


def order_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per silver order with at least one silver line, with its totals and header."""
    per_order = lines_per_order(items)
    header = orders.select("order_id", "customer_id", "order_date", "status",
                           "payment_method", "shipping_city")
    return per_order.join(header, "order_id", "inner")


def sort_by_date(df: DataFrame, col: str) -> DataFrame:
    """Oldest first."""
    return df.orderBy(F.col(col).asc_nulls_last())


def sort_by_revenue(df: DataFrame, col: str, tiebreak: str) -> DataFrame:
    """Highest amount first, ties by ``tiebreak`` ascending."""
    return df.orderBy(F.col(col).desc_nulls_last(), F.col(tiebreak).asc_nulls_last())


def top_k(df: DataFrame, k: int, col: str, tiebreak: str, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``col`` descending, ties by ``tiebreak``, with ranks 1..k.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each partition keeps
    its own top ``k`` and only those reach the final merge.
    """
    ranked = sort_by_revenue(df, col, tiebreak).limit(k)
    w = Window.orderBy(F.col(col).desc_nulls_last(), F.col(tiebreak).asc_nulls_last())
    return ranked.withColumn(rank_col, F.row_number().over(w).cast("int"))


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and revenue per non-NULL order date (unsorted, unstamped)."""
    per_order = lines_per_order(items)
    dated = orders.filter(F.col("order_date").isNotNull()).select("order_id", "order_date")
    return sales_measures(per_order.join(dated, "order_id", "inner"), ["order_date"])


def gold_daily_sales(orders: DataFrame, items: DataFrame, as_of=None) -> DataFrame:
    """Daily sales, oldest day first, stamped with the gold time."""
    return audit_stamp(sort_by_date(daily_sales(orders, items), "order_date"), "gold_timestamp", as_of)


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per sold product, with its silver name and category."""
    per_product_order = lines_per_order(items, by=("product_id",))
    totals = sales_measures(
        per_product_order, ["product_id"],
        units_name="total_quantity_sold", revenue_name="total_revenue",
    )
    attrs = products.select("product_id", "product_name", "category")
    return totals.join(attrs, "product_id", "inner").select(
        "product_id", "product_name", "category", "total_orders", "total_quantity_sold", "total_revenue"
    )


def gold_product_sales(items: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """Product sales, highest revenue first, ties by product_id, stamped."""
    ranked = sort_by_revenue(product_sales(items, products), "total_revenue", "product_id")
    return audit_stamp(ranked, "gold_timestamp", as_of)


def customer_sales(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, units, spend and first and last order date per buying customer."""
    facts = order_facts(orders, items)
    totals = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("units").cast("long").alias("total_items_bought"),
        money(F.sum("amount")).alias("total_spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    attrs = customers.select("customer_id", "customer_name", "email", "city", "country")
    return totals.join(attrs, "customer_id", "inner").select(
        "customer_id", "customer_name", "email", "city", "country", "total_orders",
        "total_items_bought", "total_spent", "first_order_date", "last_order_date",
    )


def gold_customer_sales(
    orders: DataFrame, items: DataFrame, customers: DataFrame, as_of=None
) -> DataFrame:
    """Customer sales, highest spend first, ties by customer_id, stamped."""
    ranked = sort_by_revenue(customer_sales(orders, items, customers), "total_spent", "customer_id")
    return audit_stamp(ranked, "gold_timestamp", as_of)


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and revenue per calendar month of the order date."""
    per_order = lines_per_order(items)
    dated = orders.filter(F.col("order_date").isNotNull()).select(
        "order_id", F.trunc("order_date", "month").alias("order_month")
    )
    return sales_measures(per_order.join(dated, "order_id", "inner"), ["order_month"])


def sales_by_order_attribute(orders: DataFrame, items: DataFrame, attribute: str) -> DataFrame:
    """Orders, units and revenue per cleaned order attribute; NULL and empty are groups."""
    facts = order_facts(orders, items)
    return sales_measures(facts, [attribute])


def sales_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold, orders, units and revenue per silver category."""
    per_product_order = lines_per_order(items, by=("product_id",))
    with_cat = per_product_order.join(products.select("product_id", "category"), "product_id", "inner")
    by_order = with_cat.groupBy("category", "order_id").agg(
        F.sum("units").alias("units"), F.sum("amount").alias("amount")
    )
    measures = sales_measures(by_order, ["category"])
    n_products = (
        with_cat.select("category", "product_id").distinct()
        .groupBy("category").agg(F.count(F.lit(1)).alias("n_products"))
    )
    return n_products.join(measures, "category", "inner").select(
        "category", "n_products", "total_orders", "total_items_sold", "total_revenue"
    )


def sales_by_country(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Buying customers, orders, units and revenue per cleaned customer country."""
    facts = order_facts(orders, items).select("order_id", "customer_id", "units", "amount")
    per_customer = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("units").alias("units"),
        F.sum("amount").alias("amount"),
    )
    with_country = per_customer.join(customers.select("customer_id", "country"), "customer_id", "inner")
    return with_country.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("n_orders").cast("long").alias("total_orders"),
        F.sum("units").cast("long").alias("total_items_sold"),
        money(F.sum("amount")).alias("total_revenue"),
    )


def order_lines_enriched(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One wide row per silver line with its order header, product attributes and amount."""
    header = orders.select("order_id", "customer_id", "order_date", "status", "payment_method",
                           "shipping_city")
    attrs = products.select("product_id", "product_name", "category")
    return (
        items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
        .join(header, "order_id", "inner")
        .join(attrs, "product_id", "inner")
        .select(
            "order_item_id", "order_id", "product_id", "quantity", "unit_price", "customer_id",
            "order_date", "status", "payment_method", "shipping_city", "product_name", "category",
            line_amount("quantity", "unit_price").alias("line_amount"),
        )
    )


def unsold_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Silver products on no silver line."""
    return products.join(items.select("product_id"), "product_id", "left_anti").select(
        "product_id", "product_name", "category", "price", "stock_quantity"
    )


def inactive_customers(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Silver customers with no silver order that has a silver line, with their order count."""
    active_orders = orders.join(items.select("order_id"), "order_id", "left_semi")
    inactive = customers.join(active_orders.select("customer_id"), "customer_id", "left_anti")
    n_orders = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders"))
    return inactive.join(n_orders, "customer_id", "left").select(
        "customer_id", "customer_name", "email", "country", "signup_date",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("long").alias("n_orders"),
    )


def landing_delay_profile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines per whole-day delay between order date and the line's landing date (UTC)."""
    dated = orders.filter(F.col("order_date").isNotNull()).select("order_id", "order_date")
    lines = items.select("order_id", "quantity", "unit_price", utc_day("landed_at").alias("landed_day"))
    joined = lines.join(dated, "order_id", "inner").withColumn(
        "delay_days", F.datediff("landed_day", "order_date").cast("int")
    )
    per_order = order_line_totals(joined, by=("delay_days",))
    return per_order.groupBy("delay_days").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("units").cast("long").alias("units"),
        money(F.sum("amount")).alias("revenue"),
    )


def signup_month_sales(customers: DataFrame, customer_totals: DataFrame) -> DataFrame:
    """Customers, buyers, orders and spend per signup month (NULL month for undated signups)."""
    buyers = customer_totals.select(
        "customer_id", "total_orders", "total_spent", F.lit(1).alias("is_buyer")
    )
    joined = customers.select(
        "customer_id", F.trunc("signup_date", "month").alias("signup_month")
    ).join(buyers, "customer_id", "left")
    return joined.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count("is_buyer").alias("n_buyers"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(money(F.sum("total_spent")), F.lit(0.0)).alias("total_spent"),
    )


def approx_daily_sales(orders: DataFrame, items: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Daily sales with a HyperLogLog estimate of distinct orders: one shuffle, no distinct step.

    The sketch of a small group stays small and nearly exact.
    """
    dated = orders.filter(F.col("order_date").isNotNull()).select("order_id", "order_date")
    lines = items.select("order_id", "quantity", "unit_price").join(dated, "order_id", "inner")
    return lines.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", F.lit(sketch_bits))).alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_items_sold"),
        money(F.sum(line_amount("quantity", "unit_price"))).alias("total_revenue"),
    )


def approx_product_sales(items: DataFrame, products: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Product sales with a HyperLogLog estimate of distinct orders per product."""
    totals = items.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", F.lit(sketch_bits))).alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        money(F.sum(line_amount("quantity", "unit_price"))).alias("total_revenue"),
    )
    attrs = products.select("product_id", "product_name", "category")
    return totals.join(attrs, "product_id", "inner").select(
        "product_id", "product_name", "category", "total_orders", "total_quantity_sold", "total_revenue"
    )
