"""One load job per table: write a table and its parents, then return it as stored.

Each function takes the session and a folder with the four landed tables.  It
replaces the table, and all that it is built from, in ``schema`` and notes the
rows in and out in that schema's ``load_report``.  Without a ``schema`` a new one
is made in the session's warehouse, so that runs leave each other alone.

The analyses at the end read their tables more than once, so they load them first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from refinery.plans import categories, insights, people, restatements
from refinery.plans.gold import monthly_sales, sort_by_date, sort_by_revenue
from refinery.plans.refresh import load_table
from refinery.plans.retail import read_landed_tables
from refinery.sources.tables import namespace_location, table_scan


def _new_schema() -> str:
    return f"retail_{uuid.uuid4().hex[:12]}"


def _load(spark: SparkSession, landing_dir: str, table: str, schema: str | None) -> DataFrame:
    landed = read_landed_tables(spark, landing_dir)
    return load_table(spark, landed, table, None, schema or _new_schema())


def bronze_customers(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Landed customers as text, stamped with the load time."""
    return _load(spark, landing_dir, "bronze_customers", schema)


def bronze_products(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Landed products as text, stamped with the load time."""
    return _load(spark, landing_dir, "bronze_products", schema)


def bronze_orders(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Landed orders as text, stamped with the load time."""
    return _load(spark, landing_dir, "bronze_orders", schema)


def bronze_order_items(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Landed order lines as text, stamped with the load time."""
    return _load(spark, landing_dir, "bronze_order_items", schema)


def silver_customers(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """One cleaned row per customer."""
    return _load(spark, landing_dir, "silver_customers", schema)


def silver_products(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """One cleaned row per product with a positive price and a category."""
    return _load(spark, landing_dir, "silver_products", schema)


def silver_orders(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """One cleaned row per order of a stored silver customer."""
    return _load(spark, landing_dir, "silver_orders", schema)


def silver_order_items(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """One cleaned row per line of a stored silver order and product."""
    return _load(spark, landing_dir, "silver_order_items", schema)


def silver_quarantine(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Every failure of a foreign key against the stored silver tables."""
    return _load(spark, landing_dir, "silver_quarantine", schema)


def gold_daily_sales(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Orders, units and revenue per day, oldest first."""
    return sort_by_date(_load(spark, landing_dir, "gold_daily_sales", schema), "order_date")


def gold_product_sales(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Orders, units and revenue per product, highest revenue first."""
    return sort_by_revenue(_load(spark, landing_dir, "gold_product_sales", schema), "total_revenue", "product_id")


def gold_customer_sales(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Orders, units and spend per customer, highest spend first."""
    return sort_by_revenue(_load(spark, landing_dir, "gold_customer_sales", schema), "total_spent", "customer_id")


def customer_history(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Every cleaned version of each customer with the time it held."""
    return _load(spark, landing_dir, "customer_history", schema)


def products_bought_together(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Every pair of products that share an order, with how far above chance they do."""
    return insights.products_bought_together(_load(spark, landing_dir, "silver_order_items", schema))


def customer_retention(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """How many customers buy again in each month after that of their first order, and for how much."""
    schema = schema or _new_schema()
    items = _load(spark, landing_dir, "silver_order_items", schema)
    return insights.customer_retention(table_scan(spark, None, schema, "silver_orders"), items)


def daily_sales_trend(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Daily sales without gaps, with the mean of seven days and the same weekday a year earlier."""
    return insights.daily_sales_trend(_load(spark, landing_dir, "gold_daily_sales", schema))


def daily_sales_forecast(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Revenue expected in the four weeks after the last day with sales, with the errors of earlier forecasts."""
    return insights.daily_sales_forecast(_load(spark, landing_dir, "gold_daily_sales", schema))


def customer_identities(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Every customer id with the person it belongs to, found through shared emails and phones."""
    schema = schema or _new_schema()
    customers = _load(spark, landing_dir, "bronze_customers", schema)
    return people.customer_identities(customers, f"{namespace_location(spark, None, schema)}/identity_steps")


def customer_value_scores(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """How recently, how often and for how much each customer bought, from 1 to 5."""
    return people.customer_value_scores(_load(spark, landing_dir, "gold_customer_sales", schema))


def missing_category_suggestions(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """A category for each product that cleaning drops only because it has none."""
    schema = schema or _new_schema()
    products = _load(spark, landing_dir, "silver_products", schema)
    return categories.missing_category_suggestions(table_scan(spark, None, schema, "bronze_products"), products)


def monthly_close_restatements(spark: SparkSession, landing_dir: str, schema: str | None = None) -> DataFrame:
    """Orders and revenue of each month as known when it closed, and now."""
    schema = schema or _new_schema()
    items = _load(spark, landing_dir, "silver_order_items", schema)
    bronze = [table_scan(spark, None, schema, f"bronze_{entity}") for entity in ("customers", "products", "orders", "order_items")]
    now = monthly_sales(table_scan(spark, None, schema, "silver_orders"), items)
    return restatements.monthly_close_restatements(restatements.sales_at_close(*bronze), now)
