"""Ready-to-run queries over a folder of landed retail tables.

Each function takes ``(spark, landing_dir)``, reads the four landed tables
``raw_customers``, ``raw_products``, ``raw_orders`` and ``raw_order_items``
(Parquet) from that folder, and returns the result as a lazy DataFrame.
Nothing is written: jobs that write tables are in :mod:`refinery.plans.refresh`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.plans import audits, gold, silver
from refinery.plans.retail import RetailModel


def _model(spark: SparkSession, landing_dir: str) -> RetailModel:
    return RetailModel.from_folder(spark, landing_dir)


# Bronze, silver and gold tables ------------------------------------------------


def bronze_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed customer rows as text, stamped with the load time."""
    return _model(spark, landing_dir).bronze_customers


def bronze_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed product rows as text, stamped with the load time."""
    return _model(spark, landing_dir).bronze_products


def bronze_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed order rows as text, stamped with the load time."""
    return _model(spark, landing_dir).bronze_orders


def bronze_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed order-line rows as text, stamped with the load time."""
    return _model(spark, landing_dir).bronze_order_items


def silver_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One cleaned row per customer id."""
    return _model(spark, landing_dir).silver_customers


def silver_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One cleaned row per product id with a positive price and a category."""
    return _model(spark, landing_dir).silver_products


def silver_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One cleaned row per order id whose customer is a silver customer."""
    return _model(spark, landing_dir).silver_orders


def silver_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One cleaned row per order line of silver orders and products with usable values."""
    return _model(spark, landing_dir).silver_order_items


def silver_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed order and line that fails a foreign-key check, with the reason."""
    return _model(spark, landing_dir).silver_quarantine


def quarantine_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed orders whose customer is missing or not a silver customer (one log part)."""
    m = _model(spark, landing_dir)
    return silver.quarantine_orders(m.bronze_orders, m.silver_customers)


def quarantine_items_by_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed lines naming an order that is not a silver order (one log part)."""
    m = _model(spark, landing_dir)
    return silver.quarantine_items_by_order(m.bronze_order_items, m.silver_orders)


def quarantine_items_by_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed lines naming a product that is not a silver product (one log part)."""
    m = _model(spark, landing_dir)
    return silver.quarantine_items_by_product(m.bronze_order_items, m.silver_products)


def gold_daily_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, units and revenue per order date, oldest first."""
    return _model(spark, landing_dir).gold_daily_sales


def gold_product_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, units and revenue per sold product, highest revenue first."""
    return _model(spark, landing_dir).gold_product_sales


def gold_customer_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, units, spend and first and last order date per buying customer."""
    return _model(spark, landing_dir).gold_customer_sales


def dedupe_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The surviving raw line per line id, uncleaned."""
    m = _model(spark, landing_dir)
    return silver.dedupe_order_items(m.bronze_order_items).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "landed_at"
    )


# Sales analyses ----------------------------------------------------------------


def order_lines_enriched(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One wide row per silver line with order header, product attributes and amount."""
    m = _model(spark, landing_dir)
    return gold.order_lines_enriched(m.silver_orders, m.silver_order_items, m.silver_products)


def unsold_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver products with no silver line."""
    m = _model(spark, landing_dir)
    return gold.unsold_products(m.silver_products, m.silver_order_items)


def inactive_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver customers with no silver order that has a silver line."""
    m = _model(spark, landing_dir)
    return gold.inactive_customers(m.silver_customers, m.silver_orders, m.silver_order_items)


def landing_delay_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines, orders, units and revenue by days between order date and the line's landing."""
    m = _model(spark, landing_dir)
    return gold.landing_delay_profile(m.silver_orders, m.silver_order_items)


def approx_daily_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily sales with an estimated distinct order count."""
    m = _model(spark, landing_dir)
    return gold.approx_daily_sales(m.silver_orders, m.silver_order_items)


def approx_product_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Product sales with an estimated distinct order count."""
    m = _model(spark, landing_dir)
    return gold.approx_product_sales(m.silver_order_items, m.silver_products)


def monthly_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, units and revenue per calendar month."""
    m = _model(spark, landing_dir)
    return gold.monthly_sales(m.silver_orders, m.silver_order_items)


def sales_by_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products sold, orders, units and revenue per category."""
    m = _model(spark, landing_dir)
    return gold.sales_by_category(m.silver_order_items, m.silver_products)


def sales_by_payment_method(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, units and revenue per payment method."""
    m = _model(spark, landing_dir)
    return gold.sales_by_order_attribute(m.silver_orders, m.silver_order_items, "payment_method")


def sales_by_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, units and revenue per order status."""
    m = _model(spark, landing_dir)
    return gold.sales_by_order_attribute(m.silver_orders, m.silver_order_items, "status")


def sales_by_shipping_city(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, units and revenue per shipping city."""
    m = _model(spark, landing_dir)
    return gold.sales_by_order_attribute(m.silver_orders, m.silver_order_items, "shipping_city")


def sales_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Buying customers, orders, units and revenue per customer country."""
    m = _model(spark, landing_dir)
    return gold.sales_by_country(m.silver_orders, m.silver_order_items, m.silver_customers)


def top_products_by_revenue(spark: SparkSession, landing_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ranked."""
    m = _model(spark, landing_dir)
    top = gold.top_k(gold.product_sales(m.silver_order_items, m.silver_products), k,
                     "total_revenue", "product_id")
    return top.select("rank", "product_id", "product_name", "category", "total_orders",
                      "total_quantity_sold", "total_revenue")


def top_customers_by_spend(spark: SparkSession, landing_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest spend, ranked."""
    m = _model(spark, landing_dir)
    totals = gold.customer_sales(m.silver_orders, m.silver_order_items, m.silver_customers)
    top = gold.top_k(totals, k, "total_spent", "customer_id")
    return top.select("rank", "customer_id", "customer_name", "total_orders", "total_items_bought",
                      "total_spent", "first_order_date", "last_order_date")


def signup_month_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers, buyers, orders and spend per signup month."""
    m = _model(spark, landing_dir)
    totals = gold.customer_sales(m.silver_orders, m.silver_order_items, m.silver_customers)
    return gold.signup_month_sales(m.silver_customers, totals)


def gold_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unit and revenue totals that gold and silver must agree on."""
    return audits.gold_reconciliation(_model(spark, landing_dir))


# Data-quality audits -------------------------------------------------------------


def stage_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows in, distinct ids and rows out per cleaning step."""
    return audits.stage_row_counts(_model(spark, landing_dir))


def quarantine_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rejections per source table and reason."""
    return audits.quarantine_summary(_model(spark, landing_dir))


def item_fate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each landed order line and the first reason it was lost, or kept."""
    return audits.item_fate(_model(spark, landing_dir))


def rejection_summary_by_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw order lines lost per landing day and first reason."""
    return audits.rejection_summary_by_day(_model(spark, landing_dir))


def order_fate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each landed order and why it was lost, or kept."""
    return audits.order_fate(_model(spark, landing_dir))


def product_fate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each landed product row and why it was lost, or kept."""
    return audits.product_fate(_model(spark, landing_dir))


def customer_fate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each landed customer row and why it was lost, or kept."""
    return audits.customer_fate(_model(spark, landing_dir))


def conflicting_duplicates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Repeated ids in the landed tables, exact repeats told from conflicting versions."""
    return audits.conflicting_duplicates(_model(spark, landing_dir))


def column_null_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing, empty, blank, padded and distinct values per landed text column."""
    return audits.column_null_profile(_model(spark, landing_dir))


def shared_emails(spark: SparkSession, landing_dir: str) -> DataFrame:
    """E-mail addresses shared by several silver customers."""
    return audits.shared_emails(_model(spark, landing_dir))


def product_rejection_cascade(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines quarantined for an unknown product, by why the product is missing."""
    return audits.product_rejection_cascade(_model(spark, landing_dir))


def _audit(name: str):
    def run(spark: SparkSession, landing_dir: str) -> DataFrame:
        return audits.rule_audit(_model(spark, landing_dir), name)

    run.__name__ = name
    run.__doc__ = f"Rule audit {name}: each distinct raw text, its cleaned value and row count."
    return run


age_values = _audit("age_values")
country_values = _audit("country_values")
city_values = _audit("city_values")
customer_name_values = _audit("customer_name_values")
email_values = _audit("email_values")
phone_values = _audit("phone_values")
signup_date_values = _audit("signup_date_values")
product_name_values = _audit("product_name_values")
category_values = _audit("category_values")
product_price_values = _audit("product_price_values")
stock_quantity_values = _audit("stock_quantity_values")
order_date_values = _audit("order_date_values")
status_values = _audit("status_values")
payment_method_values = _audit("payment_method_values")
shipping_city_values = _audit("shipping_city_values")
unit_price_values = _audit("unit_price_values")

