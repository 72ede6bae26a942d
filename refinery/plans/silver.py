"""Bronze to silver: deduplicate, clean, check keys, and log key failures.

Step order is part of the semantics: the survivor of each id is chosen on the
raw text before any validation, so a bad copy that wins loses its id even
when another copy was good; only then are values cleaned and rows filtered.
Parents are silver tables, so rejections cascade (a product dropped for its
price turns its lines into orphans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.dedupe import dedupe_by_key
from refinery.operators.quality import (
    audit_stamp,
    enforce_foreign_key,
    enforce_foreign_keys,
    find_orphans,
    rejection_record,
    require_not_blank,
    require_not_null,
    require_positive,
    union_rejections,
)
from refinery.plans import cleaning as C

# Survivor order per entity: raw columns in file order, ascending, NULLs last.


def customer_survivor_order() -> list:
    """Raw name, email, phone, city, country, signup date, age as a number, landed_at.

    The raw age text comes last: rows tied before it clean identically, and
    it makes the choice among them repeatable.
    """
    return [
        F.col("customer_name"), F.col("email"), F.col("phone"), F.col("city"), F.col("country"),
        F.col("signup_date"), C.age_number("age"), F.col("landed_at"), F.col("age"),
    ]


def product_survivor_order() -> list:
    """Raw name, category, price, stock, landed_at."""
    return [F.col("product_name"), F.col("category"), F.col("price"), F.col("stock_quantity"),
            F.col("landed_at")]


def order_survivor_order() -> list:
    """Raw customer id, date, status, payment method, shipping city, landed_at."""
    return [F.col("customer_id"), F.col("order_date"), F.col("status"), F.col("payment_method"),
            F.col("shipping_city"), F.col("landed_at")]


def order_item_survivor_order() -> list:
    """Raw order id, product id, quantity as a number, unit price, landed_at, raw quantity text.

    The raw quantity text only separates rows that tie on everything else.
    """
    return [F.col("order_id"), F.col("product_id"), C.clean_quantity("quantity"),
            F.col("unit_price"), F.col("landed_at"), F.col("quantity")]


def dedupe_customers(bronze: DataFrame) -> DataFrame:
    """One raw customer row per non-NULL customer_id (the survivor)."""
    return dedupe_by_key(bronze, ["customer_id"], customer_survivor_order())


def dedupe_products(bronze: DataFrame) -> DataFrame:
    """One raw product row per non-NULL product_id (the survivor)."""
    return dedupe_by_key(bronze, ["product_id"], product_survivor_order())


def dedupe_orders(bronze: DataFrame) -> DataFrame:
    """One raw order row per non-NULL order_id (the survivor)."""
    return dedupe_by_key(bronze, ["order_id"], order_survivor_order())


def dedupe_order_items(bronze: DataFrame) -> DataFrame:
    """One raw order line per non-NULL order_item_id (the survivor)."""
    return dedupe_by_key(bronze, ["order_item_id"], order_item_survivor_order())


def _carried(df: DataFrame) -> list:
    return [F.col(c) for c in ("landed_at", "ingestion_timestamp") if c in df.columns]


def clean_customers(rows: DataFrame) -> DataFrame:
    """Raw customer rows with every attribute cleaned."""
    return rows.select(
        "customer_id",
        C.clean_customer_name("customer_name").alias("customer_name"),
        C.clean_email("email").alias("email"),
        C.clean_phone("phone").alias("phone"),
        C.clean_city("city").alias("city"),
        C.clean_country("country").alias("country"),
        C.clean_signup_date("signup_date").alias("signup_date"),
        C.clean_age("age").alias("age"),
        *_carried(rows),
    )


def silver_customers(bronze: DataFrame, as_of=None) -> DataFrame:
    """Deduplicated, cleaned customers; a bad attribute never drops the row."""
    return audit_stamp(clean_customers(dedupe_customers(bronze)), "silver_timestamp", as_of)


def silver_products(bronze: DataFrame, as_of=None) -> DataFrame:
    """Deduplicated, cleaned products with a positive price and a category."""
    survivors = dedupe_products(bronze)
    cleaned = survivors.select(
        "product_id",
        C.clean_product_name("product_name").alias("product_name"),
        C.clean_category("category").alias("category"),
        C.clean_product_price("price").alias("price"),
        C.clean_stock_quantity("stock_quantity").alias("stock_quantity"),
        *_carried(survivors),
    )
    kept = require_not_blank(require_positive(cleaned, "price"), "category")
    return audit_stamp(kept, "silver_timestamp", as_of)


def silver_orders(bronze: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Deduplicated orders whose customer is a silver customer, cleaned."""
    survivors = enforce_foreign_key(dedupe_orders(bronze), customers, "customer_id")
    cleaned = survivors.select(
        "customer_id",
        "order_id",
        C.clean_order_date("order_date").alias("order_date"),
        C.clean_status("status").alias("status"),
        C.clean_payment_method("payment_method").alias("payment_method"),
        C.clean_shipping_city("shipping_city").alias("shipping_city"),
        *_carried(survivors),
    )
    return audit_stamp(cleaned, "silver_timestamp", as_of)


def silver_order_items(
    bronze: DataFrame, orders: DataFrame, products: DataFrame, as_of=None
) -> DataFrame:
    """Deduplicated lines of silver orders and products with quantity > 0 and a unit price."""
    survivors = require_not_null(dedupe_order_items(bronze), "order_id", "product_id")
    checked = enforce_foreign_keys(survivors, {"order_id": orders, "product_id": products})
    cleaned = checked.select(
        "product_id",
        "order_id",
        "order_item_id",
        C.clean_quantity("quantity").alias("quantity"),
        C.clean_unit_price("unit_price").alias("unit_price"),
        *_carried(checked),
    )
    kept = require_not_null(require_positive(cleaned, "quantity"), "unit_price")
    return audit_stamp(kept, "silver_timestamp", as_of)


def quarantine_orders(bronze_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw orders (before dedup) whose customer is NULL or not a silver customer."""
    orphans = find_orphans(bronze_orders, customers, "customer_id", include_null=True)
    return rejection_record(orphans, "order_id", "customer_id", "invalid_customer_id", "bronze_orders")


def quarantine_items_by_order(bronze_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw lines with a non-NULL order_id that is not a silver order."""
    orphans = find_orphans(bronze_items, orders, "order_id", include_null=False)
    return rejection_record(orphans, "order_item_id", "order_id", "invalid_order_id", "bronze_order_items")


def quarantine_items_by_product(bronze_items: DataFrame, products: DataFrame) -> DataFrame:
    """Raw lines with a non-NULL product_id that is not a silver product."""
    orphans = find_orphans(bronze_items, products, "product_id", include_null=False)
    return rejection_record(
        orphans, "order_item_id", "product_id", "invalid_product_id", "bronze_order_items"
    )


def silver_quarantine(
    bronze_orders: DataFrame,
    bronze_items: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    as_of=None,
) -> DataFrame:
    """All foreign-key failures in one log; repeats are logged each time."""
    log = union_rejections(
        quarantine_orders(bronze_orders, customers),
        quarantine_items_by_order(bronze_items, orders),
        quarantine_items_by_product(bronze_items, products),
    )
    return audit_stamp(log, "quarantine_timestamp", as_of)
