"""Landed file layouts of the four retail entities.

Every field arrives as text and is kept as text in bronze: inference would
strip leading zeros from phones and turn ``3.7`` quantities into numbers.
``landed_at`` is the time the file landed (file metadata, never NULL).
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

CUSTOMER_FIELDS = ["customer_id", "customer_name", "email", "phone", "city", "country", "signup_date", "age"]
PRODUCT_FIELDS = ["product_id", "product_name", "category", "price", "stock_quantity"]
ORDER_FIELDS = ["order_id", "customer_id", "order_date", "status", "payment_method", "shipping_city"]
ORDER_ITEM_FIELDS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price"]

# Entity name -> (landed table name, text fields, primary key).
ENTITIES = {
    "customers": ("raw_customers", CUSTOMER_FIELDS, "customer_id"),
    "products": ("raw_products", PRODUCT_FIELDS, "product_id"),
    "orders": ("raw_orders", ORDER_FIELDS, "order_id"),
    "order_items": ("raw_order_items", ORDER_ITEM_FIELDS, "order_item_id"),
}


def text_schema(fields: list[str], with_landed_at: bool = True) -> StructType:
    """All-text schema for a landed file, optionally with its ``landed_at`` time."""
    cols = [StructField(f, StringType(), True) for f in fields]
    if with_landed_at:
        cols.append(StructField("landed_at", TimestampType(), True))
    return StructType(cols)
