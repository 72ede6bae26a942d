"""Explanations and checks around the cleaning: row fates, rule audits, reconciliations.

These answer "where did my row go?" for every landed row and "what does
this rule do to each spelling?" for every cleaned field, from the same
survivor rules and cleaning expressions the silver tables use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.dates import utc_day
from refinery.functions.numbers import money
from refinery.operators.dedupe import mark_survivors
from refinery.operators.profiling import column_profile, duplicate_versions, value_audit
from refinery.plans import cleaning as C
from refinery.plans import silver
from refinery.plans.retail import RetailModel
from refinery.plans.schemas import ENTITIES

RAW_COLUMNS = {
    "customers": [*ENTITIES["customers"][1], "landed_at"],
    "products": [*ENTITIES["products"][1], "landed_at"],
    "orders": [*ENTITIES["orders"][1], "landed_at"],
    "order_items": [*ENTITIES["order_items"][1], "landed_at"],
}


def _key_marker(df: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct non-NULL keys of ``df`` with a true marker column, for left joins."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))


def _first_reason(reasons: list[tuple]) -> F.Column:
    expr = None
    for cond, label in reasons:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("kept"))


# Fates -----------------------------------------------------------------------


def customer_fate(model: RetailModel) -> DataFrame:
    """Every raw customer row with its fate: null_id, not_survivor or kept."""
    rows = model.bronze_customers.select(*RAW_COLUMNS["customers"])
    marked = mark_survivors(rows, ["customer_id"], silver.customer_survivor_order(), "_survivor")
    fate = _first_reason([
        (F.col("customer_id").isNull(), "null_id"),
        (~F.col("_survivor"), "not_survivor"),
    ])
    return marked.select(*RAW_COLUMNS["customers"], fate.alias("fate"))


def product_fate(model: RetailModel) -> DataFrame:
    """Every raw product row: null_id, not_survivor, bad_price, no_category or kept."""
    rows = model.bronze_products.select(*RAW_COLUMNS["products"])
    marked = mark_survivors(rows, ["product_id"], silver.product_survivor_order(), "_survivor")
    fate = _first_reason([
        (F.col("product_id").isNull(), "null_id"),
        (~F.col("_survivor"), "not_survivor"),
        (~C.price_keeps_row(C.clean_product_price("price")), "bad_price"),
        (~C.category_keeps_row(C.clean_category("category")), "no_category"),
    ])
    return marked.select(*RAW_COLUMNS["products"], fate.alias("fate"))


def order_fate(model: RetailModel) -> DataFrame:
    """Every raw order: null_id, not_survivor, unknown_customer or kept, and whether it is dated."""
    rows = model.bronze_orders.select(*RAW_COLUMNS["orders"])
    marked = mark_survivors(rows, ["order_id"], silver.order_survivor_order(), "_survivor")
    known = _key_marker(model.silver_customers, "customer_id", "_known_customer")
    # A hot key (NULL included) on the left of this join is split by adaptive
    # execution's skew handling; the survivor ranking is not recomputed.
    joined = marked.join(known, "customer_id", "left")
    fate = _first_reason([
        (F.col("order_id").isNull(), "null_id"),
        (~F.col("_survivor"), "not_survivor"),
        (F.col("_known_customer").isNull(), "unknown_customer"),
    ])
    return joined.select(
        *RAW_COLUMNS["orders"], fate.alias("fate"),
        C.clean_order_date("order_date").isNotNull().alias("dated"),
    )


def item_fate(model: RetailModel) -> DataFrame:
    """Every raw order line with the first reason it was lost, or kept."""
    rows = model.bronze_order_items.select(*RAW_COLUMNS["order_items"])
    marked = mark_survivors(rows, ["order_item_id"], silver.order_item_survivor_order(), "_survivor")
    known_orders = _key_marker(model.silver_orders, "order_id", "_known_order")
    known_products = _key_marker(model.silver_products, "product_id", "_known_product")
    joined = marked.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    fate = _first_reason([
        (F.col("order_item_id").isNull(), "null_id"),
        (~F.col("_survivor"), "not_survivor"),
        (F.col("order_id").isNull(), "missing_order"),
        (F.col("product_id").isNull(), "missing_product"),
        (F.col("_known_order").isNull(), "unknown_order"),
        (F.col("_known_product").isNull(), "unknown_product"),
        (~C.quantity_keeps_row(C.clean_quantity("quantity")), "bad_quantity"),
        (C.clean_unit_price("unit_price").isNull(), "bad_unit_price"),
    ])
    return joined.select(*RAW_COLUMNS["order_items"], fate.alias("fate"))


def rejection_summary_by_day(model: RetailModel) -> DataFrame:
    """Raw order lines lost per landing day and first reason."""
    lost = item_fate(model).filter("fate != 'kept'")
    return lost.groupBy(utc_day("landed_at").alias("landed_date"), F.col("fate").alias("reason")).agg(
        F.count("*").alias("n_lines")
    )


def product_rejection_cascade(model: RetailModel) -> DataFrame:
    """Lines quarantined for an unknown product, grouped by product and why it is missing."""
    logged = model.silver_quarantine.filter(F.col("rejection_reason") == "invalid_product_id")
    per_product = logged.groupBy(F.col("related_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    survivors = silver.dedupe_products(model.bronze_products).select(
        "product_id",
        C.price_keeps_row(C.clean_product_price("price")).alias("_price_ok"),
    )
    joined = per_product.join(survivors, "product_id", "left")
    cause = (
        F.when(F.col("_price_ok").isNull(), F.lit("absent"))
        .when(~F.col("_price_ok"), F.lit("bad_price"))
        .otherwise(F.lit("no_category"))
    )
    return joined.select("product_id", "n_lines", cause.alias("cause"))


# Rule audits -------------------------------------------------------------------

# Audit name -> (entity, raw column, cleaned column, rule, keeps-row test or None).
VALUE_AUDITS = {
    "age_values": ("customers", "age", "age", C.clean_age, None),
    "country_values": ("customers", "country", "country", C.clean_country, None),
    "city_values": ("customers", "city", "city", C.clean_city, None),
    "customer_name_values": ("customers", "customer_name", "customer_name", C.clean_customer_name, None),
    "email_values": ("customers", "email", "email", C.clean_email, None),
    "phone_values": ("customers", "phone", "phone", C.clean_phone, None),
    "signup_date_values": ("customers", "signup_date", "signup_date", C.clean_signup_date, None),
    "product_name_values": ("products", "product_name", "product_name", C.clean_product_name, None),
    "category_values": ("products", "category", "category", C.clean_category, C.category_keeps_row),
    "product_price_values": ("products", "price", "price", C.clean_product_price, C.price_keeps_row),
    "stock_quantity_values": ("products", "stock_quantity", "stock_quantity", C.clean_stock_quantity,
                              None),
    "order_date_values": ("orders", "order_date", "order_date", C.clean_order_date, None),
    "status_values": ("orders", "status", "status", C.clean_status, None),
    "payment_method_values": ("orders", "payment_method", "payment_method", C.clean_payment_method,
                              None),
    "shipping_city_values": ("orders", "shipping_city", "shipping_city", C.clean_shipping_city, None),
    "unit_price_values": ("order_items", "unit_price", "unit_price", C.clean_unit_price,
                          lambda c: c.isNotNull()),
}


def rule_audit(model: RetailModel, name: str) -> DataFrame:
    """One of the :data:`VALUE_AUDITS`: each distinct raw text, its cleaned value and count."""
    entity, raw, out, rule, keeps = VALUE_AUDITS[name]
    bronze = getattr(model, f"bronze_{entity}")
    return value_audit(bronze.select(raw), raw, rule, out, keeps)


# Table-level profiles ----------------------------------------------------------


def conflicting_duplicates(model: RetailModel) -> DataFrame:
    """Ids on several raw rows in any landed table, telling repeats from conflicting versions."""
    parts = []
    for entity, (table, fields, key) in ENTITIES.items():
        bronze = getattr(model, f"bronze_{entity}")
        parts.append(duplicate_versions(bronze, table, key, fields[1:]))
    return reduce(DataFrame.unionByName, parts)


def column_null_profile(model: RetailModel) -> DataFrame:
    """Missing, empty, blank, padded and distinct values for every landed text column."""
    parts = []
    for entity, (table, fields, _key) in ENTITIES.items():
        parts.append(column_profile(getattr(model, f"bronze_{entity}"), table, fields))
    return reduce(DataFrame.unionByName, parts)


def shared_emails(model: RetailModel) -> DataFrame:
    """Cleaned e-mail addresses held by two or more silver customers, with the sorted ids."""
    with_email = model.silver_customers.filter(
        F.col("email").isNotNull() & (F.col("email") != "")
    )
    # Counting comes first, so ids are gathered for shared addresses only.
    shared = with_email.groupBy("email").agg(F.count(F.lit(1)).alias("n_customers")).filter("n_customers >= 2")
    return with_email.join(shared, "email").groupBy("email").agg(
        F.first("n_customers").alias("n_customers"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
    )


def quarantine_summary(model: RetailModel) -> DataFrame:
    """Logged rejections per source table and reason, with distinct records and related ids."""
    return model.silver_quarantine.groupBy("source_table", "rejection_reason").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("record_id").alias("n_records"),
        F.count_distinct("related_id").alias("n_related"),
        F.count_if(F.col("related_id").isNull()).alias("n_null_related"),
    )


def stage_row_counts(model: RetailModel) -> DataFrame:
    """Rows in, distinct ids and rows out for each entity's cleaning step."""
    parts = []
    for entity, (_table, _fields, key) in ENTITIES.items():
        bronze = getattr(model, f"bronze_{entity}")
        rows_in = bronze.agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_distinct(key).alias("distinct_ids")
        )
        rows_out = getattr(model, f"silver_{entity}").agg(F.count(F.lit(1)).alias("rows_out"))
        parts.append(
            rows_in.withColumn("entity", F.lit(entity)).unionByName(
                rows_out.withColumn("entity", F.lit(entity)), allowMissingColumns=True
            )
        )
    merged = reduce(DataFrame.unionByName, parts)
    return merged.groupBy("entity").agg(
        F.max("rows_in").cast("long").alias("rows_in"),
        F.max("distinct_ids").cast("long").alias("distinct_ids"),
        F.max("rows_out").cast("long").alias("rows_out"),
    )


def gold_reconciliation(model: RetailModel) -> DataFrame:
    """One row of unit and revenue totals that the gold tables and silver lines must agree on."""
    items = model.silver_order_items
    undated_orders = model.silver_orders.filter(F.col("order_date").isNull()).select("order_id")
    undated = items.join(undated_orders, "order_id", "left_semi")
    amount = F.col("quantity").cast("double") * F.col("unit_price")
    parts = [
        items.agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("lines_units"),
            F.coalesce(money(F.sum(amount)), F.lit(0.0)).alias("lines_revenue"),
        ),
        undated.agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("undated_units"),
            F.coalesce(money(F.sum(amount)), F.lit(0.0)).alias("undated_revenue"),
        ),
        model.gold_daily_sales.agg(
            F.sum("total_items_sold").alias("daily_units"),
            money(F.sum("total_revenue")).alias("daily_revenue"),
        ),
        model.gold_product_sales.agg(
            F.sum("total_quantity_sold").alias("product_units"),
            money(F.sum("total_revenue")).alias("product_revenue"),
        ),
        model.gold_customer_sales.agg(
            F.sum("total_items_bought").alias("customer_units"),
            money(F.sum("total_spent")).alias("customer_revenue"),
        ),
    ]
    # One-row partial results are stacked and folded with max(), each column
    # being non-NULL in exactly one of them; no join between them is needed.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    longs = ["lines_units", "undated_units", "daily_units", "product_units", "customer_units"]
    doubles = ["lines_revenue", "undated_revenue", "daily_revenue", "product_revenue",
               "customer_revenue"]
    return stacked.agg(
        *[F.max(c).cast("long").alias(c) for c in longs],
        *[F.max(c).cast("double").alias(c) for c in doubles],
    )
