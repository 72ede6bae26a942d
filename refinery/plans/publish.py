"""Publishing rebuilt tables only after they have passed their checks.

Each rebuild is a release: a new folder under the published namespace's
location, which the staging namespace's tables read.  When all checks pass, the
published tables are switched to the same folder, so no row is copied and
readers wait for nothing.  Older releases stay until the operator removes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans.refresh import Namespace, rebuild
from refinery.plans.retail import ALL_TABLES
from refinery.sources.tables import point_table, qualified

SILVER_KEYS = {
    "customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id",
}
SILVER_PARENTS = {
    "orders_customer": ("orders", "customers", "customer_id"),
    "order_items_order": ("order_items", "orders", "order_id"),
    "order_items_product": ("order_items", "products", "product_id"),
}


def check_tables(ns: Namespace) -> DataFrame:
    """One row per check of a namespace's tables: ``check_name``, ``n_violations`` and ``passed``.

    The ``_key`` checks count ids that are NULL or on several rows, the next
    three count rows whose parent is missing, and ``gold_units`` counts the
    summaries whose units aren't those of the silver order lines.
    """
    checks = {}
    for entity, key in SILVER_KEYS.items():
        ids = ns.read(f"silver_{entity}").groupBy(key).count()
        checks[f"{entity}_key"] = ids.filter(F.col(key).isNull() | (F.col("count") > 1))
    for name, (child, parent, key) in SILVER_PARENTS.items():
        checks[name] = ns.read(f"silver_{child}").join(ns.read(f"silver_{parent}").select(key), key, "left_anti")

    def units(table: str, column: str) -> DataFrame:
        return ns.read(table).agg(F.coalesce(F.sum(column), F.lit(0)).cast("long").alias("units"))

    summaries = units("gold_product_sales", "total_quantity_sold").union(units("gold_customer_sales", "total_items_bought"))
    lines = units("silver_order_items", "quantity").withColumnRenamed("units", "sold")
    checks["gold_units"] = summaries.join(F.broadcast(lines), F.col("units") != F.col("sold"))
    counts = [
        found.agg(F.count("*").alias("n_violations")).select(F.lit(name).alias("check_name"), "n_violations")
        for name, found in checks.items()
    ]
    return reduce(DataFrame.union, counts).withColumn("passed", F.col("n_violations") == 0)


def validated_publish(
    spark: SparkSession, landed: dict[str, DataFrame], catalog: str | None, staging: str, published: str,
    location: str | None = None, as_of=None,
) -> DataFrame:
    """Rebuild all twelve tables in ``staging`` and, if all checks pass, make them those of ``published``.

    Returns the rows of :func:`check_tables`.  After a failed check the
    published tables are as they were, and the staged ones show why.  The twelve
    tables are switched one after another; a run that stops in between is
    completed by running it again.  ``location`` is where a new published
    namespace is kept.
    """
    target = Namespace(spark, catalog, published, location)
    stage = Namespace(spark, catalog, staging)
    stage.location = f"{target.location}/releases/{uuid.uuid4().hex}"
    rebuild(stage, landed, as_of)
    checks = check_tables(stage)
    rows = checks.collect()  # one row per check
    if all(row["passed"] for row in rows):
        for table in ALL_TABLES:
            point_table(spark, qualified(catalog, published, table), f"{stage.location}/{table}")
    return spark.createDataFrame(rows, checks.schema)
