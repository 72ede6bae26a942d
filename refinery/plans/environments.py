"""Comparing two environments' tables, and copying one without customers' personal data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans.publish import SILVER_KEYS
from refinery.plans.refresh import Namespace
from refinery.plans.retail import ALL_TABLES
from refinery.sources.tables import table_scan

TABLE_KEYS = {f"silver_{entity}": key for entity, key in SILVER_KEYS.items()} | {
    "gold_daily_sales": "order_date", "gold_product_sales": "product_id", "gold_customer_sales": "customer_id",
}
RUN_STAMPS = ["ingestion_timestamp", "silver_timestamp", "quarantine_timestamp", "gold_timestamp"]
PERSONAL_COLUMNS = ["customer_name", "email", "phone"]
TABLES_WITH_PERSONAL_DATA = ["bronze_customers", "silver_customers", "gold_customer_sales"]


def row_digest(df: DataFrame) -> Column:
    """128 bits of SHA-256 over all columns of a row; NULL, empty text and shifted column borders all differ."""
    def text(name: str, kind: str) -> Column:
        value = F.unix_micros(name) if kind == "timestamp" else F.col(name)
        return F.coalesce(F.concat(F.length(value.cast("string")), F.lit(":"), value.cast("string")), F.lit("-"))

    return F.unhex(F.substring(F.sha2(F.concat(*[text(*column) for column in df.dtypes]), 256), 1, 32))


def table_diff(old: DataFrame, new: DataFrame, key: str | None) -> DataFrame:
    """One row: how many rows were added, removed, changed and left the same.

    With a ``key``, which must be unique, rows are matched by it.  Without one,
    equal rows are matched one to one, so of three copies against two one was
    added.  A column that only one side has counts as NULL on the other.

    Rows without a key are counted by their digests, which are much smaller to
    keep and send than the rows; that two different rows share one is as good
    as impossible (1 in 10^18 for ten billion rows).
    """
    if key:
        names = [c for c in dict.fromkeys([*old.columns, *new.columns]) if c != key]
        before, after = (
            df.select(F.col(key).alias(f"{side}_key"), F.struct(*[
                (F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in names]).alias(side))
            for side, df in (("old", old), ("new", new))
        )
        pairs = before.join(after, F.col("old_key").eqNullSafe(F.col("new_key")), "full_outer")
        in_old, in_new = F.col("old").isNotNull(), F.col("new").isNotNull()
        equal = reduce(Column.__and__, [F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")) for c in names], F.lit(True))
        counts = {
            "n_added": F.count_if(~in_old), "n_removed": F.count_if(~in_new),
            "n_changed": F.count_if(in_old & in_new & ~equal), "n_same": F.count_if(in_old & in_new & equal),
        }
        return pairs.agg(*[value.alias(name) for name, value in counts.items()])
    sides = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    grouped = sides.groupBy(row_digest(sides.drop("_new")).alias("row")).agg(
        F.count_if(~F.col("_new")).alias("n_old"), F.count_if("_new").alias("n_new"))
    both = F.least("n_old", "n_new")
    counts = {"n_added": F.col("n_new") - both, "n_removed": F.col("n_old") - both, "n_changed": F.lit(0), "n_same": both}
    return grouped.agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in counts.items()])


def environment_diff(spark: SparkSession, catalog: str | None, old: str, new: str) -> DataFrame:
    """What changed in each of the twelve tables from schema ``old`` to schema ``new``; run times don't count."""
    def diff(table: str) -> DataFrame:
        before, after = (table_scan(spark, catalog, schema, table).drop(*RUN_STAMPS) for schema in (old, new))
        return table_diff(before, after, TABLE_KEYS.get(table)).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.union, map(diff, ALL_TABLES))


def masked(value: Column, secret: str) -> Column:
    """A stand-in that is the same for equal values and can't be worked out without the secret; NULL stays NULL."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:inner:"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:outer:"), inner), 256)


def masked_environment_copy(
    spark: SparkSession, catalog: str | None, source: str, target: str, secret: str, location: str | None = None,
) -> DataFrame:
    """Replace the twelve tables of schema ``target`` by those of ``source`` with names, emails and phones masked.

    Returns the rows of each table and the number of values masked.  Values are
    masked before anything is written.  The secret appears in the plans of this
    session, so keep its event log as safe as the source.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    if source.lower() == target.lower():
        raise ValueError("source and target are the same schema")
    copy = Namespace(spark, catalog, target, location)

    def masked_table(table: str) -> DataFrame:
        df = table_scan(spark, catalog, source, table)
        if table not in TABLES_WITH_PERSONAL_DATA:
            return df
        return df.withColumns({c: masked(F.col(c), secret) for c in PERSONAL_COLUMNS if c in df.columns})

    counts = copy.write_all({table: masked_table(table) for table in ALL_TABLES})
    rows = []
    for table in ALL_TABLES:
        stored = copy.read(table)
        personal = [c for c in PERSONAL_COLUMNS if c in stored.columns and table in TABLES_WITH_PERSONAL_DATA]
        values = stored.agg(*[F.count(c) for c in personal]).first() if personal else []
        rows.append((table, counts[table], sum(values)))
    return spark.createDataFrame(rows, "table_name string, n_rows long, masked_values long")
