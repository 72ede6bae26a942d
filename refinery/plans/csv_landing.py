"""Loading CSV landings into the bronze tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans.refresh import Namespace, ingest_bronze
from refinery.plans.schemas import ENTITIES
from refinery.sources.csv_records import read_csv_records
from refinery.sources.tables import table_overwrite

RECORDS_TABLE, REPORT_TABLE = "landed_records", "landing_report"


def load_csv_landing(
    spark: SparkSession, folders: dict[str, str], catalog: str | None, schema: str,
    location: str | None = None, as_of=None,
) -> DataFrame:
    """Replace the bronze table of every entity with the records of its folder's CSV files.

    ``folders`` maps each entity (customers, products, orders, order_items) to
    its landing folder.  The files are parsed once, into the table
    ``landed_records``: one row per record with its ``entity``, the columns of
    all entities and whether it was ``malformed``.  The bronze tables, made from
    it, are the same as those of any other landing.  ``landing_report`` has the
    rows written and the malformed records of each.  Returns ``landed_records``.
    """
    ns = Namespace(spark, catalog, schema, location)
    parts = [
        read_csv_records(spark, folders[entity], fields).withColumn("entity", F.lit(entity))
        for entity, (_, fields, _) in ENTITIES.items()
    ]
    columns = list(dict.fromkeys(field for _, fields, _ in ENTITIES.values() for field in fields))
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    table_overwrite(
        records.select("entity", *columns, "landed_at", "malformed"), catalog, schema, RECORDS_TABLE,
        location=ns.location, partition_by=["entity"],
    )
    stored = ns.read(RECORDS_TABLE).select("entity", *columns, "landed_at", "malformed")
    written = ingest_bronze(ns, {entity: stored.filter(F.col("entity") == entity) for entity in ENTITIES}, as_of)
    malformed = dict(stored.filter("malformed").groupBy("entity").count().collect())
    ns.write(spark.createDataFrame(
        [(f"bronze_{entity}", written[f"bronze_{entity}"], malformed.get(entity, 0)) for entity in ENTITIES],
        "table_name string, rows_written long, malformed_records long",
    ).coalesce(1), REPORT_TABLE)
    return stored
