"""Jobs that write tables: bronze ingestion, the silver step, gold, and the full refresh.

Every job replaces its tables completely, so rerunning it (also after a run
that stopped midway) restores a consistent set.  Each layer reads its parents
back from the tables this run wrote, which cuts the lineage between layers
(a lost executor recomputes from stored tables, not from the landed files)
and makes the silver parents exactly the rows that were written.  Row counts
are observed while writing, so no table is scanned a second time to count it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from refinery.plans import gold, history, silver
from refinery.plans.bronze import bronze_table
from refinery.plans.retail import (
    ALL_TABLES,
    BRONZE_TABLES,
    GOLD_TABLES,
    SILVER_TABLES,
    read_landed_tables,
    run_time,
)
from refinery.plans.schemas import ENTITIES
from refinery.sources.files import landing_inventory
from refinery.sources.tables import (
    ensure_folder,
    ensure_namespace,
    namespace_location,
    point_table,
    qualified,
    table_overwrite,
    table_scan,
)

COUNTS_SCHEMA = "table_name string, n_rows long"
REPORT_SCHEMA = "table_name string, rows_in long, rows_out long"


class Namespace:
    """One environment's ``catalog.schema`` (dev, test and prod each have their own)."""

    def __init__(self, spark: SparkSession, catalog: str | None, schema: str,
                 location: str | None = None):
        self.spark = spark
        self.catalog = catalog
        self.schema = schema
        self.location = ensure_namespace(spark, catalog, schema, location)

    def write(self, df: DataFrame, table: str) -> int:
        """Replace ``table`` with ``df`` and return the number of rows written."""
        obs = Observation(f"rows_{table}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
        table_overwrite(observed, self.catalog, self.schema, table, location=self.location)
        return int(obs.get["n"])

    def read(self, table: str) -> DataFrame:
        return table_scan(self.spark, self.catalog, self.schema, table)

    def write_all(self, frames: dict[str, DataFrame]) -> dict[str, int]:
        """Write independent tables as concurrent Spark jobs; rows written per table.

        Tables of one layer that do not depend on each other are submitted
        together, so small tables do not leave the cluster idle while they
        run one after another.
        """
        if len(frames) == 1:
            ((table, df),) = frames.items()
            return {table: self.write(df, table)}
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            futures = {t: pool.submit(self.write, df, t) for t, df in frames.items()}
            return {t: f.result() for t, f in futures.items()}


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The per-table row counts of a run as a small DataFrame (one row per written table)."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], COUNTS_SCHEMA)


def ingest_bronze(ns: Namespace, landed: dict[str, DataFrame], as_of=None,
                  entities=None) -> dict[str, int]:
    """Write the bronze table of each landed entity, replacing it; rows written per table."""
    when = run_time(as_of)
    frames = {
        f"bronze_{entity}": bronze_table(landed[entity], ENTITIES[entity][1], when)
        for entity in entities or list(ENTITIES)
    }
    return ns.write_all(frames)


# How each silver and gold table is built, and from which stored tables.
DERIVED = {
    "silver_customers": (silver.silver_customers, ["bronze_customers"]),
    "silver_products": (silver.silver_products, ["bronze_products"]),
    "customer_history": (lambda customers, _: history.customer_history(customers), ["bronze_customers"]),
    "silver_orders": (silver.silver_orders, ["bronze_orders", "silver_customers"]),
    "silver_order_items": (silver.silver_order_items, ["bronze_order_items", "silver_orders", "silver_products"]),
    "silver_quarantine": (silver.silver_quarantine, [
        "bronze_orders", "bronze_order_items", "silver_customers", "silver_orders", "silver_products"]),
    "gold_daily_sales": (gold.gold_daily_sales, ["silver_orders", "silver_order_items"]),
    "gold_product_sales": (gold.gold_product_sales, ["silver_order_items", "silver_products"]),
    "gold_customer_sales": (gold.gold_customer_sales, ["silver_orders", "silver_order_items", "silver_customers"]),
}
# Tables of one step do not depend on each other and are written together.
STEPS = [
    ["silver_customers", "silver_products", "customer_history"], ["silver_orders"], ["silver_order_items", "silver_quarantine"], GOLD_TABLES,
]


def build_tables(ns: Namespace, tables: list[str], as_of=None) -> dict[str, int]:
    """Build and write silver and gold ``tables`` from this namespace's stored tables; rows written per table."""
    when = run_time(as_of)
    counts = {}
    for step in STEPS:
        frames = {}
        for table in step:
            if table in tables:
                build, parents = DERIVED[table]
                frames[table] = build(*[ns.read(p) for p in parents], when)
        if frames:
            counts.update(ns.write_all(frames))
    return counts


def rows_in_and_out(ns: Namespace, counts: dict[str, int]) -> list[tuple[str, int | None, int]]:
    """Every table written by a run with its rows in and out.

    The rows in are the bronze rows that a silver table was built from; the
    other layers have None.
    """
    def rows_in(table: str) -> int | None:
        bronze = [p for p in DERIVED.get(table, (None, []))[1] if p in BRONZE_TABLES]
        return sum(counts[p] if p in counts else ns.read(p).count() for p in bronze) if bronze else None

    return [(table, rows_in(table), n) for table, n in counts.items()]


def report_load(ns: Namespace, counts: dict[str, int]) -> None:
    """Replace the table ``load_report``: rows in and out of every table written by a run."""
    report = ns.spark.createDataFrame(rows_in_and_out(ns, counts), REPORT_SCHEMA).coalesce(1)
    table_overwrite(report, ns.catalog, ns.schema, "load_report", location=ns.location)


def load_table(
    spark: SparkSession, landed: dict[str, DataFrame], table: str, catalog: str | None, schema: str,
    location: str | None = None, as_of=None,
) -> DataFrame:
    """Write ``table`` and every table it is built from, replacing them; returns the table read back."""
    needed = [table]
    for name in needed:
        needed += [p for p in DERIVED.get(name, (None, []))[1] if p not in needed]
    when = run_time(as_of)
    ns = Namespace(spark, catalog, schema, location)
    counts = ingest_bronze(ns, landed, when, [e for e in ENTITIES if f"bronze_{e}" in needed])
    counts.update(build_tables(ns, needed, when))
    report_load(ns, counts)
    return ns.read(table)


def full_refresh(
    spark: SparkSession,
    landed: dict[str, DataFrame],
    catalog: str | None,
    schema: str,
    location: str | None = None,
    as_of=None,
) -> DataFrame:
    """Rebuild all twelve tables of one namespace from the landed rows; rows per table.

    ``landed`` maps each entity (customers, products, orders, order_items) to
    its landed rows (see :func:`refinery.plans.retail.read_landed_tables`).
    One audit time stamps every table of the run.
    """
    counts = rebuild(Namespace(spark, catalog, schema, location), landed, as_of)
    return counts_frame(spark, {t: counts[t] for t in ALL_TABLES})


def rebuild(ns: Namespace, landed: dict[str, DataFrame], as_of=None) -> dict[str, int]:
    """Write all twelve tables of a namespace from the landed rows; rows written per table."""
    when = run_time(as_of)
    counts = ingest_bronze(ns, landed, when)
    counts.update(build_tables(ns, SILVER_TABLES + GOLD_TABLES, when))
    report_load(ns, counts)
    return counts


def full_refresh_from_folder(
    spark: SparkSession, landing_dir: str, catalog: str | None, schema: str,
    location: str | None = None, as_of=None, fmt: str = "parquet",
) -> DataFrame:
    """:func:`full_refresh` over the four landed files in ``landing_dir``."""
    return full_refresh(spark, read_landed_tables(spark, landing_dir, fmt), catalog, schema,
                        location, as_of)


def silver_transform(spark: SparkSession, catalog: str | None, schema: str, as_of=None) -> DataFrame:
    """Run the silver step on a namespace whose bronze tables exist; rows per silver table."""
    ns = Namespace(spark, catalog, schema)
    counts = build_tables(ns, SILVER_TABLES, as_of)
    report_load(ns, counts)
    return counts_frame(spark, {t: counts[t] for t in SILVER_TABLES})


def logged_silver_transform(spark: SparkSession, catalog: str | None, schema: str, as_of=None) -> DataFrame:
    """:func:`silver_transform`, with its rows in and out added to the table ``cleaning_run_log``.

    Returns this run's five rows.  The log's files outlive the session, so a
    catalog that has forgotten the table finds all earlier runs again.
    """
    ns, when = Namespace(spark, catalog, schema), run_time(as_of)
    counts = build_tables(ns, SILVER_TABLES, when)
    rows = [(*row, when) for row in rows_in_and_out(ns, counts)]
    run = spark.createDataFrame(rows, f"{REPORT_SCHEMA}, run_at timestamp")
    path = f"{ns.location}/cleaning_run_log"
    run.coalesce(1).write.mode("append").parquet(path)
    point_table(spark, qualified(catalog, schema, "cleaning_run_log"), path)
    return run


def stage_counts_from_tables(spark: SparkSession, catalog: str | None, schema: str) -> DataFrame:
    """Row count of every table present in the namespace, read from the stored tables."""
    ns = Namespace(spark, catalog, schema)
    parts = [ns.read(t).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows") for t in ALL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_setup(
    spark: SparkSession, catalog: str | None, schema: str, landing_folder: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Ensure the namespace and its landing folder exist, then list the landed files.

    The landing folder defaults to ``landing`` inside the namespace's location.
    An empty or new folder gives zero rows.
    """
    ensure_namespace(spark, catalog, schema, location)
    folder = landing_folder or namespace_location(spark, catalog, schema) + "/landing"
    ensure_folder(spark, folder)
    return landing_inventory(spark, folder)


__all__ = [
    "BRONZE_TABLES", "GOLD_TABLES", "SILVER_TABLES", "Namespace", "build_tables", "counts_frame",
    "full_refresh", "full_refresh_from_folder", "ingest_bronze", "landing_setup", "load_table",
    "logged_silver_transform", "rebuild", "report_load", "rows_in_and_out", "silver_transform", "stage_counts_from_tables",
]
