"""Namespaces, table writes and reads, and shared storage folders.

Tables are Parquet files registered in Spark's catalog under
``catalog.schema.table``.  Each table lives in its own folder inside the
namespace's location, so a rerun in a new process (whose session catalog may
have forgotten the table) can still replace it instead of failing on an
existing folder.  A Parquet overwrite is not transactional: a run that stops
midway can leave a table half written, and rerunning the full refresh is the
recovery, since every table is rebuilt from its inputs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def quote_ident(name: str) -> str:
    """Back-quote one identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def qualified(catalog: str | None, schema: str, table: str | None = None) -> str:
    """``catalog.schema[.table]`` with every part quoted."""
    parts = ([catalog] if catalog else []) + [schema] + ([table] if table else [])
    return ".".join(quote_ident(p) for p in parts)


def ensure_namespace(
    spark: SparkSession, catalog: str | None, schema: str, location: str | None = None
) -> str:
    """Create ``catalog.schema`` when missing (each environment gets its own) and return its location."""
    sql = f"CREATE SCHEMA IF NOT EXISTS {qualified(catalog, schema)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)
    return namespace_location(spark, catalog, schema)


def namespace_location(spark: SparkSession, catalog: str | None, schema: str) -> str:
    """The storage location of a namespace, as the catalog reports it."""
    rows = spark.sql(f"DESCRIBE SCHEMA EXTENDED {qualified(catalog, schema)}").collect()
    for row in rows:
        if str(row[0]).strip().lower() == "location":
            return str(row[1]).rstrip("/")
    raise ValueError(f"namespace {schema} reports no location")


def table_overwrite(
    df: DataFrame, catalog: str | None, schema: str, table: str, fmt: str = "parquet",
    location: str | None = None, partition_by: Sequence[str] = (),
) -> str:
    """Create or fully replace ``catalog.schema.table`` with ``df``; returns the table name.

    ``location`` is the namespace's location when the caller already knows it.
    """
    spark = df.sparkSession
    name = qualified(catalog, schema, table)
    path = (location or namespace_location(spark, catalog, schema)) + "/" + table
    df.write.mode("overwrite").format(fmt).option("path", path).partitionBy(*partition_by).saveAsTable(name)
    return name


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the table ``name`` (qualified and quoted) read the Parquet files at ``path``."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def table_scan(spark: SparkSession, catalog: str | None, schema: str, table: str) -> DataFrame:
    """Read a table by its qualified name."""
    return spark.table(qualified(catalog, schema, table))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder on the cluster's file system when missing; returns its qualified path."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)
    return str(fs.makeQualified(hpath).toString())


def strip_scheme(path: str) -> str:
    """A path without its ``scheme://authority`` prefix and trailing slash."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state (``spark.checkpoint.dir``).

    Jobs never fall back to a machine-local temporary folder: on a cluster
    that would not survive the loss of the machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        checkpoint = spark.sparkContext.getCheckpointDir()
        value = checkpoint if checkpoint else None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return value.rstrip("/")
