"""Reading landed files and listing a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refinery.sources.csv_records import read_csv_records


def csv_ingest(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a headered CSV whose quoted fields may hold commas, doubled quotes and line breaks.

    With a ``schema`` (the normal case) nothing is inferred and each field is
    read as declared; padding inside fields is kept.  Without one, every column
    is text unless ``infer`` asks Spark to guess types, which costs an extra
    pass and can damage data (an all-digit phone column loses leading zeros).

    A header that doesn't name the schema's columns in their order is an
    error, so no field lands in another's column.  ``multi_line`` costs the
    splitting of files; turn it off for large files without line breaks
    inside fields.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE").option("escape", '"').option("enforceSchema", False)
        .option("multiLine", multi_line)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_landed(
    spark: SparkSession,
    path: str,
    fields: list[str],
    fmt: str = "parquet",
) -> DataFrame:
    """Read one landed file (or folder of files) as all-text fields plus ``landed_at``.

    For CSV landings the text has no ``landed_at`` field: it is the time the
    file landed, taken from the file's metadata, and each file's own header
    places its fields.  Tables that already carry a
    ``landed_at`` column (such as Parquet landings) keep theirs, read as an
    instant (UTC-adjusted timestamp).  Only the named fields are selected, so a
    columnar scan reads nothing else.
    """
    from refinery.plans.schemas import text_schema

    if fmt == "csv":
        return read_csv_records(spark, path, fields).drop("malformed")
    # The declared text schema spares a footer-reading job per table and reads
    # every field as text whatever the writer's types were.
    return spark.read.format(fmt).schema(text_schema(fields)).load(path).select(*fields, "landed_at")


def landing_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per file directly inside ``landing_dir``: base name and size in bytes.

    The folder's own entries are listed through Hadoop's file system, so names
    that Spark's readers skip (``_x``, ``.x``) are listed too, and sub-folders
    are left alone.  An empty folder gives zero rows.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_dir)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    files = [(e.getPath().getName(), e.getLen()) for e in entries if e.isFile()]
    return spark.createDataFrame(files, "file_name string, size_bytes long")
