"""Cutting a job into steps whose results live in the cluster's shared folder.

A step that is used more than once, or that ends an iteration, is written as
Parquet under the folder that ``spark.checkpoint.dir`` names and read back.
Every executor can read it there, so a lost executor costs only its own tasks
and never the work of earlier steps.  The folders stay until the operator of
the cluster empties the shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from refinery.sources.tables import shared_folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared folder; nothing is created yet.

    A single-machine session without ``spark.checkpoint.dir`` gets a temporary
    folder; on a cluster the missing setting is an error.
    """
    if spark.sparkContext.master.startswith("local[") or spark.sparkContext.master == "local":
        if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="refinery-"))
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back, with its lineage cut."""
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
