"""Landed files to bronze: every field kept as text, plus the load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.quality import stamp_value


def bronze_table(landed: DataFrame, fields: list[str], as_of=None) -> DataFrame:
    """The landed rows unchanged (repeats, conflicts and NULL ids kept), stamped.

    Fields are cast to text so that a source with inferred types still yields
    the exact text layout; ``landed_at`` is carried and ``ingestion_timestamp``
    is one value for the whole run.
    """
    types = dict(landed.dtypes)
    text = [f if types.get(f) == "string" else F.col(f).cast("string").alias(f) for f in fields]
    landed_at = "landed_at" if types.get("landed_at") == "timestamp" else \
        F.col("landed_at").cast("timestamp").alias("landed_at")
    return landed.select(*text, landed_at, stamp_value(as_of).alias("ingestion_timestamp"))
