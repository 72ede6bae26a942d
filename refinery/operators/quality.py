"""Row filters, key checks and rejection records.

Key checks are written as semi and anti joins with no strategy hint: Spark
(with adaptive execution) broadcasts a parent key list only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold``, sort-merges otherwise,
and splits a skewed child partition (one hot customer or product) at runtime.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all(conds: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.filter(_all([F.col(c).isNotNull() for c in cols]))


def require_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is non-NULL and above 0."""
    return df.filter(F.col(col) > 0)


def require_not_blank(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is non-NULL and not the empty string."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != ""))


def key_projection(df: DataFrame, key: str) -> DataFrame:
    """Narrow a parent table to its key column, so that scans read one column."""
    return df.select(key)


def enforce_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Keep child rows whose ``key`` exists in ``parent`` (exact match; NULL never matches)."""
    return child.join(key_projection(parent, key), key, "left_semi")


def enforce_foreign_keys(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Chain of :func:`enforce_foreign_key`, one per ``{key: parent}`` entry."""
    for key, parent in parents.items():
        child = enforce_foreign_key(child, parent, key)
    return child


def find_orphans(
    child: DataFrame, parent: DataFrame, key: str, include_null: bool = True
) -> DataFrame:
    """Child rows whose ``key`` is not in ``parent``.

    With ``include_null`` a NULL key counts as an orphan; without it rows with
    a NULL key are skipped.  NULL keys never match, so they bypass the join
    instead of all hashing to one shuffle partition.
    """
    with_key = child.filter(F.col(key).isNotNull())
    orphans = with_key.join(key_projection(parent, key), key, "left_anti")
    if include_null:
        orphans = orphans.unionByName(child.filter(F.col(key).isNull()))
    return orphans


def rejection_record(
    df: DataFrame,
    record_col: str,
    related_col: str,
    reason: str,
    source: str,
) -> DataFrame:
    """Reshape failed rows to ``record_id, related_id, rejection_reason, source_table``."""
    return df.select(
        F.col(record_col).cast("string").alias("record_id"),
        F.col(related_col).cast("string").alias("related_id"),
        F.lit(reason).alias("rejection_reason"),
        F.lit(source).alias("source_table"),
    )


def union_rejections(*frames: DataFrame) -> DataFrame:
    """Append rejection sets by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stamp_value(as_of=None) -> Column:
    """The processing time of a run: ``as_of`` when given, else the query's current time."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def audit_stamp(df: DataFrame, name: str, as_of=None) -> DataFrame:
    """Append a processing-time column; ``as_of`` pins one time for a whole run."""
    return df.withColumn(name, stamp_value(as_of))
