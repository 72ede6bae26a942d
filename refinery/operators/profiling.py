"""Data-quality profiles: value audits, duplicate versions and column profiles.

Every profile is a grouped aggregate with map-side partial aggregation, so a
value carried by a third of all rows (NULL, a placeholder, a hot id) is
collapsed to one partial row per input partition before any shuffle.  Rules
are applied to distinct values only, after the grouping.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), as a Java regex character class.
UNICODE_SPACE = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def value_audit(
    df: DataFrame,
    raw_col: str,
    rule: Callable[[Column], Column],
    out_col: str,
    keeps_row: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per distinct raw text (NULL included): ``raw_<col>``, cleaned value, row count.

    With ``keeps_row`` a boolean column says whether the cleaned value lets
    the row survive.
    """
    counts = df.groupBy(raw_col).agg(F.count(F.lit(1)).alias("n_rows"))
    cleaned = rule(F.col(raw_col))
    cols = [F.col(raw_col).alias(f"raw_{raw_col}"), cleaned.alias(out_col)]
    if keeps_row is not None:
        cols.append(keeps_row(cleaned).alias("keeps_row"))
    return counts.select(*cols, F.col("n_rows"))


def duplicate_versions(df: DataFrame, table_name: str, key: str, attributes: Sequence[str],
                       time_col: str = "landed_at") -> DataFrame:
    """Ids on two or more rows, with their row, version and landing counts.

    Rows are first collapsed to distinct (id, attributes, landing time)
    combinations, so repeated copies cost one partial row each; versions
    compare NULL equal to NULL.
    """
    distinct_rows = df.filter(F.col(key).isNotNull()).groupBy(key, *attributes, time_col).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    version = F.struct(*[F.col(a) for a in attributes])
    per_id = distinct_rows.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count_distinct(version).cast("long").alias("n_versions"),
        F.count_distinct(time_col).cast("long").alias("n_files"),
    )
    return per_id.filter(F.col("n_rows") >= 2).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("record_id"),
        "n_rows", "n_versions", "n_files",
        (F.col("n_versions") > 1).alias("conflicting"),
    )


def column_profile(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Per text column: rows, NULLs, empty, blank, padded and distinct values.

    The table is unpivoted to (column, value) pairs, so one aggregation with a
    single shuffle profiles every column; distinct values are counted on the
    (column, value) grouping, which the map side already collapses.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        ids=[], values=list(columns), variableColumnName="column_name", valueColumnName="value"
    )
    v = F.col("value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = (v != "") & v.rlike("^" + UNICODE_SPACE + "+$")
    padded = v.rlike("^" + UNICODE_SPACE + "|" + UNICODE_SPACE + "$")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(v == "", F.col("n"))), F.lit(0)).cast("long").alias("n_empty"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("long").alias("n_blank"),
        F.coalesce(F.sum(F.when(padded, F.col("n"))), F.lit(0)).cast("long").alias("n_padded"),
        F.count("value").cast("long").alias("n_distinct"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_null", "n_empty",
             "n_blank", "n_padded", "n_distinct")
