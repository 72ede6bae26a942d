"""Scores by rank over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 200


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """Every distinct ``value`` of a column and the number of rows ``below`` it; NULL is below all others.

    Values are cut into ranges of roughly equal size, each counted by itself.
    Where the cuts lie affects the speed only.
    """
    cuts = df.agg(F.percentile_approx(column, [i / RANGES for i in range(1, RANGES)])).scalar()
    place = F.when(F.col("value").isNull(), -1).otherwise(F.size(F.filter("cuts", lambda cut: cut < F.col("value"))))
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    values = counts.withColumn("cuts", cuts).withColumn("range", place).drop("cuts")
    # One row for each range, so this window is small whatever the table's size.
    earlier = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = values.groupBy("range").agg(F.sum("n").alias("n")).select("range", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    within = F.sum("n").over(Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    return values.withColumn("within", F.coalesce(within, F.lit(0))).join(ranges, "range").select(
        "value", (F.col("earlier") + F.col("within")).alias("below")
    )


def with_rank_score(df: DataFrame, column: str, name: str, levels: int = 5) -> DataFrame:
    """``df`` with a score from 1 to ``levels``: 1 + the whole part of ``levels`` times the share of rows below.

    Equal values have equal scores.  The rows are compared with the least value
    of each score, so no join is needed.
    """
    total = df.agg(F.count("*")).scalar()
    score = (1 + F.floor(levels * F.col("below") / total)).cast("int")
    starts = rows_below(df, column).groupBy(score.alias("score")).agg(F.min("value").alias("least"))
    reached = F.filter("_starts", lambda start: start["least"] <= F.col(column))
    found = F.coalesce(F.array_max(F.transform(reached, lambda start: start["score"])), F.lit(1))
    return df.withColumn("_starts", starts.agg(F.collect_list(F.struct("score", "least"))).scalar()).withColumn(name, found).drop("_starts")
