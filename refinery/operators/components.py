"""Groups of ids that belong together because they share values, however long the chain."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(held: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``group`` of every id that shares a ``value`` with another one; ``group`` is its smallest id.

    ``held`` has a row for each ``id`` and ``value``; NULLs link nothing.  All
    ids with a value are linked to the smallest of them, so a value that very
    many ids share gives one link each and not one for every pair.  Each round
    then merges every id into its smallest neighbour and goes on with the links
    between what is left.  The rounds are stored under ``folder``, which all
    executors must reach.
    """
    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    smallest = held.groupBy("value").agg(F.min("id").alias("other"))
    links = store(held.join(smallest, "value").filter("id != other").select("id", "other").distinct())
    groups = store(links.select("id").union(links.select("other")).distinct().withColumn("group", F.col("id")))
    while not links.isEmpty():
        both = links.union(links.select("other", "id"))
        roots = _roots(store(both.groupBy("id").agg(F.least("id", F.min("other")).alias("root"))), store)
        groups = store(
            groups.join(roots.select(F.col("id").alias("group"), "root"), "group", "left")
            .select("id", F.coalesce("root", "group").alias("group"))
        )
        onward = roots.select(F.col("id").alias("other"), F.col("root").alias("other_root"))
        links = store(
            links.join(roots, "id").join(onward, "other").filter("root != other_root")
            .select(F.col("root").alias("id"), F.col("other_root").alias("other")).distinct()
        )
    return groups


def _roots(parents: DataFrame, store) -> DataFrame:
    """``parents`` with each ``root`` followed to the end; each step doubles the distance."""
    while True:
        up = parents.select(F.col("id").alias("root"), F.col("root").alias("above"))
        moved = store(parents.join(up, "root").select("id", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved")))
        parents = moved.select("id", "root")
        if moved.filter("moved").isEmpty():
            return parents
