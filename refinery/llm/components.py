"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that the links ``a``, ``b`` reach.

    Every round takes the smallest label among a node and its neighbours and
    then follows that label one step further, so long chains shrink quickly.
    Each round's labels are written to the shared folder.
    """
    edges = materialize(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select("b", "a")).distinct(), "edges",
    )
    labels = materialize(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node").agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("near"))
        onward = labels.select(F.col("node").alias("near"), F.col("component").alias("onward"))
        moved = materialize(
            lower.join(onward, "near", "left")
            .select("node", F.least("near", "onward").alias("component"), F.col("component").alias("before")), "labels",
        )
        labels = moved.select("node", "component")
        if moved.filter(F.col("component") != F.col("before")).isEmpty():
            return labels
