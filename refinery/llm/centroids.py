"""Exact k-means on whole-number vectors, with most centroids ruled out in a rotated space.

The vectors are turned so that their leading coordinates carry most of the
variance.  Of the others only the length is kept.  The squared distance in the
leading coordinates plus the squared difference of those lengths is never more
than the true squared distance, so a centroid whose bound is beyond the nearest
one found can't win.  The rest are compared in whole numbers, which makes the
result exact and the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.storage import materialize

LEADING = 16


def whole_vectors(table: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` (``floor(scale * x)``) of the rows with ``dimensions`` finite components."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = table.filter(F.col("vec_id").isNotNull() & (F.size(x) == dimensions) & finite)
    return kept.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
    )


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(-1, width)


def _summed(parts: DataFrame, key: str, width: int) -> dict[int, list]:
    """The elementwise sums of the lists in ``numbers`` for each ``key``, of which there are only a few."""
    sums = [F.sum(F.col("numbers")[i]) for i in range(width)]
    return {row[key]: row["sums"] for row in parts.groupBy(key).agg(F.array(*sums).alias("sums")).collect()}


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Axes of all vectors as columns, those of the largest variance first."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            # A column of ones adds the plain sums and the number of rows to the products.
            x = np.pad(matrix(batch.column("vector"), dimensions).astype(float), ((0, 0), (0, 1)), constant_values=1)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"row": np.arange(dimensions + 1), "numbers": list(total)})

    parts = vectors.select("vector").mapInArrow(moments, "row long, numbers array<double>")
    sums = _summed(parts, "row", dimensions + 1)
    total = np.array([sums[i] for i in range(dimensions + 1)]) if sums else np.zeros((dimensions + 1, dimensions + 1))
    rows = max(total[-1, -1], 1)
    mean = total[-1, :-1] / rows
    return np.linalg.eigh(total[:-1, :-1] / rows - np.outer(mean, mean))[1][:, ::-1]


def split_rotated(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading rotated coordinates and the length of what the others hold."""
    rotated = vectors @ axes
    return rotated[:, :LEADING], np.linalg.norm(rotated[:, LEADING:], axis=1)


def nearest_centroids(
    vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    other_leading, other_rest = split_rotated(centroids.astype(float), axes)
    bound = np.stack([
        ((leading - p) ** 2).sum(axis=1) + (rest - r) ** 2 for p, r in zip(other_leading, other_rest, strict=True)
    ], axis=1)
    # A hair below the bound makes up for rounding in the rotated coordinates.
    sizes = ((leading**2).sum(axis=1) + rest**2)[:, None] + (other_leading**2).sum(axis=1) + other_rest**2
    bound -= 1e-9 * sizes + 1e-6
    cluster = bound.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero(bound[:, number] <= distance)
        found = ((vectors[open_] - centroid) ** 2).sum(axis=1)
        nearer = (found < distance[open_]) | ((found == distance[open_]) & (number < cluster[open_]))
        distance[open_[nearer]], cluster[open_[nearer]] = found[nearer], number
    return cluster, distance


def cluster_vectors(
    table: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Clusters of the vectors in ``embedding``, and the centroids they belong to.

    The first table has ``vec_id``, ``cluster`` and ``distance`` (squared) of
    every row used, the second ``cluster``, ``centroid``, ``vectors`` and
    ``inertia`` of every cluster with rows.  The first centroids are the
    vectors whose ids have the smallest hashes.  Each of the ``rounds`` moves
    every centroid to the rounded-down mean of its vectors; one without vectors
    stays.

    Rows without an id, without a vector, with another number of components or
    with a missing or non-finite one are left out.  Repeated rows count each
    time and extra columns are ignored.  With fewer vectors than ``clusters``
    there are fewer centroids, and an empty table gives no rows.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table, dimensions, scale)
    axes = principal_axes(vectors, dimensions)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = split_rotated(matrix(batch.column("vector"), dimensions), axes)
            width = leading.shape[1]
            lists = pa.ListArray.from_arrays(np.arange(len(leading) + 1, dtype=np.int32) * width, leading.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], [*batch.schema.names, "leading", "rest"])

    stored = "vec_id long, vector array<long>, leading array<double>, rest double"
    rotated = materialize(vectors.mapInArrow(rotate, stored), "rotated-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rotated.orderBy(draw, "vec_id", "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return (spark.createDataFrame([], "vec_id long, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<long>, vectors long, inertia long"))

    def nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, width = matrix(batch.column("vector"), dimensions), min(LEADING, dimensions)
        leading, rest = matrix(batch.column("leading"), width), batch.column("rest").to_numpy()
        return x, *nearest_centroids(x, leading, rest, centroids, axes)

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimensions + 1), dtype=np.int64)
            for batch in batches:
                x, cluster, _ = nearest(batch, centroids)
                np.add.at(total, cluster, np.pad(x, ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(total)), "numbers": list(total)})

        parts = rotated.drop("vec_id").mapInArrow(add_up, "cluster long, numbers array<long>")
        sums = _summed(parts, "cluster", dimensions + 1)
        centroids = np.array([
            [total // sums[i][-1] for total in sums[i][:-1]] if sums[i][-1] else centroid
            for i, centroid in enumerate(centroids.tolist())
        ], dtype=np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = nearest(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    assigned = materialize(rotated.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    places = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    totals = assigned.groupBy("cluster").agg(F.count("*").alias("vectors"), F.sum("distance").alias("inertia"))
    return assigned, places.join(totals, "cluster")
