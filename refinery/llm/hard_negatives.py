"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors and candidates meet in tiles of bounded size.  A tile's scores are one
product of whole-number matrices by Strassen's scheme, which replaces one of
eight block products by additions at each level.  From every tile only the best
few rows of each anchor go on, first of its own label, then of the others within
the window that each positive allows.  Such short lists merge in any order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.storage import materialize
from refinery.llm.vector_blocks import best_rows, compare_blocks, usable_vectors

LEAF = 16
ANCHORS_AT_ONCE = 256


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two matrices of 64-bit whole numbers.

    Odd sides get a row or column of zeros.  Sums that overflow on the way
    wrap around and cancel out, so the result is exact whenever it fits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2 = strassen(a11 + a22, b11 + b22, leaf), strassen(a21 + a22, b11, leaf)
    p3, p4 = strassen(a11, b12 - b22, leaf), strassen(a22, b21 - b11, leaf)
    p5, p6 = strassen(a11 + a12, b22, leaf), strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    out = np.empty((2 * i, 2 * l), dtype=np.int64)
    out[:i, :l], out[:i, l:] = p1 + p4 - p5 + p7, p3 + p5
    out[i:, :l], out[i:, l:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:m, :n]


def tile_scores(anchors: pd.DataFrame, rows: pd.DataFrame):
    """Each anchor with the scores of all ``rows``."""
    candidates = np.stack(rows["vector"]).T
    for first in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors.iloc[first : first + ANCHORS_AT_ONCE]
        yield from zip(some.itertuples(), strassen(np.stack(some["vector"]), candidates), strict=True)


def _table(found: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(columns, zip(*found, strict=True), strict=True)}
                        if found else {name: [] for name in columns})


def mine_hard_negatives(
    table: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 10,
    lowest: int = 30, highest: int = 90, scale: int = 256,
) -> DataFrame:
    """For each anchor and positive the highest-scoring rows of other labels within the positive's window.

    Anchors are the rows whose ``vec_id`` is divisible by ``anchor_every``.  An
    anchor's positives are the ``positives`` other rows of its ``label`` with
    the highest scores.  A negative's score lies between ``lowest`` and
    ``highest`` percent of the positive's.  Scores are inner products of
    ``floor(scale * x)``; ties go to the smaller ``vec_id``.

    Rows without an id, label or vector, or with a missing or non-finite
    component, take no part, nor do vectors whose length isn't the usual one.
    Of rows that share an id one is used.  Extra columns are ignored, and an
    empty table gives no rows.
    """
    rows = usable_vectors(table.filter(F.col("label").isNotNull()), "vec_id", "embedding", "label")
    rows = rows.withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale)))
    anchors = rows.filter(F.col("vec_id") % anchor_every == 0)

    def best_positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        ids, labels, found = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), []
        for anchor, scores in tile_scores(anchors, rows):
            alike = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
            best = alike[best_rows(-scores[alike], ids[alike], positives)]
            found.append((np.full(len(best), anchor.vec_id), ids[best], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def best_negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        ids, labels, found = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), []
        for anchor, scores in tile_scores(anchors, rows):
            other = labels != anchor.label
            for positive in anchor.positives:
                score = positive["positive_score"]
                inside = np.flatnonzero(other & (100 * scores >= lowest * score) & (100 * scores <= highest * score))
                best = inside[best_rows(-scores[inside], ids[inside], negatives)]
                same = [np.full(len(best), v) for v in (anchor.vec_id, positive["positive_id"], score)]
                found.append((*same, ids[best], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def ranked(found: DataFrame, by: list[str], kind: str, k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    schema = "anchor_id long, positive_id long, positive_score long"
    near = ranked(compare_blocks(anchors, rows, best_positives, schema), ["anchor_id"], "positive", positives)
    chosen = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    asked = materialize(anchors.join(chosen, "vec_id"), "anchors-with-positives")
    found = compare_blocks(asked, rows, best_negatives, f"{schema}, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
