"""Approximate nearest neighbours through multi-index hashing.

A rotation learned on a sample turns vectors into 64-bit codes whose Hamming
distance follows the Euclidean one.  Codes are cut into four substrings, each
with a bucket table of its own.  A code within the search radius must agree
with the query in at least one substring up to that substring's share of the
radius, so probing those buckets finds every such code; the found rows are
then ranked by their true distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.vector_blocks import best_rows, sample_vectors, search_blocks, usable_vectors

BITS, BANDS = 64, 4
BAND_BITS = BITS // BANDS
SAMPLE_ROWS = 8000
POPCOUNT = np.array([i.bit_count() for i in range(1 << BAND_BITS)], dtype=np.uint8)
BALLS = np.argsort(POPCOUNT, kind="stable").astype(np.uint16)
BALL_SIZES = np.cumsum(np.bincount(POPCOUNT))


class Coder(NamedTuple):
    """``mean`` and ``rotation`` make the codes; ``radius`` is the search radius in bits."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of four 16-bit substrings per vector."""
        bits = np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1, bitorder="little")
        return bits.view(np.uint16)


def fit_coder(sample: np.ndarray, k: int, recall: float = 0.97, rounds: int = 30, seed: int = 7) -> Coder:
    """Learn the rotation and the radius from a sample.

    Principal directions are turned step by step so that the signs lose little
    (iterative quantization); vectors with fewer than 64 dimensions get several
    turned copies.  The radius covers the share ``recall`` of the sample's own
    ``k`` nearest pairs; neighbours in the full table are nearer still.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    parts, left = [], BITS
    while left > 0:
        base = axes[: min(left, len(mean))].T
        projected = centred @ base
        turn = np.linalg.qr(rng.normal(size=(base.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, vt = np.linalg.svd(projected.T @ np.where(projected @ turn > 0, 1.0, -1.0))
            turn = u @ vt
        parts.append(base @ turn)
        left -= base.shape[1]
    coder = Coder(mean, np.hstack(parts), 0)
    codes, spans = coder.codes(sample), []
    for i in range(min(300, len(sample))):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance)[: min(k, len(sample) - 1)]
        spans.append(POPCOUNT[codes[near] ^ codes[i]].sum(axis=1))
    spans = np.concatenate(spans) if spans else np.zeros(1)
    return coder._replace(radius=int(np.quantile(spans, recall, method="higher")) if len(spans) else 0)


def band_radii(radius: int) -> list[int]:
    """Radius of each substring; at least one holds for any code within ``radius`` (-1: never probed)."""
    spare = radius + 1 - BANDS
    return [spare // BANDS + (i < spare % BANDS) for i in range(BANDS)]


def nearest_in_block(coder: Coder, k: int, query_ids, queries, ids, vectors) -> tuple:
    """Each query's ``k`` nearest rows among those that the bucket tables return.

    Where a block holds fewer than ``k`` codes within the radius, the query is
    compared with the whole block, so no query is left short of rows.
    """
    codes, wanted = coder.codes(vectors), coder.codes(queries)
    radii = band_radii(coder.radius)
    tables = []
    for band in range(BANDS):
        order = np.argsort(codes[:, band], kind="stable")
        counts = np.bincount(codes[:, band], minlength=1 << BAND_BITS)
        tables.append((order, np.cumsum(counts) - counts, counts))
    out = ([], [], [])
    for qid, query, code in zip(query_ids, queries, wanted, strict=True):
        hit = np.zeros(len(ids), dtype=bool)
        for band, (order, starts, counts) in enumerate(tables):
            if radii[band] < 0:
                continue
            probes = BALLS[: BALL_SIZES[min(radii[band], BAND_BITS)]] ^ code[band]
            probes = probes[counts[probes] > 0]
            sizes = counts[probes]
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit[order[np.repeat(starts[probes], sizes) + within]] = True
        rows = np.flatnonzero(hit)
        rows = rows[(POPCOUNT[codes[rows] ^ code].sum(axis=1) <= coder.radius) & (ids[rows] != qid)]
        if len(rows) < k:
            rows = np.flatnonzero(ids != qid)
        distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        best = best_rows(distance, ids[rows], k)
        for column, values in zip(out, (np.full(len(best), qid), ids[rows[best]], distance[best]), strict=True):
            column.append(values)
    return tuple(np.concatenate(column) for column in out)


def nearest_neighbours(table: DataFrame, query_every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of every row whose ``vec_id`` is divisible by ``query_every``.

    ``score`` is the Euclidean distance of the original vectors.  Vectors that
    are missing, zero, or hold missing or non-finite components take no part;
    extra columns are ignored and an empty table gives no rows.  The coder is
    fitted on at most ``SAMPLE_ROWS`` vectors; every vector is indexed.
    """
    vectors = usable_vectors(table, "vec_id", "embedding").filter(F.exists("vector", lambda v: v != 0))
    sample = sample_vectors(vectors, SAMPLE_ROWS)
    if not len(sample):
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    coder = fit_coder(sample, k)
    search = lambda *block: nearest_in_block(coder, k, *block)
    return search_blocks(vectors, F.col("vec_id") % query_every == 0, search, k, "double", descending=False)
