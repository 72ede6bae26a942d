"""Packing documents into as few training sequences as possible by the best-two-fit rule.

A sequence is filled with the largest documents that fit, one after another.
When nothing fits any more, its smallest document makes room for two others if
they fill the gap more tightly.

How a sequence is filled depends only on which lengths are left, and there are
no more different lengths than tokens in a sequence.  So the rule runs on the
number of documents of each length, and a filling is repeated while its lengths
last, as it would be one by one.  Documents of one length are then numbered, and
their numbers name their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.packing import WordTokenizer
from refinery.llm.storage import materialize

WINDOW = 2048
END_OF_DOCUMENT = 0
DOCUMENTS_AT_ONCE = 512


def best_pair(left: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum up to ``room``; of equal sums the most uneven one."""
    sizes = np.flatnonzero(left[: room + 1])
    partner = np.searchsorted(sizes, room - sizes, side="right") - 1
    own = np.arange(len(sizes))
    valid = (partner > own) | ((partner == own) & (left[sizes] > 1))
    if not valid.any():
        return None
    small = int(np.argmax(np.where(valid, sizes + sizes[partner], 0)))
    return int(sizes[small]), int(sizes[partner[small]])


def fill(left: np.ndarray, window: int) -> dict[int, int]:
    """The lengths that go into the next sequence, with how often each; ``left`` counts the unpacked ones."""
    left, filling, gap = left.copy(), {}, window
    while len(fits := np.flatnonzero(left[: gap + 1])):
        size = int(fits[-1])
        filling[size] = min(int(left[size]), gap // size)
        left[size] -= filling[size]
        gap -= filling[size] * size
    smallest = min(filling)
    pair = best_pair(left, gap + smallest) if gap else None
    if pair and sum(pair) > smallest:
        filling[smallest] -= 1
        for size in pair:
            filling[size] = filling.get(size, 0) + 1
    return {size: n for size, n in filling.items() if n}


class Places(NamedTuple):
    """Where documents of one length go: those numbered from ``first`` to before ``last``.

    ``each`` of them go into every sequence from ``sequence`` on, the first at ``at``.
    """

    length: int
    first: int
    last: int
    each: int
    sequence: int
    at: int


def plan(counts: np.ndarray, window: int = WINDOW) -> list[Places]:
    """Places for ``counts[n]`` documents of each length ``n`` from 1 to ``window``."""
    left, sequence, places = counts.copy(), 0, []
    while left.any():
        filling, at = fill(left, window), 0
        times = min(int(left[size]) // n for size, n in filling.items())
        for size, n in filling.items():
            first = int(counts[size] - left[size])
            places.append(Places(size, first, first + n * times, n, sequence, at))
            at += n * size
            left[size] -= n * times
        sequence += times
    return places


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def cut_documents(documents: DataFrame, vocabulary_path: str, window: int) -> DataFrame:
    """Token ids of every document with the closing id, in pieces of at most ``window``.

    ``ids`` holds them as little-endian unsigned 32-bit numbers.  ``part`` and
    ``nth`` number the pieces of one length.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(window + 1, dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                some, rows = batch.slice(first, DOCUMENTS_AT_ONCE), []
                for row, ids in enumerate(_tokenizer(definition.value).encode(some.column("text").to_pylist())):
                    ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), window)):
                        held = ids[start : start + window]
                        rows.append((row, piece, start, len(held), held.tobytes(), part, seen[len(held)]))
                        seen[len(held)] += 1
                of, *columns = zip(*rows, strict=True)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").take(pa.array(of)), *arrays],
                    ["doc_id", "piece", "start", "length", "ids", "part", "nth"],
                )

    schema = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return materialize(rows.mapInArrow(encode, schema), "document-pieces")


def pack_tightly(documents: DataFrame, vocabulary_path: str, window: int = WINDOW) -> DataFrame:
    """Every document's pieces (``piece``, ``start``, ``length``, ``ids``) with their ``sequence_id`` and ``offset``.

    Only documents longer than ``window`` are cut.  Missing texts are empty
    documents of the closing id alone, repeated rows are packed one by one,
    other columns are ignored, and an empty table gives no rows.
    """
    pieces = cut_documents(documents, vocabulary_path, window)
    held = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(window + 1, dtype=np.int64)
    for length, n in held.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = documents.sparkSession.createDataFrame(
        plan(counts, window), "length long, first long, last long, each long, sequence long, at long"
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # There are few places, whatever the number of documents; each part needs those that its numbers reach.
    reached = held.join(F.broadcast(places), "length").filter("first < before + n and last > before")
    turn = F.col("before") + F.col("nth") - F.col("first")
    placed = pieces.join(reached.hint("shuffle_hash"), ["length", "part"]).filter((turn >= 0) & (turn < F.col("last") - F.col("first")))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids", (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
        (F.col("at") + turn % F.col("each") * F.col("length")).alias("offset"),
    )
