"""Near-duplicate documents through an exact Jaccard join on word shingles.

A document is the set of its five-word shingles.  With all sets in one global
order, rare shingles first, two sets that overlap enough must share shingles
near their beginnings.  A prefix that reaches ``k`` shingles further than the
shortest sufficient one must share at least ``k``.  Every document picks its own
``k``: where many documents hold the same shingles, a longer prefix costs some
rows but rules out far more candidates.

The order comes from a frequency table of fixed size that counts the shingles
of all documents in slots.  Any order gives exact results; a good one makes
the candidates few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.components import connected_components
from refinery.llm.storage import materialize

SHINGLE = 5
PERCENT = 75
SLOT_BITS = 22
SLOTS, BLOCK = 1 << SLOT_BITS, 1 << 10
MARKS = 1 << 26
LEAST_SHARED, MOST_SHARED = 32, 64
CANDIDATE_COST = 1000
ROWS_PER_PART = 10_000
WORDS_AT_ONCE = 100_000
ROWS_AT_ONCE = 200_000
MEMBERS, VISITORS = 256, 4096

FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


@cache
def _powers(factor: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, factor, dtype=np.uint64))


def shingles(text: str | None, words: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A-Z are lower-cased; words are what stands between ASCII white space.  A
    text with fewer words is one shingle, one without words has none.  Texts
    of any length are worked through in windows.
    """
    # Hashes of byte ranges follow from running sums, so no word is handled on its own.
    found, tokens = [], (text or "").encode("utf-8", "surrogatepass").lower().split()
    for at in range(0, max(len(tokens) - words + 1, min(len(tokens), 1)), WORDS_AT_ONCE):
        raw = np.frombuffer(b" ".join(tokens[at : at + WORDS_AT_ONCE + words - 1]), dtype=np.uint8)
        size = 1 << len(raw).bit_length()
        gaps = np.flatnonzero(raw == 32)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(raw))
        span = min(words, len(starts))
        starts, ends = starts[: len(starts) - span + 1], ends[span - 1 :]
        sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[raw] * _powers(FACTOR, size)[: len(raw)]))
        value = (sums[ends] - sums[starts]) * _powers(pow(FACTOR, -1, 1 << 64), size)[starts]
        found.append(_mix(value))
    return np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.uint64)


def _mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def set_id(tokens: np.ndarray) -> int:
    """One signed 64-bit name for a set of shingles; equal sets have equal names."""
    total = _mix(tokens ^ np.uint64(FACTOR)).sum(dtype=np.uint64) + np.uint64(len(tokens))
    return int(_mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def shortest_prefix(size: int) -> int:
    """Shingles that a sufficient overlap with any other set can miss, plus one."""
    return size - -(-PERCENT * size // 100) + 1


class Frequencies(NamedTuple):
    """Shingle counts of all documents by slot, and the count of an ordinary slot."""

    counts: np.ndarray
    usual: float

    def of(self, tokens: np.ndarray) -> np.ndarray:
        return self.counts[(tokens >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]

    def sharing(self, tokens: np.ndarray) -> np.ndarray:
        """How many other documents seem to hold each shingle: what exceeds an ordinary slot."""
        return np.maximum(self.of(tokens) - self.usual - 2 * np.sqrt(self.usual), 0)


def choose_prefix(tokens: np.ndarray, frequencies: Frequencies) -> tuple[np.ndarray, int]:
    """The prefix of a set in the global order and the number ``k`` of shingles to share.

    A longer prefix costs a row per shingle.  Of all meetings with other
    documents, at most a ``k``-th can be with documents that share ``k``
    shingles, and each such candidate costs as much as ``CANDIDATE_COST`` rows.
    One meeting is expected of any document, and more where shingles are frequent.
    ``k`` is at least 32, or the whole sufficient overlap of a small set.
    """
    ordered = tokens[np.lexsort((tokens, frequencies.of(tokens)))]
    base = shortest_prefix(len(tokens)) - 1
    overlap = len(tokens) - base
    share = np.arange(min(LEAST_SHARED, overlap), min(MOST_SHARED, overlap) + 1)
    meetings = 1 + np.cumsum(frequencies.sharing(ordered))[base + share - 1]
    needed = int(share[(share + CANDIDATE_COST * meetings / share).argmin()])
    return ordered[: base + needed], needed


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size and name of each document's set, then this task's shingle counts by slot."""
    counts, seen = np.zeros(SLOTS, dtype=np.uint32), set()
    for batch in batches:
        rows = []
        for text in batch.pop("text"):
            tokens = shingles(text)
            name = set_id(tokens)
            rows.append((len(tokens), name))
            if name not in seen:
                seen.add(name)
                slots, times = np.unique(tokens >> np.uint64(64 - SLOT_BITS), return_counts=True)
                counts[slots.astype(np.int64)] += times.astype(np.uint32)
        yield batch.assign(n_shingles=[r[0] for r in rows], set_id=[r[1] for r in rows], block=None, counts=None)
    blocks = counts.reshape(-1, BLOCK)
    yield pd.DataFrame({
        "doc_id": None, "text_hash": None, "n_shingles": None, "set_id": None,
        "block": range(len(blocks)), "counts": [b.tobytes() for b in blocks],
    })


def _frequencies(blocks: DataFrame) -> Frequencies:
    """The tasks' counts added up.

    The table has ``SLOTS`` numbers, however large the corpus.
    """
    add = lambda rows: pd.DataFrame({
        "block": rows["block"].iloc[:1],
        "counts": [sum(np.frombuffer(c, dtype=np.uint32).astype(np.uint64) for c in rows["counts"]).tobytes()],
    })
    total = np.zeros((SLOTS // BLOCK, BLOCK))
    for row in blocks.select("block", "counts").groupBy("block").applyInPandas(add, "block int, counts binary").collect():
        total[row["block"]] = np.frombuffer(row["counts"], dtype=np.uint64)
    return Frequencies(total.ravel().astype(np.float32), float(total.mean()))


def link_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their sets' intersection is at least 75 percent of
    their union.  ``component_id`` is the smallest id that links reach; a
    document without words links with nothing.  Equal sets are compared once.
    Rows without an id link like others but never name a component; repeated
    rows each get their result; an empty table gives no rows.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = "doc_id long, text_hash long, n_shingles long, set_id long, block int, counts binary"
    summary = materialize(rows.mapInPandas(_summaries, schema), "shingle-sets")
    sets = summary.filter("block is null").drop("block", "counts")
    frequencies = spark.sparkContext.broadcast(_frequencies(summary.filter("block is not null")))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, parts, size = set(), [], 0
        for batch in batches:
            for text in batch["text"]:
                tokens = shingles(text)
                name = set_id(tokens)
                if not len(tokens) or name in seen:
                    continue
                seen.add(name)
                prefix, needed = choose_prefix(tokens, frequencies.value)
                # Shingles of very many documents are dealt to several groups.
                spread = frequencies.value.sharing(prefix) // ROWS_PER_PART + 1
                group = np.where(spread > 1, abs(name) % spread.astype(np.int64), -1)
                parts.append((prefix.view(np.int64), group, name, len(tokens), needed))
                size += len(prefix)
                if size >= ROWS_AT_ONCE:
                    yield _prefix_rows(parts)
                    parts, size = [], 0
        if parts:
            yield _prefix_rows(parts)

    # Most shingles belong to one set only and end here.
    group = Window.partitionBy("shingle", "part")
    spread = F.col("part") >= 0
    shared = materialize(
        documents.select("text").mapInPandas(prefixes, "shingle long, part int, set_id long, size int, needed int")
        .withColumn("low", F.min("set_id").over(group)).withColumn("high", F.max("set_id").over(group))
        .withColumn("least", F.when(spread, F.lit(1)).otherwise(F.min("needed").over(group)))
        .withColumn("sets", F.when(spread, F.lit(1 << 40)).otherwise(F.count("*").over(group)))
        .filter((F.col("low") != F.col("high")) | spread).drop("low", "high", "part").distinct(), "shared-shingles",
    )
    # Now that the number of sets with each shingle is known, the same argument
    # holds once more: whoever shares k of a set's r shared shingles shares one of
    # its r - k + 1 rarest.  Sets with fewer than k have no partner at all.
    own = Window.partitionBy("set_id")
    smallest_partner = F.ceil(F.ceil(F.col("size") * PERCENT / 100) * PERCENT / 100)
    k = F.greatest(F.min("least").over(own), F.least(F.lit(LEAST_SHARED), smallest_partner))
    rare = materialize(
        shared.withColumn("held", F.count("*").over(own)).withColumn("spare", F.col("held") - k)
        .withColumn("place", F.row_number().over(own.orderBy("sets", "shingle")))
        .filter("place <= spare + 1")
        .select("shingle", "set_id", ((F.col("held") - F.col("needed")) / F.col("size")).alias("common")),
        "rare-shingles",
    )
    found = materialize(
        rare.select("set_id", F.col("set_id").alias("component"), F.lit(1).cast("long").alias("members")).distinct(),
        "components",
    )
    contents = _contents(documents, sets, found, frequencies)
    # Groups of near copies grow around their most ordinary member, then around the
    # largest component.  Sets that are still apart and share a rare shingle are
    # guests of the same component in the last pass, where they meet each other.
    for visitors_too in (False, True):
        links = materialize(_linked(_meetings(rare, found), found, contents, visitors_too), "links")
        found = _merge(found, links)

    named = sets.join(found.drop("members"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    smallest = materialize(
        named.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest")), "components"
    )
    return named.join(smallest, "component", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _prefix_rows(parts: list[tuple]) -> pd.DataFrame:
    sizes = [len(p[0]) for p in parts]
    columns = {name: np.concatenate([p[i] for p in parts]) for i, name in enumerate(("shingle", "part"))}
    columns |= {name: np.repeat([p[i] for p in parts], sizes) for i, name in ((2, "set_id"), (3, "size"), (4, "needed"))}
    return pd.DataFrame(columns)


def likely_texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row`` and ``text`` of all documents whose ``row`` is in ``wanted``, and of few others.

    ``row`` is a text's hash and its document's id.  The wanted rows are marked
    in a table of ``MARKS`` bits, however many they are, so that other texts
    end where they are read and need not be moved.
    """
    slot = F.xxhash64("row").bitwiseAND(MARKS - 1)
    part = F.shiftright(slot, 15)
    marks = np.zeros((MARKS >> 15, 1 << 12), dtype=np.uint8)
    for at, bits in wanted.groupBy(part).agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << 15) - 1))).collect():
        marks[at] = np.frombuffer(bits, dtype=np.uint8)
    table = documents.sparkSession.sparkContext.broadcast(marks.ravel())

    @F.pandas_udf("boolean")
    def marked(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((table.value[at >> 3] >> (at & 7)) & 1 == 1)

    row = F.struct(F.xxhash64("text").alias("text_hash"), F.col("doc_id").cast("long").alias("doc_id"))
    return documents.select(row.alias("row"), "text").filter(marked(slot))


def _contents(documents: DataFrame, sets: DataFrame, hopeful: DataFrame, frequencies: Broadcast) -> DataFrame:
    """The sets that may have a partner: all shingles as bytes, those of the prefix first."""
    wanted = materialize(
        sets.join(hopeful, "set_id").groupBy("set_id").agg(F.min(F.struct("text_hash", "doc_id")).alias("row")), "wanted",
    )

    @F.pandas_udf("content binary, prefix int, needed int")
    def content(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            tokens = shingles(text)
            prefix, needed = choose_prefix(tokens, frequencies.value)
            rest = np.setdiff1d(tokens, prefix, assume_unique=True)
            rows.append((np.concatenate([prefix, rest]).tobytes(), len(prefix), needed))
        return pd.DataFrame(rows, columns=["content", "prefix", "needed"])

    # Rows without an id match as well: structs are equal where both lack a field.
    return materialize(
        likely_texts(documents, wanted).join(wanted, "row").dropDuplicates(["row"])
        .select("set_id", content("text").alias("set")).select("set_id", "set.*"), "contents",
    )


def _meetings(rare: DataFrame, found: DataFrame) -> DataFrame:
    """Sets and the components (``target``) that they visit, one for each of their rare shingles.

    All sets with a shingle visit the largest component that holds it, or of
    equal ones that with the most shingles in common with others.  So there are
    never more visits than rare shingles.
    """
    placed = rare.join(found, "set_id")
    held = placed.groupBy("shingle", F.col("component").alias("target")).agg(
        F.first("members").alias("members"), F.max("common").alias("common")
    )
    best = held.groupBy("shingle").agg(F.max_by("target", F.struct("members", "common", "target")).alias("target"))
    return placed.join(best, "shingle").filter("component != target").select("set_id", "component", "target").distinct()


def _linked(meetings: DataFrame, found: DataFrame, contents: DataFrame, visitors_too: bool) -> DataFrame:
    """Pairs of components ``a``, ``b`` of which a set of one links to a set of the other.

    The target's sets are dealt to blocks, and a visiting set goes to each
    block once, not once for each pair.  Targets with very many visitors get
    several copies of their blocks, so that no task receives them all.  With
    ``visitors_too`` the visitors of a target are dealt to its blocks as well,
    so they also meet each other.
    """
    visits = materialize(meetings, "meetings")
    hosts = found.select("set_id", "component", F.col("component").alias("target")).join(
        visits.select("target").distinct(), "target", "left_semi"
    )
    if visitors_too:
        hosts = hosts.unionByName(visits)
    shape = visits.groupBy("target").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("parts")).join(
        hosts.groupBy("target").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("blocks")), "target"
    )
    dealt = lambda among: F.pmod(F.xxhash64("set_id"), F.col(among)).cast("int")
    each = lambda among: F.explode(F.sequence(F.lit(0), F.col(among) - 1))
    columns = ["set_id", "target", "component"]
    settled = hosts.join(shape, "target").select(
        *columns, each("parts").alias("part"), dealt("blocks").alias("block"), F.lit(False).alias("visits")
    )
    arriving = visits.join(shape, "target").select(
        *columns, dealt("parts").alias("part"), each("blocks").alias("block"), F.lit(True).alias("visits")
    )
    place = ["target", "part", "block"]
    return (
        settled.union(arriving).join(contents, "set_id").repartition(*place)
        .sortWithinPartitions(*place, "visits").mapInPandas(_compare, "a long, b long").distinct()
    )


class Block:
    """Sets that visitors are compared with, found through the shingles of their prefixes."""

    def __init__(self) -> None:
        self.sets, self.prefixes, self.needed, self.components = [], [], [], []
        self.index: tuple[np.ndarray, np.ndarray] | None = None

    def add(self, tokens: np.ndarray, prefix: int, needed: int, component: int) -> None:
        self.sets.append(tokens)
        self.prefixes.append(tokens[:prefix])
        self.needed.append(needed)
        self.components.append(component)

    def linked(self, tokens: np.ndarray, prefix: int, needed: int, component: int) -> set[int]:
        """Other components with a set that links to the visitor's."""
        if self.index is None:
            found = np.concatenate(self.prefixes)
            order = found.argsort()
            owners = np.repeat(np.arange(len(self.sets)), [len(p) for p in self.prefixes])
            self.index = found[order], owners[order]
        keys, owners = self.index
        first = np.searchsorted(keys, tokens[:prefix])
        times = np.searchsorted(keys, tokens[:prefix], side="right") - first
        at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        shared = np.bincount(owners[at], minlength=len(self.sets))
        likely = np.flatnonzero(shared >= np.minimum(self.needed, needed))
        links = {component}
        for i in likely[np.argsort(-shared[likely])]:
            # A component is joined already, so one link to it is as good as many.
            if self.components[i] not in links and _similar(tokens, self.sets[i]):
                links.add(self.components[i])
        return links - {component}


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between visitors and the sets of their block, whose rows come first."""
    place, block = None, Block()
    for batch in batches:
        links = []
        for row in batch.itertuples(index=False):
            entry = np.frombuffer(row.content, dtype=np.uint64), row.prefix, row.needed, row.component
            if place != (row.target, row.part, row.block):
                place, block = (row.target, row.part, row.block), Block()
            if not row.visits:
                block.add(*entry)
            elif block.sets:
                links += [(row.component, other) for other in block.linked(*entry)]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= PERCENT * (len(both) - common)


def _merge(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` after the links between its components."""
    joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("onward"))
    merged = materialize(
        found.join(joined, "component", "left").select("set_id", F.coalesce("onward", "component").alias("component")), "merged"
    )
    sizes = merged.groupBy("component").agg(F.count("*").alias("members"))
    return materialize(merged.join(sizes, "component").select("set_id", "component", "members"), "components")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Shingle count and component of every document."""
    return link_documents(documents).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every group of near-duplicates, the one with the smallest id.

    Documents without words all stay, and so do rows without an id that link
    to nothing; of repeated rows one stays.
    """
    kept = link_documents(documents).filter(F.col("component_id").eqNullSafe(F.col("doc_id")))
    kept = kept.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = (F.col("hash") == F.col("text_hash")) & F.col("id").eqNullSafe(F.col("doc_id"))
    return (
        rows.join(kept, same).dropDuplicates(["text_hash", "doc_id"])
        .select(*[F.col("row")[c].alias(c) for c in documents.columns])
    )
