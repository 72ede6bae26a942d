"""Byte-pair encoding and decoding with a segment tree over pair ranks.

Each word starts as its bytes.  The leaves of a segment tree hold the merge
rank of every adjacent pair, with the position to break ties, so the root
names the leftmost pair of the lowest rank.  A merge changes three leaves, and
each change climbs one path of the tree; the word is done when the root holds
no pair that can merge.  Short words of equal size are merged side by side in
numpy.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from refinery.llm.pieces import DIGITS, LETTERS, SPACES, PieceEncoder, batches_of, byte_symbols

NONE = np.iinfo(np.int64).max
PLACE = 32
SIDE_BY_SIDE = 64
WORDS_AT_ONCE, ROWS_AT_ONCE = 4096, 500

ENDINGS = "'(?:[stmd]|re|ve|ll)"
FAST = re.compile(
    f"{ENDINGS}| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
FULL = regex.compile(
    ENDINGS + r"| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
BEYOND_FAST = re.compile("[^\x00-ɏ]")


class BytePairCoder:
    """Encoder and decoder for one byte-level vocabulary, given as its JSON text."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.borders = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        symbols = byte_symbols()
        self.first = np.array([vocabulary[s] for s in symbols], dtype=np.int64)
        pairs = np.array([(vocabulary[a] << PLACE) | vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        value = {s: i for i, s in enumerate(symbols)}
        self.bytes = [b""] * size
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.pieces = PieceEncoder(self._encode_words, np.uint16 if size <= 1 << 16 else np.uint32)

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Leaf values: rank and place of each pair, or ``NONE`` where it can't merge."""
        pair = (left << PLACE) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), (self.ranks[at] << PLACE) | place, NONE)

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        out: list = [None] * len(words)
        by_size: dict[int, list[int]] = {}
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        for i, word in enumerate(encoded):
            by_size.setdefault(1 << max(len(word) - 1, 1).bit_length() if len(word) > 1 else 1, []).append(i)
        for leaves, rows in by_size.items():
            if leaves > SIDE_BY_SIDE:
                for i in rows:
                    out[i] = self._merge_long(encoded[i], leaves)
                continue
            for at in range(0, len(rows), WORDS_AT_ONCE):
                some = rows[at : at + WORDS_AT_ONCE]
                padded = np.frombuffer(b"".join(encoded[i].ljust(leaves, b"\0") for i in some), dtype=np.uint8)
                lengths = np.array([len(encoded[i]) for i in some])
                ids = self._merge(self.first[padded].reshape(len(some), leaves), lengths)
                for i, row in zip(some, ids, strict=True):
                    out[i] = row[row >= 0]
        return out

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge all rows side by side; places that were merged away end as -1."""
        rows, leaves = symbols.shape
        # One column more on each side takes writes past a word's ends.
        symbols = np.hstack([symbols, np.full((rows, 1), -1)])
        places = np.arange(leaves)
        symbols[:, :leaves][places >= lengths[:, None]] = -1
        after, before = np.tile(np.arange(1, leaves + 2), (rows, 1)), np.tile(np.arange(-1, leaves), (rows, 1))
        after = np.minimum(after, leaves)
        tree = np.full((rows, 2 * leaves), NONE)
        tree[:, leaves:] = self._keys(symbols[:, :-1], symbols[:, 1:], places)
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        def put(row: np.ndarray, place: np.ndarray, value: np.ndarray) -> None:
            node = place + leaves
            tree[row, node] = value
            for _ in range(leaves.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        root = min(1, leaves - 1) or 1
        active = np.flatnonzero(tree[:, root] != NONE)
        while len(active):
            best = tree[active, root]
            place = best & ((1 << PLACE) - 1)
            gone = after[active, place]
            then, prior = after[active, gone], before[active, place]
            symbols[active, place] = self.merged[best >> PLACE]
            symbols[active, gone] = -1
            after[active, place] = then
            before[active, then] = place
            put(active, gone, np.full(len(active), NONE))
            put(active, place, self._keys(symbols[active, place], symbols[active, then], place))
            has = prior >= 0
            put(active[has], prior[has], self._keys(symbols[active, prior], symbols[active, place], prior)[has])
            active = active[tree[active, root] != NONE]
        return symbols[:, :leaves]

    def _merge_long(self, word: bytes, leaves: int) -> np.ndarray:
        """The same for one long word, where plain numbers are faster than short arrays."""
        count = len(word)
        symbols = [*self.first[np.frombuffer(word, dtype=np.uint8)].tolist(), -1]
        after, before = list(range(1, count + 2)), list(range(-1, count))
        row = np.array(symbols)
        tree = np.full(2 * leaves, NONE)
        tree[leaves : leaves + count] = self._keys(row[:-1], row[1:], np.arange(count))
        width = leaves // 2
        while width:
            tree[width : 2 * width] = tree[2 * width : 4 * width].reshape(-1, 2).min(axis=1)
            width //= 2
        tree, none, ranks = tree.tolist(), int(NONE), self._rank_of()

        def put(place: int, left: int, right: int) -> None:
            rank = ranks.get((left << PLACE) | right) if right >= 0 else None
            node = place + leaves
            tree[node] = none if rank is None else (rank << PLACE) | place
            while node > 1:
                node >>= 1
                a, b = tree[2 * node], tree[2 * node + 1]
                tree[node] = a if a < b else b

        while tree[1] != none:
            rank, place = tree[1] >> PLACE, tree[1] & ((1 << PLACE) - 1)
            gone, prior = after[place], before[place]
            then = after[gone]
            symbols[place], symbols[gone] = int(self.merged[rank]), -1
            after[place] = then
            if then < count:
                before[then] = place
            put(gone, 0, -1)
            put(place, symbols[place], symbols[then] if then < count else -1)
            if prior >= 0:
                put(prior, symbols[prior], symbols[place])
        return np.array([s for s in symbols if s >= 0])

    def _rank_of(self) -> dict[int, int]:
        if not hasattr(self, "_ranks"):
            self._ranks = dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))
        return self._ranks

    def _split(self, text: str) -> list[str]:
        return (FULL if BEYOND_FAST.search(text) else FAST).findall(text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; special tokens written out in a text get their own id."""
        out: list[np.ndarray] = []
        for batch in batches_of(texts):
            marked = {i for i, t in enumerate(batch) if self.borders and self.borders.search(t)}
            plain = self.pieces.encode([[] if i in marked else self._split(t) for i, t in enumerate(batch)])
            for i, ids in enumerate(plain):
                if i in marked:
                    parts = self.borders.split(batch[i])
                    coded = list(self.pieces.encode([self._split(p) for p in parts[::2]]))
                    marks = [np.array([self.special[p]], dtype=ids.dtype) for p in parts[1::2]]
                    ids = np.concatenate([x for two in zip(coded, [*marks, ids[:0]], strict=True) for x in two])
                out.append(ids)
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def _coder(definition: str) -> BytePairCoder:
    """One coder per worker process, with the words that it has met."""
    return BytePairCoder(definition)


def encode_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the text ``decoded`` from them, for every whole text.

    Missing texts are empty; repeated rows each get their result; other
    columns are ignored.  The vocabulary file is read where the job is started
    and sent to the workers once.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(definition.value)
        for batch in batches:
            # Results leave in small parts, so a worker never holds a whole batch of ids.
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[at : at + ROWS_AT_ONCE]
                ids = coder.encode(rows["text"])
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].array, "ids": [i.astype(np.int32) for i in ids],
                    "decoded": [coder.decode(i) for i in ids],
                })

    return documents.select("doc_id", "text").mapInPandas(code, "doc_id long, ids array<int>, decoded string")
