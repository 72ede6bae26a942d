import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from refinery.llm import best_two_fit
from refinery.llm.queries import WORD_VOCABULARY

SCHEMA = "doc_id long, text string, ids int, length string"


def _one_by_one(counts, window):
    """Fillings of a plain version that packs a single sequence at a time."""
    left, out = counts.copy(), []
    while left.any():
        filling = best_two_fit.fill(left, window)
        for size, n in filling.items():
            left[size] -= n
        out.append(sorted(s for s, n in filling.items() for _ in range(n)))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_document_as_packing_one_by_one(seed):
    rng, window = np.random.default_rng(seed), 50
    counts = np.bincount(np.minimum(rng.geometric(0.08, size=700), window), minlength=window + 1)
    held, following = {}, np.zeros(window + 1, dtype=np.int64)
    for p in best_two_fit.plan(counts, window):
        assert p.first == following[p.length]
        following[p.length] = p.last
        for i in range(p.last - p.first):
            held.setdefault(p.sequence + i // p.each, []).append((p.at + i % p.each * p.length, p.length))
    assert (following == counts).all()
    for filling in held.values():
        assert [at for at, _ in sorted(filling)] == [sum(n for _, n in sorted(filling)[:i]) for i in range(len(filling))]
    held = {s: [n for _, n in filling] for s, filling in held.items()}
    assert max(map(sum, held.values())) <= window
    assert sorted(map(sorted, held.values())) == sorted(_one_by_one(counts, window))


def test_two_documents_replace_the_smallest_where_they_fit_more_tightly():
    counts = np.zeros(11, dtype=np.int64)
    counts[[6, 3, 2]] = 1, 1, 2
    # 6 and 3 leave a gap of one that two documents of two tokens close.
    assert best_two_fit.fill(counts, 10) == {6: 1, 2: 2}
    counts[2] = 1
    assert best_two_fit.fill(counts, 10) == {6: 1, 3: 1}


def test_packing_keeps_every_token_and_wastes_little(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    library, rng = Tokenizer.from_file(path), random.Random(1)
    texts = [" ".join(rng.choices(["alpha", "Beta", "12", "é", "漢字", "..."], k=rng.randint(0, 70))) for _ in range(400)]
    texts += [None, "", "word " * 1000, *["copy of one text"] * 200]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "no id", 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    pieces = best_two_fit.pack_tightly(docs, path, window=64).collect()
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    assert set(by_document) == {*range(len(texts)), None}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        found = sorted(by_document[i], key=lambda p: p["piece"])
        assert [p["start"] for p in found] == list(range(0, len(ids), 64))
        assert b"".join(p["ids"] for p in found) == ids.tobytes()
        assert all(len(p["ids"]) == 4 * p["length"] for p in found)
    for row in by_sequence.values():
        at = 0
        for p in sorted(row, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 64
    assert len(by_sequence) <= 1.02 * sum(p["length"] for p in pieces) / 64 + 1
    assert best_two_fit.pack_tightly(docs.limit(0), path).isEmpty()
    query = spark.createDataFrame([(zlib.crc32(p["ids"]), p["ids"]) for p in pieces[:50]], "expected long, ids binary")
    assert query.filter("crc32(ids) <> expected").isEmpty()
