import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from refinery.llm import bpe
from refinery.llm.queries import BYTE_VOCABULARY

SCHEMA = "doc_id long, text string, ids int, shard string"


def _texts(n=300):
    # Random strings made up to mix scripts, spaces, endings and special tokens.
    parts = ["a", "The", " ", "  ", "\n", "'s", "'re", "'", "é", "漢字", "😀", "½", "٣", "_", "...", "<|endoftext|>",
             "\x1c", "\x85", " ", "İ", "Σ", "hello", " world", "é", "ffffffff"]
    rng = random.Random(3)
    return ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(n)] + ["", None, "ab" * 4000, "x"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_coder_equals_the_library_both_ways():
    library = Tokenizer.from_file(_path(BYTE_VOCABULARY))
    with open(_path(BYTE_VOCABULARY), encoding="utf-8") as file:
        coder = bpe.BytePairCoder(file.read())
    texts = _texts()
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert coder.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_long_and_short_words_merge_alike(monkeypatch):
    with open(_path(BYTE_VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    words = ["".join(random.Random(i).choices("theandion", k=i)) for i in range(1, 60)]
    short = bpe.BytePairCoder(definition).encode(words)
    monkeypatch.setattr(bpe, "SIDE_BY_SIDE", 0)
    assert [i.tolist() for i in bpe.BytePairCoder(definition).encode(words)] == [i.tolist() for i in short]


def test_documents_survive_the_round_trip(spark):
    texts = _texts(50)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)] + [(0, texts[0], 0, "x")], SCHEMA)
    out = bpe.encode_documents(docs, _path(BYTE_VOCABULARY)).collect()
    assert len(out) == len(texts) + 1
    assert all(r["decoded"] == (texts[r["doc_id"]] or "") for r in out)
    assert bpe.encode_documents(docs.limit(0), _path(BYTE_VOCABULARY)).count() == 0
