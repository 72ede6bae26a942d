import random
import re

import pytest

from refinery.llm import jaccard_join
from refinery.llm.components import connected_components

SCHEMA = "doc_id long, text string, text_hash string, set_id int"


def brute_force(rows):
    """Set sizes and components by comparing every pair."""
    sets = []
    for _, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x20\x09-\x0d]+", text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), doc_id), doc_id)
    return sorted((rows[i][0], len(sets[i]), smallest[root(i)]) for i in range(len(rows)))


def _rows():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(900)]
    common = rng.choices(words, k=60)
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(1, 200))
        if rng.random() < 0.6:
            base = common + base
        for _ in range(rng.randint(1, 14)):
            text = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "\t  "]).join(text).upper() if rng.random() < 0.2 else " ".join(text))
    texts += ["", None, " \n", "a b", "A  b", "é b", "É b", "a\xa0b", "x " * 3000, texts[0], texts[0]]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("spread", [10_000, 3])
def test_components_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(jaccard_join, "ROWS_PER_PART", spread)
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    out = jaccard_join.near_duplicates(docs).collect()
    assert sorted(tuple(r) for r in out) == brute_force(rows)


def test_one_document_of_each_group_stays(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(*rows[3], "x", 1)], SCHEMA)
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for d, _, c in brute_force(rows)})


def test_odd_tables(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", None, None), (4, "a b c", None, None), (4, "a b c", None, None), (None, "z", None, None)]
    out = jaccard_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in out) == [(0, 0), (0, 4), (4, 4), (4, 4)]


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101)], "a long, b long")
    out = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert out == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_windows_of_long_texts_lose_no_shingle(monkeypatch):
    text = " ".join(str(i) for i in range(500))
    whole = jaccard_join.shingles(text)
    monkeypatch.setattr(jaccard_join, "WORDS_AT_ONCE", 7)
    assert len(whole) == 496 and (jaccard_join.shingles(text) == whole).all()


def test_only_texts_with_a_possible_partner_are_moved(spark):
    documents = spark.range(2000).selectExpr("nullif(id, 7) doc_id", "if(id = 9, null, concat('text ', id)) text")
    rows = documents.selectExpr("struct(xxhash64(text) text_hash, doc_id) row", "text")
    wanted = rows.filter("row.doc_id is null or row.doc_id in (9, 500, 1999)").select("row")
    likely = jaccard_join.likely_texts(documents, wanted)
    assert likely.count() < 20
    assert sorted(str(r.text) for r in likely.join(wanted, "row").collect()) == ["None", "text 1999", "text 500", "text 7"]
