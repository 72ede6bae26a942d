import random
import zlib

from refinery.llm import language_id, quality

SCHEMA = "doc_id long, text string, lang string, score int, guess string"
WORDS = {"xa": "mor tel vas quin dor", "xb": "ulf ecky zann fjord brek", "xc": "oui aile ciel eaux lune"}


def _documents(spark, n=400):
    # Three made-up languages.
    rng = random.Random(2)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(WORDS))
        rows.append((i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(3, 60))), lang, 0, None))
    odd = [(n, None, "xa", 0, None), (n + 1, "", None, 0, None), (n + 2, "12 !?", "xa", 0, None), rows[2], (None, "mor tel", None, 0, None)]
    return rows, spark.createDataFrame(rows + odd, SCHEMA)


def test_languages_of_unseen_rows(spark):
    rows, docs = _documents(spark)
    out = language_id.identify_languages(docs).collect()
    assert len(out) == len(rows) + 5
    truth = {r[0]: r[2] for r in rows}
    for r in out:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"] if r["doc_id"] is not None else "").encode()) % 4 == 2)
    unseen = [r for r in out if r["held_out"] and r["doc_id"] in truth]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in unseen) >= 0.97 * len(unseen)
    assert {(r["lang_pred"], r["score"], r["rejected"]) for r in out if r["doc_id"] in (400, 401, 402)} == {("und", 0.0, True)}
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) + 2


def test_language_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "mor", None, 0, None)], SCHEMA)
    assert [r["lang_pred"] for r in language_id.identify_languages(docs).collect()] == ["und"]
    assert language_id.identify_languages(docs.limit(0)).count() == 0


def test_window_borders_change_little(monkeypatch):
    text = "mor tel vas quin dor " * 100
    whole = language_id.subword_counts(text)
    monkeypatch.setattr(language_id, "WINDOW", 300)
    assert abs(language_id.subword_counts(text) - whole).sum() < 0.02 * whole.sum()


def test_quality_finds_the_passage_that_decides(spark):
    # Made-up junk inside otherwise ordinary text.
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        words = rng.choices(" ".join(WORDS.values()).split(), k=rng.randint(20, 400))
        bad = rng.random() < 0.4
        if bad:
            at = rng.randint(0, len(words))
            words[at:at] = ["$$##!!"] * 40
        rows.append((i, " ".join(words), None, 0, None))
        labels.append((i, int(not bad), None))
    labels += [labels[0], (5000, 1, None), (3, None, None), (None, 1, None)]
    docs = spark.createDataFrame([*rows, (900, None, None, 0, None), rows[1]], SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, text string")
    out = quality.score_quality(docs, marks).collect()
    assert len(out) == 402 and all(0 <= r["score"] <= 1 for r in out)
    truth = {i: q for i, q, _ in labels[:400]}
    unseen = [r for r in out if r["held_out"] and r["doc_id"] in truth]
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in unseen) >= 0.95 * len(unseen)
    kept = quality.keep_good(docs, marks)
    assert kept.columns == docs.columns and 200 < kept.count() < 300
    assert quality.score_quality(docs.limit(0), marks).count() == 0
    assert quality.score_quality(docs, marks.limit(0)).count() == 402


def test_both_learn_from_texts_that_are_all_very_long(spark, monkeypatch):
    # Made-up texts beyond the length that is learned from whole; junk makes up a tenth of the bad ones.
    for module in (language_id, quality):
        monkeypatch.setattr(module, "SAMPLE_CHARS", 2000)
    rng, rows, marks = random.Random(6), [], []
    for i in range(400):
        lang = sorted(WORDS)[i % 3]
        words = rng.choices(WORDS[lang].split(), k=1000)
        for at in range(0, 1000, 200) if i % 2 else ():
            words[at : at + 20] = ["$$##!!"] * 20
        rows.append((i, " ".join(words), lang, 0, None))
        marks.append((i, 1 - i % 2))
    docs = spark.createDataFrame(rows, SCHEMA)
    languages = language_id.identify_languages(docs).collect()
    assert sum(r["lang_pred"] == rows[r["doc_id"]][2] for r in languages) >= 390
    scores = quality.score_quality(docs, spark.createDataFrame(marks, "doc_id long, quality int")).collect()
    assert sum(r["predicted"] == 1 - r["doc_id"] % 2 for r in scores) >= 380
