"""Naming the language of a text from averaged embeddings of its hashed subwords.

A text becomes the counts of its letter n-grams, hashed into buckets.  The
average of the buckets' embeddings feeds a linear softmax.  Both are trained
with stochastic gradient descent in numpy; a temperature fitted on texts held
back from training turns scores into honest probabilities, so that a text can
be rejected when no language is more likely right than wrong.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.samples import id_remainder, sample_rows, spread_pieces

BUCKETS = 8192
DIMENSIONS = 16
SAMPLE_ROWS = 1500
SAMPLE_CHARS = 50_000
WINDOW = 1 << 20
UNKNOWN = "und"
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def subword_counts(text: str) -> np.ndarray:
    """Counts of the text's subwords of 2 to 4 characters, word borders included, by bucket.

    Texts of any length are worked through in windows of about a million
    characters.
    """
    total = np.zeros(BUCKETS)
    for start in range(0, len(text), WINDOW):
        raw = text[start : start + WINDOW].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(raw, dtype=np.uint32)
        codes = np.concatenate([[0], np.where(letters()[codes], codes, 0), [0]]).astype(np.uint32)
        for n in (2, 3, 4):
            size = len(codes) - n + 1
            if size < 1:
                continue
            inner = codes[1 : 1 + size] if n > 2 else codes[:size] | codes[1 : 1 + size]
            whole = (inner > 0) & (codes[2 : 2 + size] > 0) if n == 4 else inner > 0
            mixed = np.full(size, n, dtype=np.uint32)
            for i in range(n):
                mixed = (mixed ^ codes[i : i + size]) * FACTORS[i]
            total += np.bincount(mixed[whole] >> 19, minlength=BUCKETS)
    return total


class LanguageModel(NamedTuple):
    """``table`` holds each bucket's share in every language's score; ``reject_below`` a probability."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float = 0.5

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; ``und`` and 0 without any letter."""
        counts = subword_counts(text or "")
        if not counts.any() or not self.languages:
            return UNKNOWN, 0.0
        scores = softmax((counts @ self.table / counts.sum() + self.bias) / self.temperature)
        return self.languages[int(scores.argmax())], float(scores.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 12, seed: int = 3) -> LanguageModel:
    """Fit embeddings and softmax on whole texts and on short pieces of them."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    rows, labels = [], []
    for text, language in zip(texts, languages, strict=True):
        words = text.split()
        at = int(rng.integers(0, max(len(words), 1)))
        for piece in (text, " ".join(words[at : at + int(rng.integers(1, 12))])):
            counts = subword_counts(piece)
            if counts.any():
                rows.append((counts / counts.sum()).astype(np.float32))
                labels.append(names.index(language))
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    x, y = np.stack(rows), np.eye(len(names), dtype=np.float32)[labels]
    held = rng.random(len(x)) < 0.2 if len(x) >= 50 else np.zeros(len(x), dtype=bool)
    fit = np.flatnonzero(~held)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(names)), dtype=np.float32), np.zeros(len(names), dtype=np.float32)
    for epoch in range(epochs):
        rate = 20 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(fit), -(-len(fit) // 32)):
            hidden = x[batch] @ embeddings
            error = (softmax(hidden @ weights + bias) - y[batch]) / len(batch)
            back = error @ weights.T
            weights -= rate / 10 * hidden.T @ error
            bias -= rate / 100 * error.sum(axis=0)
            embeddings -= rate * x[batch].T @ back
    table = embeddings @ weights
    check = np.flatnonzero(held) if held.any() else fit
    scores = x[check] @ table + bias
    loss = lambda t: -np.log(softmax(scores / t)[y[check] > 0] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    return LanguageModel(names, table.astype(np.float64), bias.astype(np.float64), float(temperature))


def train_on(documents: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model from a sample of about ``rows`` labelled texts.

    Of texts beyond 50,000 characters it learns from pieces spread over them.
    Rows whose id falls into the evaluation part, a quarter of all, are never
    learned from.
    """
    known = documents.filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & (id_remainder("doc_id", 4) != 2)
    )
    sample = sample_rows(known.select("doc_id", "lang", spread_pieces("text", SAMPLE_CHARS).alias("text")), "doc_id", rows)
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def language_of(model: LanguageModel, text: str = "text") -> Column:
    """``struct<lang, score>`` of each text, from the text alone."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(F.col(text))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Language of every document: ``lang_pred``, its probability ``score`` and ``rejected``.

    A missing text, or one without letters, is ``und`` with score 0 and is
    rejected.  Repeated rows each get their result; other columns are ignored.
    """
    model = train_on(documents)
    return documents.select("doc_id", language_of(model).alias("guess")).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"),
        F.col("guess.lang").alias("lang_pred"), "guess.score", (F.col("guess.score") < model.reject_below).alias("rejected"),
    )


def keep_identified(documents: DataFrame) -> DataFrame:
    """``documents`` without those whose language is rejected; texts and columns stay as they are."""
    model = train_on(documents)
    columns = [F.col("row")[c].alias(c) for c in documents.columns]
    return (
        documents.select(F.struct(*documents.columns).alias("row"), "text")
        .filter(language_of(model)["score"] >= model.reject_below).select(*columns)
    )
