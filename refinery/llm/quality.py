"""Scoring the quality of documents with attention over their passages.

Labels exist for whole documents only, yet often a few passages decide them.
Every passage is encoded on its own; a gated attention, learned from the
document labels, weighs the passages, and the weighted mean gives the score
(attention-based multiple-instance learning).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.samples import id_remainder, sample_rows, spread_pieces

PASSAGE = 512
BUCKETS = 1024
HIDDEN, GATE = 16, 8
SAMPLE_ROWS = 2500
SAMPLE_CHARS = 20_000
BLOCK = 1024 * PASSAGE
KEEP_FROM = 0.3


def passage_features(text: str) -> np.ndarray:
    """One row per passage of 512 characters: square roots of the shares of hashed characters and pairs.

    The last column is the share of different pairs, low where words repeat.
    An empty text is one empty passage.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    passages = max(1, -(-len(codes) // PASSAGE))
    row = np.arange(len(codes)) // PASSAGE * BUCKETS
    single = (codes * np.uint32(0x9E3779B1)) >> 22
    pair = ((codes[:-1] * np.uint32(0x85EBCA77) ^ codes[1:]) * np.uint32(0xC2B2AE3D)) >> 22
    counts = np.bincount(row + single, minlength=passages * BUCKETS)
    counts = counts + np.bincount(row[1:] + pair, minlength=passages * BUCKETS)
    counts = counts.reshape(passages, BUCKETS).astype(np.float32)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    variety = (counts > 0).sum(axis=1, keepdims=True) / np.minimum(total, PASSAGE)
    return np.hstack([np.sqrt(counts / total), variety.astype(np.float32)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class QualityModel(NamedTuple):
    """Weights of the passage encoder, of the gated attention, and of the score."""

    encode: np.ndarray
    shift: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> float:
        """Probability that a whole text is of good quality; long texts are encoded block by block."""
        text = text or ""
        hidden = np.vstack([
            np.tanh(passage_features(text[i : i + BLOCK]) @ self.encode + self.shift)
            for i in range(0, max(len(text), 1), BLOCK)
        ])
        weights = np.tanh(hidden @ self.value) * sigmoid(hidden @ self.gate) @ self.attend
        weights = np.exp(weights - weights.max())
        return float(sigmoid((weights / weights.sum()) @ hidden @ self.score + self.bias[0]))


def train(texts: list[str], labels: list[int], epochs: int = 12, seed: int = 11) -> QualityModel:
    """Fit all weights with Adam on document labels; both labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    shapes = ((BUCKETS + 1, HIDDEN), (HIDDEN,), (HIDDEN, GATE), (HIDDEN, GATE), (GATE,), (HIDDEN,), (1,))
    w = [rng.normal(0, 0.3 if len(s) > 1 else 0.05, s).astype(np.float32) for s in shapes]
    if not texts:
        return QualityModel(*w)
    bags, y = [passage_features(t) for t in texts], np.array(labels, dtype=np.float32)
    good = min(max(y.mean(), 0.01), 0.99)
    importance = np.where(y > 0, 0.5 / good, 0.5 / (1 - good))
    means, squares, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        for batch in np.array_split(rng.permutation(len(bags)), -(-len(bags) // 32)):
            x = np.vstack([bags[i] for i in batch])
            sizes = np.array([len(bags[i]) for i in batch])
            starts, of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(batch)), sizes)
            encode, shift, value, gate, attend, score, bias = w
            h = np.tanh(x @ encode + shift)
            v, g = np.tanh(h @ value), sigmoid(h @ gate)
            e = (v * g) @ attend
            e = np.exp(e - np.maximum.reduceat(e, starts)[of])
            a = e / np.add.reduceat(e, starts)[of]
            z = np.add.reduceat(a[:, None] * h, starts)
            d_out = (sigmoid(z @ score + bias) - y[batch]) * importance[batch] / len(batch)
            d_z = np.outer(d_out, score)[of]
            d_a = (d_z * h).sum(axis=1)
            d_e = a * (d_a - np.add.reduceat(a * d_a, starts)[of])
            d_v, d_g = np.outer(d_e, attend) * g * (1 - v**2), np.outer(d_e, attend) * v * g * (1 - g)
            d_h = (a[:, None] * d_z + d_v @ value.T + d_g @ gate.T) * (1 - h**2)
            slopes = (x.T @ d_h, d_h.sum(0), h.T @ d_v, h.T @ d_g, (v * g).T @ d_e, z.T @ d_out, d_out.sum(keepdims=True))
            step += 1
            for k, slope in enumerate(slopes):
                slope = slope + 1e-5 * w[k]
                means[k] += 0.1 * (slope - means[k])
                squares[k] += 0.01 * (slope**2 - squares[k])
                change = means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
                w[k] = (w[k] - rate * change).astype(np.float32)
    return QualityModel(*w)


def train_on(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from a sample of about ``rows`` labelled texts.

    Of texts beyond 20,000 characters it learns from pieces spread over them.
    Rows whose id falls into the evaluation part, a fifth of all, are never
    learned from.
    """
    marked = labels.filter(F.col("quality").isNotNull() & (id_remainder("doc_id", 5) != 0)).select("doc_id", "quality")
    marked = marked.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # Only the ids of the sample's labels meet the texts, so few rows are collected.
    chosen = [(r["doc_id"], r["quality"]) for r in sample_rows(marked, "doc_id", rows)]
    small = documents.sparkSession.createDataFrame(chosen, "doc_id long, quality int")
    texts = documents.filter("text is not null").select("doc_id", spread_pieces("text", SAMPLE_CHARS).alias("text"))
    # At most twice ``rows`` ids: safe to broadcast.
    found = sorted(texts.join(F.broadcast(small), "doc_id").limit(2 * rows).collect())
    return train([r["text"] for r in found], [r["quality"] for r in found])


def quality_of(model: QualityModel, text: str = "text") -> Column:
    """Score of each text from 0 to 1, from the text alone."""

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series([model.predict(t) for t in texts], dtype="float64")

    return predict(F.col(text))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: ``score`` and ``predicted``, 1 from a score of 0.3.

    A missing text counts as an empty one.  Repeated rows each get their
    result; other columns are ignored.  Without labels scores mean nothing.
    """
    model = train_on(documents, labels)
    return documents.select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), quality_of(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those of low quality; texts and columns stay as they are."""
    model = train_on(documents, labels)
    columns = [F.col("row")[c].alias(c) for c in documents.columns]
    return (
        documents.select(F.struct(*documents.columns).alias("row"), "text")
        .filter(quality_of(model) >= KEEP_FROM).select(*columns)
    )
