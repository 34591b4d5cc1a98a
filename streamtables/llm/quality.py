"""A byte-level convolutional quality classifier, trained in numpy.

Each byte has a learned embedding.  Learned filters look at overlapping chunks of
eight bytes over the whole text.  Every filter keeps its largest value, and a logistic
layer turns these values into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.common import crc32_bucket, in_pieces, in_slices, label_sample, slice_of, texts_as_bytes, workers_ready

STEP = 4  # chunks are two steps long and start one step apart
WIDTH = 4  # values in a byte's embedding
FILTERS = 24


@dataclass
class ConvModel:
    """embedding [256, WIDTH]; first and second half of the filters; bias; output layer."""

    embedding: np.ndarray
    first: np.ndarray
    second: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.embedding, self.first, self.second, self.bias, self.out, self.out_bias]


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes in rows of STEP, each text padded with zeros by one to two rows, and row ranges of the chunks."""
    rows = np.array([-(-len(t) // STEP) + 1 for t in texts], np.int64)
    ends = np.cumsum(rows)
    flat = b"".join(t.ljust(n * STEP, b"\0") for t, n in zip(texts, rows.tolist(), strict=True))
    starts = ends - rows
    # the last row of a text starts no chunk, unless it is all that the text has
    return np.frombuffer(flat, np.uint8).reshape(-1, STEP), starts, np.maximum(ends - 1, starts + 1)


def _filtered(model: ConvModel, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = model.embedding[blocks].reshape(len(blocks), STEP * WIDTH)
    y = x @ model.first + model.bias
    y[:-1] += x[1:] @ model.second
    return x, y


class Scorer:
    """Scores texts with buffers that stay allocated, which saves most of the time."""

    def __init__(self, model: ConvModel, piece: int = 1 << 15):
        self.model, self.piece = model, piece
        self.room(piece // STEP * 2)

    def room(self, rows: int) -> None:
        self.x = np.empty((rows, STEP, WIDTH), np.float32)
        self.y, self.z = np.empty((rows, FILTERS), np.float32), np.empty((rows, FILTERS), np.float32)

    def largest(self, texts: list[bytes]) -> np.ndarray:
        """Each filter's largest value in each text, before the bias."""
        blocks, starts, ends = _blocks(texts)
        n = len(blocks)
        if n > len(self.y):
            self.room(n)
        x, y, z = self.x[:n], self.y[:n], self.z[: n - 1]
        np.take(self.model.embedding, blocks, axis=0, out=x, mode="clip")
        x = x.reshape(n, STEP * WIDTH)
        np.matmul(x, self.model.first, out=y)
        np.matmul(x[1:], self.model.second, out=z)
        y[:-1] += z
        return np.stack([y[a:b].max(axis=0) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each whole text; long texts are read piece by piece."""
        best = np.empty((len(texts), FILTERS), np.float32)
        for a, b in in_pieces(texts, self.piece):
            if b == a + 1 and len(texts[a]) > self.piece:  # one chunk of overlap joins the pieces
                best[a] = np.max([self.largest([texts[a][k : k + self.piece + STEP]])[0]
                                  for k in range(0, len(texts[a]), self.piece)], axis=0)
            else:
                best[a:b] = self.largest(texts[a:b])
        top = np.maximum(best + self.model.bias, 0)
        return 1 / (1 + np.exp(-(top @ self.model.out + self.model.out_bias[0]).astype(np.float64)))


def fit(texts: list[bytes], labels: np.ndarray, rounds: int = 6, batch: int = 32, seed: int = 11) -> ConvModel:
    """Train by backpropagation with Adam; both labels weigh the same in the loss.

    Without texts of both labels there is nothing to learn, and every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    model = ConvModel(draw(256, WIDTH, scale=0.5), draw(STEP * WIDTH, FILTERS, scale=0.2), draw(STEP * WIDTH, FILTERS, scale=0.2),
                      np.zeros(FILTERS, np.float32), draw(FILTERS, scale=0.2), np.zeros(1, np.float32))
    if len(set(labels.tolist())) < 2:
        model.out[:] = 0
        return model
    share = float(np.clip(labels.mean(), 0.01, 0.99))
    params = model.arrays()
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), batch):
            own = order[k : k + batch]
            blocks, starts, ends = _blocks([texts[i] for i in own])
            x, y = _filtered(model, blocks)
            at = np.stack([s + y[s:e].argmax(axis=0) for s, e in zip(starts, ends, strict=True)])  # [texts, filters]
            each = np.arange(FILTERS)
            top = np.maximum(y[at, each], 0)
            p = 1 / (1 + np.exp(-(top @ model.out + model.out_bias[0])))
            weight = np.where(labels[own] == 1, 0.5 / share, 0.5 / (1 - share))
            error = ((p - labels[own]) * weight / len(own)).astype(np.float32)
            back = error[:, None] * model.out * (top > 0)
            after = np.minimum(at + 1, len(x) - 1)
            has_next = (at + 1 < len(x))[..., None]
            x1, x2 = x[at], x[after] * has_next  # [texts, filters, STEP * WIDTH]
            grads = [np.zeros_like(q) for q in params]
            grads[1], grads[2] = np.einsum("bf,bfi->if", back, x1), np.einsum("bf,bfi->if", back, x2)
            grads[3], grads[4], grads[5] = back.sum(axis=0), error @ top, error.sum(keepdims=True)
            for rows, kernel in ((at, model.first), (after, model.second)):
                np.add.at(grads[0], blocks[rows], (back[..., None] * kernel.T).reshape(*rows.shape, STEP, WIDTH))
            step += 1
            for q, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                q -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit_on_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  sample_rows: int = 3000, sample_chars: int = 6000) -> ConvModel:
    """Fit on about ``sample_rows`` labelled documents of each label, at most ``sample_chars`` of each.

    Labels are 0 and 1; others, and null texts, are left out.  Without
    documents of both labels every text scores 0.5.
    """
    picked = label_sample(labels.select(F.col(key), F.col(label).cast("int").alias("y")).where("y in (0, 1)"), key, "y", sample_rows)
    found = docs.select(key, F.col(text).alias("t")).where("t is not null").join(F.broadcast(picked), key)
    got = found.select("y", slice_of("t", sample_chars).alias("t")).limit(4 * sample_rows).collect()
    got.sort(key=lambda r: (r.t, r.y))
    return fit([r.t.encode() for r in got], np.array([r.y for r in got], np.float32))


def score_column(scorer: Scorer, texts: pa.Array) -> np.ndarray:
    """Scores of an Arrow column, which may hold thousands of long texts; a few megabytes are unpacked at a time."""
    parts = in_slices([pa.record_batch([texts], names=["text"])], "text")
    return np.concatenate([np.zeros(0), *(scorer.score(texts_as_bytes(p.column("text"))) for p in parts)])


def score_quality(docs: DataFrame, model: ConvModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality.

    Null texts are scored like empty ones.  A column already named ``score`` is replaced.
    """
    source = workers_ready(docs).sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(source.value)
        for batch in batches:
            yield pa.array(score_column(scorer, batch))

    return docs.withColumn(score, predict(F.col(text)))


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> ConvModel:
    """Learn from the labels of all documents but the held-out fifth."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    return fit_on_sample(docs, labels.where(crc32_bucket("doc_id", 5) != 0))


def quality_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, with a mark on the held-out fifth that measures the classifier."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, docs, sf_dir))
    return scored.select("doc_id", (crc32_bucket("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
