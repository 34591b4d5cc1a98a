"""Language identification with a bidirectional gated recurrent network over bytes.

The network is trained in numpy by backpropagation through time.  It labels every byte
position; the mean of these probabilities over the whole text is the document's result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.common import crc32_bucket, label_sample, slice_of, workers_ready

HIDDEN = 8  # state values in each direction
BYTE = 4  # values in a byte's embedding
SPAN = 128  # bytes that are read from a zero state; the next span starts anew
LANES = 2048  # spans that are read side by side
UNKNOWN = "und"


@dataclass
class GruModel:
    """For each direction an embedding [BYTE, 256], gate weights [4H, H + BYTE + 1] and an output layer [K, H]; last the output bias [K, 1].

    The weights apply to the state, the byte's embedding and a constant 1.  Their rows
    are update gate, reset gate, and the two parts of the new state, of which the reset
    gate scales the first.  Columns of all arrays in use are spans.
    """

    languages: list[str]
    params: list[np.ndarray]


def _step(inputs: np.ndarray, weights: np.ndarray, gates: np.ndarray, new: np.ndarray) -> None:
    """Advance the states, the first rows of ``inputs``, in place.  ``gates`` and ``new`` keep what training needs."""
    k, h = 2 * HIDDEN, inputs[:HIDDEN]
    np.matmul(weights, inputs, out=gates)
    on = gates[:k]
    on *= 0.5
    np.tanh(on, out=on)  # a sigmoid by way of tanh
    on *= 0.5
    on += 0.5
    np.multiply(gates[HIDDEN:k], gates[k : k + HIDDEN], out=new)
    new += gates[k + HIDDEN :]
    np.tanh(new, out=new)
    h -= new
    h *= gates[:HIDDEN]
    h += new


def _start(lanes: int) -> np.ndarray:
    inputs = np.zeros((HIDDEN + BYTE + 1, lanes), np.float32)
    inputs[-1] = 1
    return inputs


def _softmax(x: np.ndarray) -> np.ndarray:
    """In place, over the last axis but one."""
    x -= x.max(axis=-2, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-2, keepdims=True)
    return x


class Reader:
    """Labels spans of bytes with buffers that stay allocated."""

    def __init__(self, model: GruModel, lanes: int = LANES):
        self.model, self.lanes = model, lanes
        new = lambda *shape: np.empty(shape, np.float32)
        self.ahead, self.probs = new(SPAN, HIDDEN, lanes), new(2, len(model.languages), lanes)
        self.work = new(4 * HIDDEN, lanes), new(HIDDEN, lanes)

    def position_sums(self, spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sum of the position probabilities of each span, [spans, languages].

        ``spans`` [lanes, SPAN] holds bytes padded at the end; unused lanes have size 0.
        """
        columns = np.ascontiguousarray(spans.T).astype(np.int64)
        logits, more = self.probs
        total = np.zeros_like(logits)
        table, weights, out, back_table, back_weights, back_out, bias = self.model.params
        inputs = _start(self.lanes)
        h, byte = inputs[:HIDDEN], inputs[HIDDEN:-1]
        for t in range(SPAN):
            np.take(table, columns[t], axis=1, out=byte, mode="clip")
            _step(inputs, weights, *self.work)
            self.ahead[t] = h
        h[:] = 0
        shortest = sizes.min()
        for t in reversed(range(SPAN)):
            np.take(back_table, columns[t], axis=1, out=byte, mode="clip")
            _step(inputs, back_weights, *self.work)
            np.matmul(out, self.ahead[t], out=logits)
            np.matmul(back_out, h, out=more)
            logits += more
            logits += bias
            _softmax(logits)
            if t >= shortest:  # nothing is read behind the last byte
                ended = np.flatnonzero(sizes <= t)
                h[:, ended] = 0
                logits[:, ended] = 0
            total += logits
        return total.T

    def read(self, texts: list[bytes]) -> np.ndarray:
        """Mean position probabilities of each whole text, [texts, languages]; zeros for an empty text."""
        result = np.zeros((len(texts), len(self.model.languages)))
        held: list[tuple[int, bytes]] = []

        def flush() -> None:
            if held and self.model.languages:
                owner = np.array([i for i, _ in held])
                sizes = np.zeros(self.lanes, np.int64)
                sizes[: len(held)] = [len(s) for _, s in held]
                flat = b"".join(s.ljust(SPAN, b"\0") for _, s in held).ljust(SPAN * self.lanes, b"\0")
                sums = self.position_sums(np.frombuffer(flat, np.uint8).reshape(-1, SPAN), sizes)
                np.add.at(result, owner, sums[: len(held)])
            held.clear()

        for i, text in enumerate(texts):
            for k in range(0, len(text), SPAN):
                held.append((i, text[k : k + SPAN]))
                if len(held) == self.lanes:
                    flush()
        flush()
        return result / np.maximum(np.array([len(t) for t in texts]), 1)[:, None]


def _backward(table: np.ndarray, weights: np.ndarray, columns: np.ndarray, kept: dict, d_out: np.ndarray, times: list[int]) -> list[np.ndarray]:
    """Gradients of one direction by backpropagation through time; ``d_out`` [time, H, lanes] comes from the output layer."""
    by_byte, d_weights = np.zeros(table.T.shape, np.float32), np.zeros_like(weights)
    dh = np.zeros_like(d_out[0])
    k = 2 * HIDDEN
    for t in reversed(times):
        before, gates, new = kept[t]
        dh = dh + d_out[t]
        update, reset, scaled = gates[:HIDDEN], gates[HIDDEN:k], gates[k : k + HIDDEN]
        d_new = dh * (1 - update) * (1 - new * new)
        d_gates = np.concatenate([dh * (before[:HIDDEN] - new) * update * (1 - update), d_new * scaled * reset * (1 - reset), d_new * reset, d_new])
        d_weights += d_gates @ before.T
        d_inputs = weights.T @ d_gates
        np.add.at(by_byte, columns[t], d_inputs[HIDDEN:-1].T)
        dh = dh * update + d_inputs[:HIDDEN]
    return [by_byte.T, d_weights]


def fit(texts: list[bytes], labels: list[str], steps: int = 260, span: int = 48, lanes: int = 256, seed: int = 5) -> GruModel:
    """Train on random spans, every language equally often, with the label wanted at every position."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    params = [x for _ in range(2) for x in (draw(BYTE, 256) * 3, draw(4 * HIDDEN, HIDDEN + BYTE + 1), draw(len(languages), HIDDEN))]
    params.append(np.zeros((len(languages), 1), np.float32))
    model = GruModel(languages, params)
    of = [[t for t, y in zip(texts, labels, strict=True) if y == language and t] for language in languages]
    known = [i for i, own in enumerate(of) if own]
    if len(languages) < 2 or not known:
        return model
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    orders = list(range(span)), list(range(span - 1, -1, -1))
    for step in range(1, steps + 1):
        wanted = rng.choice(known, lanes)
        columns = np.zeros((span, lanes), np.int64)
        for lane, y in enumerate(wanted):
            text = of[y][rng.integers(len(of[y]))]
            at = int(rng.integers(max(1, len(text) - span + 1)))
            piece = (text[at : at + span] * (span // min(span, len(text)) + 1))[:span]
            columns[:, lane] = np.frombuffer(piece, np.uint8)
        states, kept = [], []
        for d, times in zip((0, 3), orders, strict=True):
            inputs, out, keep = _start(lanes), np.empty((span, HIDDEN, lanes), np.float32), {}
            for t in times:
                inputs[HIDDEN:-1] = params[d].take(columns[t], axis=1)
                before, work = inputs.copy(), [np.empty((k * HIDDEN, lanes), np.float32) for k in (4, 1)]
                _step(inputs, params[d + 1], *work)
                out[t], keep[t] = inputs[:HIDDEN], (before, *work)
            states.append(out)
            kept.append(keep)
        error = _softmax(params[2] @ states[0] + params[5] @ states[1] + params[6])
        error[:, wanted, np.arange(lanes)] -= 1
        error /= span * lanes
        grads: list[np.ndarray] = []
        for d, times, out, keep in zip((0, 3), orders, states, kept, strict=True):
            grads += _backward(params[d], params[d + 1], columns, keep, params[d + 2].T @ error, times)
            grads.append(np.einsum("tkb,thb->kh", error, out))
        grads.append(error.sum(axis=(0, 2))[:, None])
        norm = max(1.0, float(np.sqrt(sum(float((g * g).sum()) for g in grads))))
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, (m, v) in zip(params, grads, moments, strict=True):
            m += 0.1 * (g / norm - m)
            v += 0.01 * ((g / norm) ** 2 - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def fit_on_sample(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                  sample_rows: int = 1000, sample_chars: int = 2000) -> GruModel:
    """Fit on about ``sample_rows`` rows of each language, at most ``sample_chars`` characters of each.

    Null texts and languages are left out.
    """
    picked = label_sample(labelled.select(F.col(key), F.col(text).alias("t"), F.col(label).alias("y")), key, "y", sample_rows)
    got = picked.where("t is not null").select("y", slice_of("t", sample_chars).alias("t")).collect()
    got.sort(key=lambda r: (r.y, r.t))
    return fit([r.t.encode() for r in got], [r.y for r in got])


def identify_language(docs: DataFrame, model: GruModel, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add each whole text's language and its mean probability.

    Null texts and texts without a letter get ``und`` and score 0, and so does every
    text if the model has learned no language.  Columns of the two names are replaced.
    """
    source = workers_ready(docs).sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader, names = Reader(source.value), np.array([*source.value.languages, UNKNOWN], object)
        for batch in batches:
            texts = [t if t and any(map(str.isalpha, t)) else "" for t in batch]
            means = reader.read([t.encode() for t in texts])
            known = np.array([bool(t) for t in texts], bool) & (means.shape[1] > 0)
            best = means.argmax(axis=1) if means.shape[1] else np.zeros(len(texts), int)
            top = means.max(axis=1, initial=0)
            yield pd.DataFrame({"lang": names[np.where(known, best, len(names) - 1)], "score": np.where(known, np.clip(top, 0, 1), 0.0)})

    found = docs.drop(language, score).withColumn("_found", predict(F.col(text)))
    return found.withColumns({language: F.col("_found.lang"), score: F.col("_found.score")}).drop("_found")


def language_model(docs: DataFrame) -> GruModel:
    """Learn from the languages of all documents but the held-out quarter."""
    return fit_on_sample(docs.where(crc32_bucket("doc_id", 4) != 2))


def least_scores(docs: DataFrame, model: GruModel, share: float = 0.01) -> dict[str, float]:
    """The score below which a text does not count as one of the model's languages, for each of them.

    All but ``share`` of the held-out documents of a language score as much; every one of them is
    read, and scores are told apart by 0.0001.  The limit is
    never below the middle between chance and certainty.  A model of one language gives
    every text the score 1 and can rule out nothing, so its limit is 0.
    """
    k = len(model.languages)
    if k < 2:
        return dict.fromkeys(model.languages, 0.0)
    held_out = docs.select("doc_id", "text", "lang").where((crc32_bucket("doc_id", 4) == 2) & F.col("lang").isin(model.languages))
    found = identify_language(held_out, model).where("lang_pred = lang")
    score = F.floor(F.col("score") * 10_000) / 10_000  # few distinct values, whose counts fit in memory
    limits = {r.lang: r.least for r in found.groupBy("lang").agg(F.percentile(score, F.lit(share)).alias("least")).collect()}
    return {language: max(limits.get(language, 0.0), (1 + 1 / k) / 2) for language in model.languages}


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with a mark on the held-out quarter that measures the model."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", (crc32_bucket("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
