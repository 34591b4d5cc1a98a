"""Byte-level BPE encoding and decoding.

Texts are split by the byte-level pattern.  Each new word keeps its parts and the
ranks of adjacent pairs in contiguous arrays: the smallest rank is found by a scan,
its boundary is deleted and the two neighbouring ranks are looked up again.  The
arrays of many words are rows of one matrix, so a scan handles all of them at once.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.llm.common import read_bytes, tokenizer_file, workers_ready

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.int32(2**31 - 1)
SHORT_WORD = 64
CACHED_WORDS = 400_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairEncoder:
    """Encodes and decodes with a byte-level vocabulary in the ``tokenizers`` JSON form."""

    def __init__(self, source: bytes):
        spec = json.loads(source)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        chars = byte_characters()
        self.byte_ids = np.zeros(256, np.int32)
        for char, byte in chars.items():
            self.byte_ids[byte] = vocab[char]
        self.pieces = {i: bytes(chars[c] for c in token) for token, i in vocab.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pieces |= {i: s.encode() for s, i in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.words = regex.compile(WORDS)
        self.cache: dict[str, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair; ``NO_RANK`` where the pair never merges."""
        keys = left.astype(np.int64) << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], NO_RANK)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of words of at most ``SHORT_WORD`` bytes."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max()) + 1
        parts = np.full((len(words), width), -1, np.int32)
        parts[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.pair_ranks(parts[:, :-1], parts[:, 1:])
        done, rows = parts.copy(), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            best = ranks[each, at]
            ended = best == NO_RANK
            if ended.any():
                done[rows[ended]] = parts[ended]
                parts, ranks, rows, at, best = (x[~ended] for x in (parts, ranks, rows, at, best))
                each = each[: len(rows)]
                if not len(rows):
                    break
            parts[each, at] = self.merged[best]
            # delete the boundary: everything behind it moves up by one
            behind = np.arange(parts.shape[1] - 1) > at[:, None]
            parts[:, :-1] = np.where(behind, parts[:, 1:], parts[:, :-1])
            parts[:, -1] = -1
            ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_RANK
            ranks[each, at] = self.pair_ranks(parts[each, at], parts[each, at + 1])
            inner = at > 0
            ranks[each[inner], at[inner] - 1] = self.pair_ranks(parts[each[inner], at[inner] - 1], parts[each[inner], at[inner]])
        counts = (done >= 0).sum(axis=1)
        return [done[i, :n].astype("<i4").tobytes() for i, n in enumerate(counts)]

    def merge_long(self, word: bytes) -> bytes:
        """The same merges for one long word, with a heap in place of the repeated scan."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.pair_ranks(np.array(parts[:-1], np.int32), np.array(parts[1:], np.int32)).tolist()
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r != NO_RANK]
        heapq.heapify(heap)

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n:
                key = parts[i] << 32 | parts[j]
                at = int(np.searchsorted(self.keys, key))
                if at < len(self.keys) and self.keys[at] == key:
                    heapq.heappush(heap, (int(self.ranks[at]), i, parts[i], parts[j]))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i] if parts[i] == a else n
            if j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return np.array([p for p in parts if p >= 0], "<i4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode words that are not in the cache yet."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            size = len(word.encode())
            by_width.setdefault(size if size > SHORT_WORD else -(-size // 8), []).append(word)
        for width, group in by_width.items():
            for k in range(0, len(group), 20_000):
                part = group[k : k + 20_000]
                coded = [w.encode() for w in part]
                ids = map(self.merge_long, coded) if width > SHORT_WORD else self.merge_short(coded)
                self.cache.update(zip(part, ids, strict=True))

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; null and empty texts have none."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        split = []
        for text in texts:
            parts = self.split_special.split(text or "") if self.split_special else [text or ""]
            split.append([w for i, p in enumerate(parts) for w in ((("", p),) if i % 2 else self.words.findall(p))]
                         if len(parts) > 1 else self.words.findall(parts[0]))
        new = {w for words in split for w in words if w not in self.cache}
        for w in [w for w in new if isinstance(w, tuple)]:
            new.discard(w)
            self.cache[w] = np.array([self.special[w[1]]], "<i4").tobytes()
        self.learn(new)
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[int, BytePairEncoder] = {}


def _encoder(source) -> BytePairEncoder:
    """One encoder for each Python worker and vocabulary, with its cached words."""
    key = hash(source.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = BytePairEncoder(source.value)
    return _LOADED[key]


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the array column ``ids`` with the token ids of ``text``, without special tokens around it.

    The strings of special tokens inside a text give their own ids.  A null text
    counts as empty and has an empty array.  Rows are handled one by one, so repeated
    rows and an empty table need no care; a column already named ``ids`` is replaced.
    """
    source = workers_ready(docs).sparkContext.broadcast(read_bytes(tokenizer))
    docs = docs.drop(ids)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source)
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                coded = encoder.encode_batch(batch.column(text).to_pylist())
                ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(coded), "<i4"))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), flat)],
                                                 names=[*batch.schema.names, ids])

    return docs.mapInArrow(run, schema)


def decode_ids(spark: SparkSession, tokenizer: str):
    """A column function that turns an array of ids back into text, special tokens included.

    A null array gives null; an id outside the vocabulary is an error.
    """
    source = spark.sparkContext.broadcast(read_bytes(tokenizer))

    @F.pandas_udf("string")
    def decode(ids):
        encoder = _encoder(source)
        return ids.map(lambda x: None if x is None else encoder.decode(x.tolist()))

    return decode


def bpe_round_trip_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them.

    Two runs, or two tokenizer releases, agree exactly where the digests do.
    """
    path = tokenizer_file("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(docs, path).select("doc_id", "token_ids")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, path)("token_ids"), 256).alias("decoded_sha256"),
    )
