"""Aligns the tokens that two tokenizers make of the same text.

The spans that each library reports for its tokens are coarse cuts: several tokens of one
multibyte character share its span, and all but the last of a byte-fallback run have an empty one.
There the bytes of the tokens themselves place the ends.  Where tokens of both sides end
at the same byte, the text is cut into groups, and the two tokens that end there are linked.

Neither tokenizer joins characters across a single space between two words, so each
distinct word is aligned once and a text is put together from its words.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamtables.llm.bpe import byte_characters
from streamtables.llm.common import in_slices, read_bytes, stored, tokenizer_file, workers_ready

WORD_START = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"
#: A worker keeps at most this many aligned words, and about this many bytes of their alignments.
KEPT_WORDS, KEPT_BYTES = 200_000, 64 << 20
WORDS_AT_ONCE = 1000
#: Bytes of text aligned at a time; what is written about a text takes several times its size.
SLICE_BYTES = 1 << 20


def token_ends(sizes: np.ndarray, ends: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Byte offset of the end of each token: that of its span where the span is its own, else by the bytes since then."""
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(own, np.arange(len(ends)), -1))
    return np.where(last >= 0, ends[last] + total - total[last], total)


def joined(values: pa.Array) -> bytes:
    """The strings of a newly made array as one: they lie behind each other in its buffer."""
    return values.buffers()[2].to_pybytes()[: int(pc.sum(pc.binary_length(values)).as_py())]


def span_table(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2)


class WordAligner:
    """Aligned words of one pair of vocabularies, numbered in the order in which they were learned.

    ``tokenizer`` is a byte-level BPE file of the ``tokenizers`` library, whose texts get a space in
    front; ``model`` is a ``sentencepiece`` model with byte fallback that adds this space itself.
    """

    def __init__(self, tokenizer: bytes, model: bytes):
        self.left = Tokenizer.from_str(tokenizer.decode())
        self.left.encode_special_tokens = True
        self.left.no_truncation()
        self.left.no_padding()
        self.right = SentencePieceProcessor(model_proto=model)
        chars = byte_characters()
        vocabulary = self.left.get_vocab()
        names = sorted(vocabulary, key=vocabulary.__getitem__)
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.left_bytes = pa.array([bytes(chars.get(c, 0) for c in t) for t in names])
        self.right_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace(SPACE, " ").encode()
                                     for i, p in enumerate(pieces)])
        # an id as it is written inside a group and at its end
        self.written = pa.array([f"{i}{mark}" for n, mark in ((len(names), ","), (len(names), "|"), (len(pieces), ","), (len(pieces), ";"))
                                 for i in range(n)])
        # a piece with a space behind another character would join words
        self.by_words = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.n_left, self.n_right, self.equal = array("q"), array("q"), array("b")
        self.links, self.link_ends = array("q"), array("q", [0])
        self.held = 0

    def full(self) -> bool:
        return len(self.index) > KEPT_WORDS or self.held > KEPT_BYTES

    def shrink(self) -> None:
        """Drop the half of the words that was learned last, as common words come early, or all if a few are huge."""
        if self.held > 2 * KEPT_BYTES:
            return self.forget()
        kept = len(self.index) // 2
        self.index = dict(islice(self.index.items(), kept))
        self.links = self.links[: self.link_ends[kept]]
        self.link_ends = self.link_ends[: kept + 1]
        self.groups, self.n_left, self.n_right, self.equal = (x[:kept] for x in (self.groups, self.n_left, self.n_right, self.equal))
        self.held = sum(map(len, self.groups))

    def words(self, text: str) -> list[str]:
        """The parts of a text that are tokenized apart, without the space in front of each."""
        return (WORD_START.split(text) if self.by_words else [text]) if text else []

    def learn(self, words: list[str]) -> None:
        """Align new words, many at a time: joined by single spaces, they are tokenized as each is alone."""
        plain = [w for w in words if self.by_words and not (w[0].isspace() or w[-1].isspace())]
        for k in range(0, len(plain), WORDS_AT_ONCE):
            self.align(plain[k : k + WORDS_AT_ONCE])
        for word in set(words).difference(plain):
            self.align([word])

    def align(self, words: list[str]) -> None:
        text = " ".join(words)
        source = np.frombuffer((" " + text).encode(), np.uint8)
        # byte offset of each character, and of the end
        place = np.append(np.flatnonzero((source & 0xC0) != 0x80), len(source))
        coded = self.left.encode(" " + text, add_special_tokens=False)
        left, spans = np.array(coded.ids), span_table(coded.offsets)
        own = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        left_bytes = self.left_bytes.take(pa.array(left))
        left_ends = token_ends(pc.binary_length(left_bytes).to_numpy(), place[spans[:, 1]], own)
        coded = self.right.encode(text, return_type="offset_mapping")
        right, spans = np.array(coded["ids"]), span_table(coded["offsets"])
        right_bytes = self.right_bytes.take(pa.array(right))
        right_ends = token_ends(pc.binary_length(right_bytes).to_numpy(), place[spans[:, 1] + 1], spans[:, 1] > spans[:, 0])
        if not source.tobytes() == joined(left_bytes) == joined(right_bytes):
            if len(words) > 1:
                for half in (words[: len(words) // 2], words[len(words) // 2 :]):
                    self.align(half)
                return
            return self.add(words, [""], [len(left)], [len(right)], np.zeros(0, np.int64), [0], equal=0)

        cuts = np.intersect1d(left_ends, right_ends, assume_unique=True)
        left_last, right_last = np.searchsorted(left_ends, cuts), np.searchsorted(right_ends, cuts)
        left_group, right_group = np.searchsorted(cuts, left_ends), np.searchsorted(cuts, right_ends)
        # written one after the other: the left tokens of a group, then its right tokens
        before = np.append(0, right_last + 1)[left_group]
        ids = np.zeros(len(left) + len(right), np.int64)
        ids[np.arange(len(left)) + before] = left + len(self.left_bytes) * (left_ends == cuts[left_group])
        until = np.arange(len(right)) + left_last[right_group] + 1
        ids[until] = right + 2 * len(self.left_bytes) + len(self.right_bytes) * (right_ends == cuts[right_group])
        written = self.written.take(pa.array(ids))
        ends = np.cumsum(pc.binary_length(written).to_numpy())
        line = joined(written).decode()

        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        last = np.searchsorted(cuts, word_ends)
        stops = ends[until[right_last[last]]].tolist()
        groups = [line[a : b - 1] for a, b in zip([0, *stops], stops)]
        self.add(words, groups, np.diff(left_last[last] + 1, prepend=0), np.diff(right_last[last] + 1, prepend=0),
                 left[left_last] << 32 | right[right_last], last + 1, equal=1)

    def add(self, words, groups, n_left, n_right, links, link_ends, equal: int) -> None:
        self.index.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        self.groups += groups
        self.n_left.extend(n_left)
        self.n_right.extend(n_right)
        self.equal.extend([equal] * len(words))
        self.link_ends.extend(np.add(link_ends, len(self.links)).tolist())
        self.links.extend(links.tolist())
        self.held += sum(map(len, groups))

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, and where each text ends among them.

        A text in which the tokens of a word spell something else has no words.
        """
        split = [self.words(t) for t in texts]
        new = set(chain.from_iterable(split)) - self.index.keys()
        self.learn(list(new))
        numbers = [list(map(self.index.__getitem__, words)) for words in split]
        if 0 in self.equal:
            numbers = [n if all(map(self.equal.__getitem__, n)) else [] for n in numbers]
        ends = np.cumsum([0, *map(len, numbers)])
        return np.fromiter(chain.from_iterable(numbers), np.int64, int(ends[-1])), ends


_LOADED: dict[int, WordAligner] = {}


def _aligner(source) -> WordAligner:
    """One aligner for each Python worker and pair of vocabularies, with the words it knows."""
    key = hash(source.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordAligner(*source.value)
    return _LOADED[key]


def _unload() -> None:
    """Free a worker that aligned texts before and needs its words no more."""
    if _LOADED:
        _LOADED.clear()
        pa.default_memory_pool().release_unused()


def _numbers(values: array) -> np.ndarray:
    return np.array(values, dtype=np.int64)


def aligned_words(docs: DataFrame, tokenizer: str, model: str, key: str, text: str) -> DataFrame:
    """``key``, ``n_left``, ``n_right``, ``groups`` and ``links`` of every text; a link holds its two ids as one number."""
    source = workers_ready(docs).sparkContext.broadcast((read_bytes(tokenizer), read_bytes(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(source)
        for piece in in_slices(batches, "text", SLICE_BYTES):
            if aligner.full():
                aligner.shrink()
            words, ends = aligner.read(piece.column("text").to_pylist())
            counts = [pa.array(_per_text(_numbers(n)[words], ends)) for n in (aligner.n_left, aligner.n_right)]
            first = _numbers(aligner.link_ends)
            size = np.diff(first)[words]
            until = np.cumsum(size)
            at = np.repeat(first[words] - until + size, size) + np.arange(until[-1] if len(until) else 0)
            links = pa.ListArray.from_arrays(pa.array(np.append(0, until)[ends].astype(np.int32)), pa.array(_numbers(aligner.links)[at]))
            numbers, ends = words.tolist(), ends.tolist()
            groups = [";".join(map(aligner.groups.__getitem__, numbers[a:b])) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("key"), *counts, pa.array(groups, pa.string()), links],
                                             names=["key", "n_left", "n_right", "groups", "links"])
        aligner.shrink()  # the worker may stay idle from now on

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, n_left long, n_right long, groups string, links array<long>")


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the values of each text."""
    return np.diff(np.append(0, np.cumsum(values))[ends])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all texts: ``link`` and ``times``.

    Of two linked tokens one ends with the other, so there are at most as many pairs as the tokens of
    both vocabularies have bytes, some hundred thousand, however many texts there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _unload()
        for batch in batches:
            pairs, times = np.unique(pc.list_flatten(batch.column("links")).to_numpy(zero_copy_only=False), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["link", "times"])

    return aligned.select("links").mapInArrow(run, "link long, times long").groupBy("link").agg(F.sum("times").alias("times"))


def align_tokens(docs: DataFrame, tokenizer: str, model: str, key: str = "doc_id", text: str = "text",
                 keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align the tokens of every text, one row per row of ``docs``.

    ``groups`` lists the groups as ``1,2|3;4|5,6``: ids of the left tokenizer, then of the right one.
    ``n_left``, ``n_right``, ``n_groups`` and ``n_links`` count them.  ``count_sum`` adds up how often the pair of each
    link is linked in all texts, and ``n_best`` counts the links whose right token has no partner more frequent.
    Null and empty texts, and texts that a tokenizer does not give back byte for byte, have no tokens: zeros and
    an empty string.  Repeated rows are counted each; other columns are left out.

    The groups take several times the room of the text.  ``keep`` is applied to them before anything is written, for
    callers that need less, such as a digest.
    """
    words = aligned_words(docs, tokenizer, model, key, text)
    aligned = stored(words.withColumn("groups", keep(F.col("groups"))), "aligned-tokens")
    table = link_counts(aligned).toArrow().sort_by("link")
    pairs, times = table.column("link").to_numpy(), table.column("times").to_numpy()
    right = pairs & 0xFFFFFFFF
    top = np.zeros(int(right.max(initial=0)) + 1, np.int64)
    np.maximum.at(top, right, times)
    counts = docs.sparkSession.sparkContext.broadcast((pairs, times, (times == top[right]).astype(np.int64)))

    @F.arrow_udf("n_best long, count_sum long")
    def score(links: pa.Array) -> pa.Array:
        _unload()
        known, times, best = counts.value
        ends = np.append(0, np.cumsum(pc.list_value_length(links).to_numpy()))
        at = np.searchsorted(known, pc.list_flatten(links).to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(_per_text(v[at], ends)) for v in (best, times)], names=["n_best", "count_sum"])

    n_links = F.size("links").cast("long")
    scored = aligned.withColumn("score", score("links"))
    return scored.select(F.col("key").alias(key), "n_left", "n_right", n_links.alias("n_groups"), n_links.alias("n_links"), "score.*", "groups")


def align_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare how a byte-level and a piece vocabulary cut every document, to carry token-level data from one to the other."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), keep=digest)
    return aligned.withColumnsRenamed({"n_left": "n_a", "n_right": "n_b", "groups": "groups_sha256"})
