"""Packing documents into training sequences with a steady mixture of sources.

Every source is a queue of tokens.  Deficit round-robin fills each window: a queue earns
its share of the window, hands over whole tokens and carries the rest of its claim into
the next window.  After a fixed number of windows all claims are settled, so the same
pattern repeats.  The place of a document in its queue then tells its windows, and every
partition can fill its part of any window on its own.  Small sources share a queue, in
which they take turns in proportion to their tokens.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.llm.common import in_slices, read_bytes, stored, tokenizer_file, workers_ready

SIZE = 4096
PERIOD = 64  # windows after which no queue is owed anything
QUEUES = 64  # sources without a target, beyond the largest ones, share the last queue
TURNS = 50_000  # of the shared queue that are put in order together
CACHED_WORDS = 400_000
BROADCAST_ROWS = 200_000  # a larger table of where parts begin is joined by a shuffle


@dataclass
class Segment:
    """``repeats`` rounds of ``takes`` [windows, queues], the first one in window ``window``."""

    window: int
    repeats: int
    takes: np.ndarray


def apportion(shares: np.ndarray, total: int) -> np.ndarray:
    """Whole numbers close to ``shares * total`` that add up to ``total``, by largest remainder."""
    exact = shares / shares.sum() * total
    counts = np.floor(exact).astype(np.int64)
    counts[np.argsort(counts - exact, kind="stable")[: total - counts.sum()]] += 1
    return counts


def round_robin(owed: np.ndarray, windows: int, size: int) -> np.ndarray:
    """Split ``owed``, tokens by queue for all windows together, into full windows by deficit round-robin."""
    deficit, left = np.zeros(len(owed)), owed.copy()
    takes = np.zeros((windows, len(owed)), np.int64)
    for w in range(windows):
        deficit += owed / windows
        take = np.clip(np.floor(deficit).astype(np.int64), 0, left)
        while (spare := size - take.sum()) != 0:
            open_ = take < left if spare > 0 else take > 0
            order = np.argsort(np.where(open_, (take - deficit) * np.sign(spare), np.inf), kind="stable")
            take[order[: min(abs(spare), open_.sum())]] += np.sign(spare)
        deficit -= take
        left -= take
        takes[w] = take
    return takes


def plan_windows(tokens: np.ndarray, weights: np.ndarray, size: int = SIZE, period: int = PERIOD) -> list[Segment]:
    """Windows that use up all queues, each window as close to ``weights`` as the queues allow.

    When a queue runs dry the others share its part.  What is left in the end, less than
    one window, fills sequences whose sizes are powers of two and need no padding.
    """
    left, window, plan = tokens.astype(np.int64), 0, []
    while left.sum() >= size:
        shares = np.where(left > 0, weights, 0.0)
        shares = shares if shares.sum() > 0 else left.astype(float)
        windows = period
        while True:
            owed = apportion(shares, size * windows)
            repeats = int((left[owed > 0] // owed[owed > 0]).min())
            if repeats or windows == 1:
                break
            windows //= 4
        if not repeats:  # a queue ends inside this window
            owed, repeats = np.minimum(owed, left), 1
            while spare := size - int(owed.sum()):
                more = left - owed
                owed += np.minimum(apportion(more.astype(float), spare), more)
        plan.append(Segment(window, repeats, round_robin(owed, windows, size)))
        left -= owed * repeats
        window += windows * repeats
    for bit in reversed(range(size.bit_length())):
        if int(left.sum()) >> bit & 1:
            take = np.diff(np.minimum(np.cumsum([0, *left]), 1 << bit))
            plan.append(Segment(window, 1, take[None]))
            left, window = left - take, window + 1
    return plan


class Queue:
    """Finds the windows of token ranges of one queue."""

    def __init__(self, plan: list[Segment], queue: int):
        self.starts, self.segments, at = [], [], 0
        for s in plan:
            own = np.concatenate([[0], np.cumsum(s.takes[:, queue])])
            if own[-1]:
                offsets = s.takes[:, :queue].sum(axis=1)
                self.starts.append(at)
                self.segments.append((s.window, len(s.takes), own.tolist(), offsets.tolist()))
                at += int(own[-1]) * s.repeats

    def pieces(self, at: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """(start in the range, length, window, offset in the window) of each piece."""
        done = 0
        while done < length:
            k = bisect_right(self.starts, at) - 1
            window, windows, own, offsets = self.segments[k]
            turn, rest = divmod(at - self.starts[k], own[-1])
            w = bisect_right(own, rest) - 1
            n = min(length - done, own[w + 1] - rest)
            yield done, n, window + turn * windows + w, offsets[w] + rest - own[w]
            done += n
            at += n


_CACHE: dict = {}
SPECIAL = "<|"  # texts that hold it may hold special tokens


def split_runs(texts: pa.Array) -> pa.ListArray:
    """Runs of characters that the tokenizer can take one by one.

    Lower case, and a border between a letter and the punctuation after it, make equal
    runs of more words.  (The lower case of U+0130 ends in a mark, which stays with what follows.)  Texts that may hold special tokens are only split at white space.
    """
    texts = texts.cast(pa.string()).fill_null("")
    eased = pc.replace_substring_regex(pc.ascii_lower(texts), pattern=r"([^\PL\x{130}])([!-&(-/:-@\[-`{-~])", replacement=r"\1 \2")
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, SPECIAL), texts, eased))


class Coder:
    """Token ids of runs, as little-endian 32-bit numbers; remembers the runs met of late.

    Latin letters need no clean-up and never have a border between them, so such runs go
    straight to the merges of the vocabulary.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tool = Tokenizer.from_str(vocabulary)
        self.tool.no_truncation()
        self.tool.no_padding()
        self.model = self.tool.model
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in range(0x250) if chr(c).isalpha()}
        self.recent: dict[str, bytes]
        self.older: dict[str, bytes]
        self.forget()

    def forget(self) -> None:
        """Drop the known runs: workers stay alive between tasks, and most runs of a text are new anyway."""
        self.recent, self.older = {}, {}

    def code(self, runs: list[str]) -> list[bytes]:
        """Ids of distinct runs."""
        if len(self.recent) > CACHED_WORDS:  # what is still in use moves back as it is met
            self.recent, self.older = {}, self.recent
        others = []
        for run in runs:
            if run in self.recent:
                continue
            ids = self.older.get(run)
            if ids is None:
                low = run.lower()
                if not low.isalpha() or max(low) >= "\u0250":
                    others.append(run)
                    continue
                tokens = self.model.tokenize(low if low.isascii() else low.translate(self.letters))
                ids = array("I", [t.id for t in tokens]).tobytes()
            self.recent[run] = ids
        for i in range(0, len(others), 2000):
            coded = self.tool.encode_batch_fast(others[i : i + 2000], add_special_tokens=False)
            self.recent.update((run, array("I", c.ids).tobytes()) for run, c in zip(others[i : i + 2000], coded, strict=True))
        return [self.recent[run] for run in runs]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        runs = split_runs(texts)
        words = runs.flatten().dictionary_encode()
        coded = pa.array(self.code(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        ends = np.r_[0, np.cumsum(pc.list_value_length(runs).to_numpy(zero_copy_only=False))]
        _, offsets, data = coded.buffers()
        places = np.frombuffer(offsets, np.int64)[ends].tolist()
        held = memoryview(data) if data else b""
        return [bytes(held[a:b]) for a, b in zip(places, places[1:])]


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, text: str, queue: str) -> DataFrame:
    """(other columns, ids, doc_tokens, part, queue_start): little-endian 32-bit ids of each document, then ``end_id``.

    ``queue_start`` counts the tokens of the same queue before it in the same part.
    The tokenizer runs once for each new run of characters.  Its vocabulary must be a
    byte-level one that ignores case, drops white space and never joins letters with others.
    """
    source = workers_ready(docs).sparkContext.broadcast(read_bytes(tokenizer).decode())
    keep = [f for f in docs.schema.fields if f.name != text]
    added = T.StructType().add("ids", "binary").add("doc_tokens", "long").add("part", "integer").add("queue_start", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side; threads of each would multiply the memory
        part, used = TaskContext.get().partitionId(), {}
        key = hash(source.value)
        if _CACHE.get("key") != key:
            _CACHE.update(key=key, coder=Coder(source.value))
        coder = _CACHE["coder"]
        end = np.array([end_id], "<u4").tobytes()
        for batch in in_slices(batches, text, 8 << 20):
            ids = [x + end for x in coder.encode(batch.column(text))]
            counts, starts = [len(x) // 4 for x in ids], []
            for q, n in zip(batch.column(queue).to_pylist(), counts, strict=True):
                starts.append(used.get(q, 0))
                used[q] = starts[-1] + n
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in keep), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64())], names=[f.name for f in keep] + added.names)
        coder.forget()

    return docs.mapInArrow(run, T.StructType([*keep, *added.fields]))


def shared_turns(sources: DataFrame, turn: int) -> DataFrame:
    """(_source, k, turn_at): where the k-th ``turn`` tokens of each source lie in a queue that all ``sources`` share.

    Fair queueing by virtual time: the turns of each source are spread evenly over the whole
    queue, so every stretch of it holds the sources in proportion to their ``tokens``.
    """
    turns = F.ceil(F.col("tokens") / turn)
    total = sources.agg(F.sum(turns)).first()[0] or 0
    phase = F.pmod(F.xxhash64("_source"), F.lit(1 << 20)) / (1 << 20)  # else all sources of one turn would come at the same time
    rows = sources.select("_source", "tokens", turns.alias("turns"), F.explode(F.sequence(F.lit(0).cast("long"), turns - 1)).alias("k"))
    rows = rows.select("_source", "k", F.least(F.lit(turn), F.col("tokens") - F.col("k") * turn).alias("length"), ((F.col("k") + phase) / F.col("turns")).alias("time"))
    rows = rows.withColumn("stretch", F.floor(F.col("time") * (total // TURNS + 1)))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("stretch").agg(F.sum("length").alias("all")).select("stretch", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("stretch").orderBy("time", "_source", "k").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    return rows.join(stretches, "stretch").select("_source", "k", (F.col("first") + F.col("before")).alias("turn_at"))


def cut_into_turns(placed: DataFrame, turns: DataFrame, turn: int) -> DataFrame:
    """Documents placed in their source, cut where its turns end and placed in the shared queue."""
    end = F.col("at") + F.col("doc_tokens")
    cut = placed.withColumn("k", F.explode(F.sequence(F.floor(F.col("at") / turn), F.floor((end - 1) / turn))))
    begin = F.greatest(F.col("k") * turn, F.col("at"))
    length = F.least((F.col("k") + 1) * turn, end) - begin
    ids = F.substring("ids", ((begin - F.col("at")) * 4 + 1).cast("int"), (length * 4).cast("int"))
    cut = cut.select("_key", "_source", "k", ids.alias("ids"), "queue", (begin - F.col("k") * turn).alias("in_turn"), (begin - F.col("at")).alias("start"), "doc_tokens")
    return cut.join(turns, ["_source", "k"]).withColumn("at", F.col("turn_at") + F.col("in_turn")).select(placed.columns)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", source: str = "source",
                   targets: dict[str, float] | None = None, size: int = SIZE) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of ``size`` tokens.

    Returns a row for each piece: the key, ``start`` in the document, ``length``, the
    ``ids`` as little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and ``offset``.
    ``targets`` gives the wanted share of each source; without it every source keeps its
    share of all tokens.  Sources without a target come when the others are used up.
    The plan of the windows grows with the square of the number of targets.

    A null text counts as empty and still gives its end token.  A null source is a source
    of its own.  Repeated rows are packed as often as they come, in no given order.
    An empty table gives no rows.  ``size`` is a power of two.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"))
    coded = stored(tokenize(rows, tokenizer, end_id, "_text", "_source"), "packing-tokens")
    parts = coded.groupBy("part", "_source").agg(F.sum("doc_tokens").alias("tokens"))
    by_source = parts.groupBy("_source").agg(F.sum("tokens").alias("tokens"))
    first = F.lit(False) if targets is None else F.col("_source").isin(list(targets))
    own = max(QUEUES - 1, len(targets or ()))
    largest = {r._source: r.tokens for r in by_source.orderBy(first.desc(), F.desc("tokens"), "_source").limit(own).collect()}
    number = F.coalesce(F.array_position(F.lit(list(largest)).cast("array<string>"), F.col("_source")), F.lit(0)).cast("int")
    queue = F.when(number > 0, number - 1).otherwise(len(largest))
    before = Window.partitionBy("_source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", "_source", queue.alias("queue"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    others = by_source.where(number == 0)
    shared = others.agg(F.sum("tokens")).first()[0] or 0
    totals = np.array([*largest.values(), shared], np.int64)
    weights = totals.astype(float) if targets is None else np.array([*(targets.get(s, 0.0) for s in largest), 0.0])
    plan = docs.sparkSession.sparkContext.broadcast(plan_windows(totals, weights, size))
    if parts.count() <= BROADCAST_ROWS:
        bases = F.broadcast(bases)
    placed = coded.join(bases, ["part", "_source"]).select("_key", "_source", "ids", "queue", (F.col("base") + F.col("queue_start")).alias("at"),
                                                           F.lit(0).cast("long").alias("start"), "doc_tokens")
    if shared:
        turn = max(1, size // QUEUES)
        rest = cut_into_turns(placed.where(F.col("queue") == len(largest)), shared_turns(others, turn), turn)
        placed = placed.where(F.col("queue") < len(largest)).unionByName(rest)
    placed = placed.drop("_source")
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType)])
    schema = schema.add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queues: dict[int, Queue] = {}
        _CACHE.clear()  # the texts are tokenized
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                owner, out = [], []
                for i, (ids, queue, at, begin, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("ids", "queue", "at", "start", "doc_tokens")), strict=True)):
                    if queue not in queues:
                        queues[queue] = Queue(plan.value, queue)
                    for start, length, window, offset in queues[queue].pieces(at, len(ids) // 4):
                        owner.append(i)
                        out.append((begin + start, length, ids[4 * start : 4 * (start + length)], n, window, offset))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").take(pa.array(owner, pa.int64())),
                     *(pa.array(c, pa.binary() if i == 2 else pa.int64()) for i, c in enumerate(zip(*out, strict=True)))], names=schema.names)

    return placed.mapInArrow(run, schema)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pieces of all documents, with the checksum of their ids in place of the ids."""
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source"))
