"""Exact similarity join of documents by the Jaccard index of their word shingles.

Two sets can only be similar if the first parts of both, in one fixed order, share a
shingle; an index lists the sets by these shingles.  Its lists are cut into blocks by set
size, and a set skips the blocks and positions that cannot hold a partner.  Sets that are
very similar have nearly the same partners: each set is first compared with the few sets
it shares most with, and from then on a group linked this way is looked up as one, so
that only pairs between different groups are left to compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from streamtables.llm.common import in_pieces, stored, texts_as_bytes, workers_ready
from streamtables.llm.hashing import FACTORS, mixed, powers, prefix_sums

SLOTS = 1 << 18  # counters for how common shingles are
PARTS = 64  # rows that the counters of one task are sent in
HEADS = 32  # sets that each set is compared with first
SHORT_LIST = 8  # shorter lists are left to the second step
BROADCAST_ROWS = 1_000_000  # eight bytes each; more are joined by a shuffle
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True  # the white space between words


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``words`` words.

    A text with fewer words has one shingle, the whole sequence; a text without words has
    none.  Only A to Z are lower-cased.
    """
    out: list[np.ndarray] = []
    for a, b in in_pieces(texts, 1 << 16):
        data = np.frombuffer(b"\n".join(texts[a:b]).lower() + b"\n", np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts[a:b]])
        sums = prefix_sums(data)
        edge = np.flatnonzero(np.diff(SPACE[data].astype(np.int8), prepend=1))
        begin, end = edge[::2], edge[1::2]
        word = mixed((sums[end] - sums[begin]) * powers(len(data), inverse=True)[begin])
        bounds = np.searchsorted(begin, np.r_[0, ends])
        joined = word[: max(0, len(word) - words + 1)].copy()
        for k in range(1, words):
            joined *= FACTORS[2]
            joined += word[k : k + len(joined)]
        joined = mixed(joined)
        for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if j - i >= words:
                out.append(np.unique(joined[i : j - words + 1]))
            else:  # the number of words keeps short sequences apart from shingles
                whole = np.uint64(j - i)
                for w in word[i:j]:
                    whole = mixed(np.array([whole]) * FACTORS[3] + w)[0]
                out.append(np.array([whole] if j > i else [], np.uint64))
    return out


def needed(x, y, percent: int):
    """Least number of common shingles of two similar sets with ``x`` and ``y`` shingles."""
    return -(-percent * (x + y) // (100 + percent))


def parity_bits(shingles: np.ndarray) -> bytes:
    """One bit for each slot that an odd number of shingles falls into, with about as many slots as shingles.

    Two sets differ in at least as many shingles as their bits differ in slots.
    """
    bits = max(64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 64
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Least number of shingles that are in one of two sets only, by their parity bits."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) != len(y):  # the longer bits fold onto the shorter ones
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def common_classes(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How far each slot's count of shingles is above the average, in powers of two.

    Shingles in fuller slots come last in the order, which keeps the lists of the index
    short.  Any order gives the same result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                sets = shingle_sets(texts_as_bytes(batch.column(0).slice(k, 500)), words)
                total += np.bincount((np.concatenate(sets) >> np.uint64(46)).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in np.split(total, PARTS)])], names=["part", "counts"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": part["part"][:1], "counts": [sum(np.frombuffer(x, np.int64) for x in part["counts"]).tobytes()]})

    rows = docs.select(F.col(text).cast("binary")).mapInArrow(count, "part int, counts binary")
    # partial sums first, so that no task adds up the counters of all others
    rows = rows.withColumn("group", F.spark_partition_id() % 64)
    for keys in (["part", "group"], ["part"]):
        rows = rows.groupBy(*keys).applyInPandas(add, "part int, counts binary")
    total = np.zeros(SLOTS, np.int64)
    for r in rows.collect():
        total[r.part * (SLOTS // PARTS) : (r.part + 1) * (SLOTS // PARTS)] = np.frombuffer(r.counts, np.int64)
    return np.clip(np.log2(np.maximum(total, 1) / max(1.0, total.mean())), 0, 60).astype(np.uint8)


def index_sets(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """(key, print, n, node, bits, first): each document's set, described by its size, a hash, parity bits and first shingles."""
    source = docs.sparkSession.sparkContext.broadcast(common_classes(docs, text, words))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("print"), F.col(text).cast("binary").alias("text"))
    added = T.StructType().add("n", "long").add("node", "long").add("bits", "binary").add("first", T.ArrayType(T.LongType(), False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = source.value
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                sets = shingle_sets(texts_as_bytes(batch.column("text")), words)
                first, nodes = [], []
                for s in sets:
                    n = len(s)
                    late = classes[(s >> np.uint64(46)).astype(np.int64)]
                    order = np.argsort(late, kind="stable") if late.any() else slice(None)
                    first.append(s[order][: n + -percent * n // 100 + 1 if n else 0])
                    nodes.append(int((mixed(s * FACTORS[4]).sum() ^ np.uint64(n)).view(np.int64)) if n else None)
                ends = np.cumsum([0, *map(len, first)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("print"), pa.array(list(map(len, sets)), pa.int64()), pa.array(nodes, pa.int64()), pa.array(map(parity_bits, sets), pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(first).view(np.int64)))], names=["key", "print", *added.names])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:2], *added.fields]))


def components(links: DataFrame, name: str) -> DataFrame:
    """(node, root) for every node of the links (a, b); connected nodes share a root.

    Each round every node moves to its smallest neighbour and the links follow.  The nodes
    are hashes, in no order along a chain, so a round removes a fixed share of them.
    """
    links = stored(links.select("a", "b").distinct(), name)
    found = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        ways = links.union(links.select("b", "a"))
        step = stored(ways.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), name)
        move = lambda df, c: df.join(step.withColumnRenamed("a", c), c, "left").withColumn(c, F.coalesce("to", c)).drop("to")
        found = stored(move(found, "root").select("node", "root"), name)
        links = stored(move(move(links, "a"), "b").where("a != b").select("a", "b").distinct(), name)
    return found


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, text: str, words: int, percent: int, name: str) -> DataFrame:
    """Those of the pairs (a, b) that are similar, first by their parity bits, then by their texts."""
    nodes = sets.where("node is not null").groupBy("node").agg(F.min(F.struct("print", "n", "bits")).alias("set"))
    both = pairs
    for c in ("a", "b"):
        both = both.join(nodes.select(F.col("node").alias(c), F.col("set").alias(f"set_{c}")), c)

    @F.pandas_udf("boolean")
    def possible(x: pd.DataFrame, y: pd.DataFrame) -> pd.Series:
        return pd.Series([least_difference(p, q) <= n + m - 2 * needed(n, m, percent) for p, q, n, m in zip(x["bits"], y["bits"], x["n"], y["n"], strict=True)], dtype=bool)

    both = stored(both.where(possible("set_a", "set_b")).select(F.col("set_a.print").alias("print_a"), F.col("set_b.print").alias("print_b"), "a", "b"), name)
    wanted = both.select(F.col("print_a").alias("print")).union(both.select("print_b")).distinct()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.xxhash64(F.col(text)).alias("print"), F.col(text).cast("binary").alias("text"))
    texts = stored(texts.join(wanted, "print", "left_semi").groupBy("print").agg(F.first("text").alias("text")), name)
    for c in ("a", "b"):
        both = both.join(texts.select(F.col("print").alias(f"print_{c}"), F.col("text").alias(f"text_{c}")), f"print_{c}")

    @F.pandas_udf("boolean")
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for p, q in zip(x, y, strict=True):
            s, t = shingle_sets([p, q], words)
            out.append(len(np.intersect1d(s, t, assume_unique=True)) >= needed(len(s), len(t), percent))
        return pd.Series(out, dtype=bool)

    return both.where(similar("text_a", "text_b")).select("a", "b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """(key, n_shingles, component): the size of each document's set and the smallest key it is linked with.

    Two documents are linked if their sets have at least ``percent`` hundredths of their
    union in common; links carry on from document to document.  A null text, or one without
    words, has an empty set and is linked with nothing.  Repeated rows come back as often
    as they are there.  Sets count as equal if their 64-bit hashes are.
    """
    workers_ready(docs)
    sets = stored(index_sets(docs, key, text, words, percent), "shingle-sets")
    lists = sets.select("node", "n", F.posexplode("first").alias("place", "shingle"))
    same = Window.partitionBy("shingle")
    lists = lists.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)}).where("low != high")
    lists = lists.select("shingle", "node", "n", "place").distinct()
    lists = stored(lists.withColumn("length", F.count("*").over(same)), "shingle-lists")

    # each set's closest relatives: the heads of most of its lists.  A head has the most in common with
    # all other sets, among all sets of the list or among random parts of them
    long = lists.where(F.col("length") >= SHORT_LIST)
    long = long.join(long.groupBy("node").agg(F.sum("length").alias("common"), F.count("*").alias("lists")), "node")
    long = long.repartition("shingle")  # before the heads' columns are added, which are many times wider
    chosen = lambda i: F.xxhash64("node", F.lit(i)) % (1 << i % 8) == 0
    first = {f"head_{i}": F.max(F.struct(F.when(chosen(i), F.col("common")), F.xxhash64("node", F.lit(i)), "node")).over(same) for i in range(HEADS)}
    enough = lambda lists: F.col(lists) * 200 >= F.col("n") * (100 - percent)
    heads = long.withColumns(first).where(enough("lists"))  # sets in fewer lists cannot share enough of them
    heads = heads.select("node", "n", F.posexplode(F.array(*(F.col(c)["node"] for c in first))).alias("order", "head")).where("node != head")
    heads = heads.groupBy("node", "n", "order", "head").count().groupBy("node", "n", "order").agg(F.max_by("head", "count").alias("head"), F.max("count").alias("shared"))
    heads = heads.where(enough("shared")).select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()
    close = stored(confirmed(heads, sets, docs, text, words, percent, "close-pairs"), "close-links")
    groups = components(close, "close-groups")

    # the other pairs of the index, between groups only
    lists = lists.drop("length").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")).repartition("shingle")
    lists = lists.withColumns({"low": F.min("root").over(same), "high": F.max("root").over(same)}).where("low != high").drop("low", "high")
    lists = lists.withColumn("members", F.count("*").over(Window.partitionBy("shingle", "root")))
    lists = lists.withColumn("main", F.max(F.struct("members", "root")).over(same)["root"]).drop("members")
    step = math.log(100 / percent) * 1.000001  # the sizes of similar sets are at most this far apart
    width = 4 * step
    lists = stored(lists.withColumn("block", F.floor(F.log("n") / width)), "grouped-lists")
    others = lists.where("root != main")
    near = others.withColumn("block", F.explode(F.sequence(F.floor((F.log("n") - step) / width), F.floor((F.log("n") + step) / width))))
    x, y = near.alias("x"), lists.alias("y")
    rest = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    total = F.col("x.n") + F.col("y.n")
    fits = (F.col("x.root") != F.col("y.root")) & (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent) & (rest * (100 + percent) >= total * percent)
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.block") == F.col("y.block")) & fits)
    pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    more = confirmed(stored(pairs, "found-pairs"), sets, docs, text, words, percent, "other-pairs")

    roots = components(close.union(more), "similar-groups")
    keys = sets.where("node is not null").groupBy("node").agg(F.min("key").alias("key")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = keys.groupBy("root").agg(F.min("key").alias("component"))
    by_node = keys.join(least, "root").select("node", "component")
    return sets.join(by_node, "node", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component"))


def similar_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return similar_groups(docs).withColumnRenamed("component", "component_id")
