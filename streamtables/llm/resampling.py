"""Draws the documents that look most like a target collection, by importance resampling.

Texts are cut into words and runs of words, whose hashed buckets are counted once over all
documents and once over the target texts.  A bucket's gain is the logarithm of how much more
frequent it is in the target.  Documents with a high mean gain are likely to be drawn, and
noise that depends only on the id and a seed makes the draw a weighted random sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.llm.common import in_slices, stored, workers_ready

#: What separates words once A-Z are lower-cased: every ASCII character but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST_RUN = 2


def word_runs(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the text that each run is from, in order, and its bucket.

    A longer run is known by the number of the run without its last word and the number of that word.
    Only distinct runs are hashed, each going on from the hash of the shorter run.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), BETWEEN_WORDS)
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    owner = owner.filter(real).to_numpy(zero_copy_only=False)
    names = coded.dictionary.cast(pa.binary()).to_pylist()
    word = coded.indices.to_numpy().astype(np.int64)
    start, run, hashes = np.arange(len(word)), word, np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    yield owner, hashes[run] % buckets
    for size in range(2, longest + 1):
        last = start + size - 1
        fits = last < len(word)
        fits[fits] = owner[start[fits]] == owner[last[fits]]
        start, last = start[fits], last[fits]
        distinct = pa.array(run[fits] * len(names) + word[last]).dictionary_encode()
        pairs = [divmod(p, len(names)) for p in distinct.dictionary.to_pylist()]
        hashes = np.fromiter((zlib.crc32(b" " + names[w], int(hashes[r])) for r, w in pairs), np.int64, len(pairs))
        run = distinct.indices.to_numpy()
        yield owner[start], hashes[run] % buckets


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """How many runs of words of all texts fall into each ``bucket``: at most ``buckets`` rows."""
    workers_ready(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for piece in in_slices(batches, "text"):
            for _, bucket in word_runs(piece.column("text"), longest, buckets):
                found += np.bincount(bucket, minlength=buckets)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["bucket", "runs"])

    per_task = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, runs long")
    return per_task.groupBy("bucket").agg(F.sum("runs").alias("runs"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", longest: int = LONGEST_RUN,
                 buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to its share in ``docs``, rounded down.

    One is added to every count.  Only ``buckets`` numbers of each side reach the driver.
    """
    counts = []
    for table in (docs, target):
        whole = np.zeros(buckets)
        for row in bucket_counts(table, text, longest, buckets).collect():
            whole[row.bucket] = row.runs
        counts.append(whole)
    here, there = counts
    ratio = (there + 1) * (here.sum() + buckets) / ((here + 1) * (there.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text",
          longest: int = LONGEST_RUN) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``, the mean gain of each document's features, rounded down.

    Repeated features count each time.  Null texts and texts without words have weight 0.
    """
    shared = workers_ready(docs).sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = pa.array(shared.value)
        for piece in in_slices(batches, "text"):
            n = piece.num_rows
            features, total, words = np.zeros(n, np.int64), np.zeros(n, np.int64), None
            for owner, bucket in word_runs(piece.column("text"), longest, len(gain)):
                found = np.bincount(owner, minlength=n)
                words = found if words is None else words
                features += found
                sums = np.concatenate([[0], np.cumsum(gain.take(pa.array(bucket)).to_numpy())])
                ends = np.cumsum(found)
                total += sums[ends] - sums[ends - found]
            mean = total // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([piece.column("key"), *map(pa.array, (words, features, mean))],
                                             names=["key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return (rows.mapInArrow(run, f"key {kind}, n_words long, n_features long, weight long")
                .withColumnRenamed("key", key))


def rank_highest(scored: DataFrame, share: int, key: str, score: str, eligible: str) -> DataFrame:
    """Add ``rank`` to the highest ``share`` percent of the eligible rows, 1 first; ties go to the smaller key.

    Scores are whole thousandths of logarithms, so there are few distinct ones however many rows there
    are.  Their counts tell how many rows are ahead of each score, and only equal scores are sorted together.
    """
    known = scored.withColumn("_at", F.when(F.expr(eligible), F.col(score)))
    counts = known.where("_at IS NOT NULL").groupBy("_at").agg(F.count(F.lit(1)).alias("_equal"))
    down = F.sum("_equal").over(Window.orderBy(F.desc("_at")))
    ahead = counts.select("_at", (down - F.col("_equal")).alias("_ahead"),
                          F.floor(F.sum("_equal").over(Window.partitionBy()) * share / 100).alias("_last"))
    # rows that are not eligible keep their score in the partitioning, which spreads them
    place = F.row_number().over(Window.partitionBy(score, "_ahead").orderBy(key)) + F.col("_ahead")
    return (known.join(ahead, "_at", "left").withColumn("_place", place)
                 .withColumn("rank", F.when(F.col("_place") <= F.col("_last"), F.col("_place")).cast("long"))
                 .drop("_at", "_place", "_ahead", "_last"))


def resample(docs: DataFrame, target: DataFrame, share: int = 10, seed: int = 2024, least_words: int = 20,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``share`` percent of the documents of at least ``least_words`` words, likest to ``target`` first.

    Returns every document's ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``; the rank
    is null for documents that are not drawn.  The score is the weight plus Gumbel noise from the
    seed and the key, so a rerun draws the same documents, and repeated rows are drawn alike.  Empty tables
    give no rows; with an empty target the gains only tell common words from rare ones.
    """
    weights = weigh(docs, bucket_gains(docs, target, text, longest, buckets), key, text, longest)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    return rank_highest(stored(scored, "resampling-scores"), share, key, "score", f"n_words >= {least_words}")


def resample_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of the documents whose words are closest to the benchmark texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("text")
    return resample(docs, target, longest=1).select("doc_id", "n_features", "weight", "score", "rank")
