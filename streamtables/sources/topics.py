"""Landed topics: envelope tables partitioned by topic and partition.

A record is identified by ``(topic, partition, offset)``.  Landing can repeat
a record as an exact copy, so readers count such rows once.  Every reader
declares the envelope schema, so column pruning and filter pushdown reach the
Parquet scan; when the folder is partitioned by ``topic`` and ``partition`` the
topic and partition filters prune whole directories.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.schemas import ENVELOPE

RECORD_ID = ("topic", "partition", "offset")


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic table (a Parquet file or folder) with the envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table of a folder of tables, by name."""
    return read_topic_table(spark, table_path(tables_dir, name))


def once(df: DataFrame, keys: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Count repeated landings of a record once.

    Repeats are exact copies, so any per-row projection or filter commutes with
    this step; callers apply it after narrowing rows and columns, so that the
    shuffle carries only what is needed.
    """
    return df.dropDuplicates(list(keys))


def scan_topics(df: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of the named topics (exact, case-sensitive names)."""
    return df.where(F.col("topic").isin(list(topics)))


def scan_partitions(df: DataFrame, topic: str, partitions: Iterable[int]) -> DataFrame:
    """Records of the chosen partitions of one topic."""
    return df.where((F.col("topic") == topic) & F.col("partition").isin(list(partitions)))


def scan_from_offset(df: DataFrame, start: int | Mapping[int, int]) -> DataFrame:
    """Records at or after a start offset, one offset for all partitions or one each.

    Per-partition starts become a ``CASE`` expression over the partition
    number, so the scan keeps its pushed-down filters and no join is needed.
    """
    if isinstance(start, Mapping):
        bound = None
        for p, o in start.items():
            bound = (F.when(F.col("partition") == p, F.lit(o)) if bound is None
                     else bound.when(F.col("partition") == p, F.lit(o)))
        if bound is None:
            return df.limit(0)
        return df.where(F.col("offset") >= bound)
    return df.where(F.col("offset") >= F.lit(start))


def offsets_for_times(df: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Per topic partition, the lowest offset whose timestamp is at or after ``at``."""
    t = F.lit(at).cast("timestamp")
    return (df.where(F.col("timestamp") >= t)
              .groupBy("topic", "partition")
              .agg(F.min_by(F.struct("offset", "timestamp"), "offset").alias("first"))
              .select("topic", "partition", "first.offset", "first.timestamp"))


def scan_from_time(df: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Replay each partition from its first offset at or after ``at``.

    Not a time filter: later offsets with older timestamps are included.  The
    start table holds one row per topic partition, a bound fixed by the topic
    configuration rather than by the data volume, so it is broadcast.
    """
    starts = offsets_for_times(df, at).select(
        "topic", "partition", F.col("offset").alias("_start"))
    return (df.join(F.broadcast(starts), ["topic", "partition"])
              .where(F.col("offset") >= F.col("_start"))
              .drop("_start"))


def next_offsets(df: DataFrame) -> DataFrame:
    """Per topic partition: the next offset to read and the number of distinct offsets."""
    return (df.groupBy("topic", "partition")
              .agg((F.max("offset") + 1).alias("nextOffset"),
                   F.count_distinct("offset").alias("records")))


def consumer_lag(df: DataFrame, saved: DataFrame) -> DataFrame:
    """Per topic partition: end offset, saved next offset and records still pending.

    ``saved`` has ``topic, partition, nextOffset``; a partition without a saved
    position starts at its smallest offset.  One aggregation pass over the
    records after a join with the saved positions (one row per partition).
    """
    pos = saved.select("topic", "partition", F.col("nextOffset").alias("_saved"))
    distinct = once(df.select("topic", "partition", "offset"), RECORD_ID)
    joined = distinct.join(F.broadcast(pos), ["topic", "partition"], "left")
    return (joined.groupBy("topic", "partition")
                  .agg((F.max("offset") + 1).alias("endOffset"),
                       F.coalesce(F.first("_saved", ignorenulls=True), F.min("offset")).alias("committed"),
                       F.first("_saved", ignorenulls=True).alias("_s"),
                       F.min("offset").alias("_min"),
                       F.sum(F.when(F.col("offset") >= F.coalesce(F.col("_saved"), F.lit(-1)), 1)
                             .otherwise(0)).alias("pending"))
                  .select("topic", "partition", "endOffset", "committed", "pending"))
