"""File sinks.

Topic folders are Parquet partitioned by ``topic`` and ``partition``, so a
reader of one topic or partition opens only its directories.  Every write has an id
and adds folders of its own; a rerun under the same id replaces what that write added.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.schemas import ENVELOPE

#: Id for jobs that write a whole table: run again into the same folder, they replace what they wrote.
WHOLE_TABLE = "whole-table"
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def write_topic(df: DataFrame, path: str, topic: str | None = None,
                compression: str = "snappy", write_id: str | None = None) -> None:
    """Append envelope records to a topic folder, partitioned by topic and partition.

    With a ``write_id`` a repeated write, such as a replayed batch, replaces its own records.
    """
    out = df if topic is None else df.withColumn("topic", F.lit(topic))
    out = out.select(*TOPIC_COLUMNS, F.lit(write_id or uuid.uuid4().hex).alias("write"))
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy("topic", "partition", "write").parquet(path))


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic folder written by :func:`write_topic` or a streaming file sink."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*TOPIC_COLUMNS)


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one UTF-8 text line per row; a null line is written as ``null``."""
    df.select(F.coalesce(line, F.lit("null")).alias("value")).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_documents(df: DataFrame, document: Column, path: str, collection: str, write_id: str | None = None) -> str:
    """Add JSON documents as JSON lines to the folder of a collection.

    With a ``write_id`` a repeated write replaces its own documents.
    """
    target = f"{path.rstrip('/')}/{collection}"
    df.select(document.alias("value")).write.mode("overwrite").text(f"{target}/write={write_id or uuid.uuid4().hex}")
    return target


def read_documents(spark: SparkSession, path: str, collection: str) -> DataFrame:
    return spark.read.text(f"{path.rstrip('/')}/{collection}").select(F.col("value").alias("document"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                compression: str = "snappy") -> None:
    """Write a typed table as Parquet, replacing what was there."""
    w = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
