"""Reading landed topics as streams and running queries to completion.

A landed table is streamed from its folder.  A table that is a single file is
selected with ``pathGlobFilter``, since a file source needs a directory.  Each
query has its own checkpoint folder, which holds its position: a restarted
query resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamtables.schemas import ENVELOPE


def read_topic_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                      glob: str | None = None, schema: str = ENVELOPE) -> DataFrame:
    """Stream the records of a topic folder; new files are picked up as they land."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(folder)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files: int | None = None, schema: str = ENVELOPE) -> DataFrame:
    """Stream one landed table, a folder of files or a single file, of a folder of tables."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_topic_stream(spark, path.toString(), max_files, schema=schema)
    return read_topic_stream(spark, tables_dir.rstrip("/"), max_files, glob=f"{name}.parquet", schema=schema)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_until_done(writer: DataStreamWriter, checkpoint: str, state_parts: int | None = None) -> StreamingQuery:
    """Process everything available now, in as many batches as the source limits allow.

    State is kept in as many parts as a shuffle has.  Each part writes files of its own in every batch, which
    takes about a second however small it is, so ``state_parts`` may set a lower number of them.  A checkpoint
    keeps the number that it began with.
    """
    conf = SparkSession.active().conf
    before = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(min(int(before), state_parts or int(before))))
    try:  # the query takes a copy of the settings when it starts
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, before)
    q.awaitTermination()  # raises if the query failed
    return q
