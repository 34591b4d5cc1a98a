"""Jobs over the ``population_log`` changelog: country name keys and 4-byte
big-endian population values (a null value deletes the country)."""

from __future__ import annotations

import contextlib
import json
import logging

from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions import binary as B
from streamtables.functions import text as T
from streamtables.operators import changelog as C
from streamtables.session import new_output_dir, prepare
from streamtables.sinks import files as sinks
from streamtables.sources import topics as S

log = logging.getLogger(__name__)

POPULATION_TABLE = "population_log"
POPULATION_TOPIC = "country-population"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return S.load(spark, tables_dir, POPULATION_TABLE)


def valid_value(value) -> F.Column:
    """A value is usable when null (a delete) or exactly four bytes."""
    return value.isNull() | (F.octet_length(value) == 4)


def country_population_table_job(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Population per present country: the last valid record per key; rejected values quarantined."""
    df = _records(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "population-table")
    rejected = S.once(df.where(~valid_value(F.col("value"))).select("partition", "offset", "timestamp"))
    rejected.withColumn("reason", F.lit("not a 4-byte integer")).write.mode("overwrite").parquet(f"{out}/rejected")
    usable = df.where(valid_value(F.col("value")))
    table = C.changelog_table(usable)
    result = table.select(T.utf8(F.col("key")).alias("country"),
                          B.be_int32(F.col("value")).alias("population"), "partition", "offset")
    return result


def country_population_rows_job(spark: SparkSession, tables_dir: str, partition: int = 0,
                                out_dir: str | None = None) -> DataFrame:
    """Typed rows of one assigned partition; records with a bad value go to an error output."""
    df = S.scan_partitions(_records(spark, tables_dir), POPULATION_TOPIC, [partition])
    df = S.once(df.select("offset", "partition", "key", "value"))
    out = out_dir or new_output_dir(spark, "population-rows")
    bad = df.where(~valid_value(F.col("value")))
    bad.select("partition", "offset", F.lit("not a 4-byte integer").alias("error")) \
       .write.mode("overwrite").parquet(f"{out}/errors")
    good = df.where(valid_value(F.col("value")))
    return good.select("offset", T.utf8(F.col("key")).alias("country"),
                       B.be_int32(F.col("value")).alias("population"))


def population_history(records: DataFrame) -> DataFrame:
    """Periods in which a country had one population; deletes leave gaps.

    Neighbouring changes are compared within a day; a small table of each day's last
    value and first change links the days, so no country is ordered in one task.
    """
    usable = records.where(F.col("key").isNotNull() & valid_value(F.col("value")))
    at = usable.groupBy(T.utf8(F.col("key")).alias("country"), F.col("timestamp").alias("validFrom")).agg(
        F.max_by(F.struct(B.be_int32(F.col("value")).alias("population")), F.struct("partition", "offset")).alias("state"))
    at = at.withColumn("day", F.col("validFrom").cast("date"))
    inside, days = Window.partitionBy("country", "day").orderBy("validFrom"), Window.partitionBy("country").orderBy("day")

    last = at.groupBy("country", "day").agg(F.max_by("state", "validFrom").alias("last"))
    last = last.select("country", "day", F.lag("last").over(days).alias("carried"))
    before = F.coalesce(F.col("previous"), F.col("carried"))
    changes = at.withColumn("previous", F.lag("state").over(inside)).join(last, ["country", "day"])
    changes = changes.where(before.isNull() | ~before["population"].eqNullSafe(F.col("state.population")))

    first = changes.groupBy("country", "day").agg(F.min("validFrom").alias("first"))
    first = first.select("country", "day", F.lead("first").over(days).alias("next"))
    periods = changes.withColumn("validTo", F.lead("validFrom").over(inside)).join(first, ["country", "day"])
    return periods.where(F.col("state.population").isNotNull()).select(
        "country", "validFrom", F.coalesce("validTo", "next").alias("validTo"), "state.population")


def population_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_history(_records(spark, tables_dir))


def compact_changelog_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each (partition, key)'s last record, written lz4-compressed to a new location."""
    df = _records(spark, tables_dir).select("partition", "offset", "key", "value", "timestamp")
    compacted = C.compact(df)
    out = out_dir or new_output_dir(spark, "compacted")
    sinks.write_table(compacted, out, compression="lz4")
    return spark.read.parquet(out).select("partition", "offset", "key", "value", "timestamp")


def convert_primitive_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys to text, values to 32-bit integers, and the integers back to bytes."""
    df = S.once(_records(spark, tables_dir).select("partition", "offset", "key", "value"))
    pop = B.be_int32(F.col("value"))
    return df.select("partition", "offset", T.utf8(F.col("key")).alias("keyText"),
                     pop.alias("population"), B.is_int32_bytes(F.col("value")).alias("valueOk"),
                     B.int32_be(pop).alias("reencoded"))


def foreach_sink(df: DataFrame, open_target, on_error) -> None:
    """Hand each record to a side effect on the executors.

    ``open_target(partition)`` gives a context manager for one partition of ``df``, whose value is called with
    each row.  A task that runs again opens the same target, which should then replace what it held.  The first
    error goes to ``on_error(error, row)``, ends the read of that partition and fails the job.
    """
    def run(rows):
        with open_target(TaskContext.get().partitionId()) as handle:
            for row in rows:
                try:
                    handle(row)
                except Exception as error:
                    on_error(error, row)
                    raise

    df.foreachPartition(run)


def json_lines_target(folder: str):
    """A target for :func:`foreach_sink`: one file of JSON lines per partition, replaced as a whole.

    Files are opened through Arrow's file systems, so the folder may be on any shared store.
    """
    @contextlib.contextmanager
    def open_target(partition: int):
        filesystem, base = pafs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        filesystem.create_dir(base, recursive=True)
        with filesystem.open_output_stream(f"{base}/part-{partition:05d}.json") as stream:
            yield lambda row: stream.write((json.dumps(row.asDict()) + "\n").encode())

    return open_target


def log_error(error: Exception, row) -> None:
    """Name the record that failed by its position, without its content."""
    log.error("partition %s offset %s: %s", row["partition"], row["offset"], type(error).__name__)


def foreach_sink_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand each typed population record to a side effect that stores it as a JSON line; returns what was stored."""
    out = out_dir or new_output_dir(spark, "foreach-sink")
    rows = S.once(_records(spark, tables_dir).select("partition", "offset", "key", "value")) \
        .where(valid_value(F.col("value"))) \
        .select("partition", "offset", T.utf8(F.col("key")).alias("country"),
                B.be_int32(F.col("value")).alias("population"))
    foreach_sink(rows, json_lines_target(out), log_error)
    return spark.read.schema("partition INT, offset BIGINT, country STRING, population INT").json(out)


# Reference SQL (DuckDB): per (partition, key) the record with the greatest offset.
COMPACT_CHANGELOG_SQL = """
SELECT "partition", "offset", key, value, "timestamp" FROM (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM population_log WHERE key IS NOT NULL) d
QUALIFY row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) = 1
"""
