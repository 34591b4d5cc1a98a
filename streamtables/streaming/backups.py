"""Daily message backups from a stream whose lateness follows the slowest partition.

Spark's own watermark follows the newest record of all.  Here a day closes only when every
partition has passed its end.  What that takes is one row per partition, its greatest event time,
which each batch writes for the next one; within a batch, late messages are told by aggregates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators import windows as W
from streamtables.plans.messages import ARRIVAL, DAY, WATERMARK_DELAY_MS, backup_item, decode_messages, event_time
from streamtables.session import new_output_dir, prepare
from streamtables.sources import topics as S
from streamtables.streaming.keyed import land_in_order
from streamtables.streaming.runs import read_topic_stream, run_until_done
from streamtables.streaming.versions import read_parts, read_version, write_part

log = logging.getLogger(__name__)

FEED_TABLE = "message_feed"
ITEM = "struct<sender: string, recipient: string, sentAt: timestamp_ntz, message: string>"
KEPT = f"windowStart timestamp, timestamp timestamp, partition int, offset long, item {ITEM}"
#: Per partition, the greatest event time; the position is that of the last record of all.
PROGRESS = "partition int, latest timestamp, position struct<t: timestamp, p: int, o: long>"
BACKUP = f"windowStart timestamp, messages array<{ITEM}>, messageCount long, backupTimestamp timestamp_ntz, uuid string"


def _watermark(progress: DataFrame, partitions: int, delay_ms: int):
    """The slowest partition's greatest event time less the delay; None until every partition has one."""
    row = progress.where("latest IS NOT NULL").agg(F.count(F.lit(1)).alias("n"),
                                                   (F.min("latest") - F.expr(f"INTERVAL {delay_ms} MILLISECONDS")).alias("w")).first()
    return row.w if row.n >= partitions else None


def _backups(kept: DataFrame, stamp_time=None, stamp_id=None) -> DataFrame:
    days = W.collect_in_order(kept, ["windowStart"], ARRIVAL, F.col("item"), "messages")
    return days.select("windowStart", "messages", F.size("messages").cast("long").alias("messageCount"),
                       (F.current_timestamp().cast("timestamp_ntz") if stamp_time is None else stamp_time).alias("backupTimestamp"),
                       (F.uuid() if stamp_id is None else stamp_id).alias("uuid"))


def _ended(watermark) -> F.Column:
    """Whether a day ends at or before the watermark."""
    end = F.col("windowStart") + F.expr("INTERVAL 1 DAY")
    return F.lit(False) if watermark is None else end <= F.lit(watermark)


def stream_backups(spark: SparkSession, landing: str, out: str, partitions: int, delay_ms: int = WATERMARK_DELAY_MS,
                   files_per_batch: int = 8, stamp_time=None, stamp_id=None) -> DataFrame:
    """Take the messages that have landed since the last run; returns all days, closed or still open.

    Messages of open days wait below ``out``.  A day is written to ``backups``, and as one JSON document to
    ``documents``, by the batch that closes it.  ``quarantine`` lists records that don't decode or have no send
    time, and ``late`` counts the messages dropped by each batch.  A repeated record counts once: the stream is in
    order, so records up to the last position have been seen.
    """
    decoded = decode_messages(read_topic_stream(spark, landing, max_files=files_per_batch))

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = read_version(session, f"{out}/progress", PROGRESS, before=batch_id)
        last = before.agg(F.max("position")).first()[0]
        new = batch
        if last is not None:
            position = F.struct(F.lit(last.t).alias("t"), F.lit(last.p).cast("int").alias("p"), F.lit(last.o).cast("long").alias("o"))
            new = batch.where(W.arrival() > position)
        new = new.dropDuplicates(["partition", "offset"]).withColumn("eventTime", event_time(F.col("sentAt")))
        new = write_part(new, f"{out}/arrived", batch_id)
        reason = F.coalesce("reason", F.when(F.col("sentAt").isNull(), "sentAt"))
        write_part(new.select("partition", "offset", reason.alias("reason")).where("reason IS NOT NULL"), f"{out}/quarantine", batch_id)

        # what each partition had reached before stands ahead of the batch's own records
        reached = before.select("partition", F.lit(-1).cast("long").alias("offset"), F.lit("1970-01-01").cast("timestamp").alias("timestamp"),
                                F.col("latest").alias("eventTime"))
        flagged = W.flag_late(new.unionByName(reached, allowMissingColumns=True), "eventTime", DAY, delay_ms, partitions)
        flagged = flagged.where("offset >= 0").select("windowStart", *ARRIVAL, backup_item().alias("item"), "late")
        flagged = write_part(flagged, f"{out}/flagged", batch_id)
        write_part(flagged.where("late").agg(F.count(F.lit(1)).alias("late")), f"{out}/late", batch_id)
        write_part(flagged.where("NOT late").drop("late"), f"{out}/kept", batch_id)

        position = new.select("partition", F.col("eventTime").alias("latest"), W.arrival().alias("position"))
        now = before.unionByName(position).groupBy("partition").agg(F.max("latest").alias("latest"), F.max("position").alias("position"))
        now = write_part(now, f"{out}/progress", batch_id)
        closed = _ended(_watermark(now, partitions, delay_ms)) & ~_ended(_watermark(before, partitions, delay_ms))
        days = _backups(read_parts(session, f"{out}/kept", KEPT, until=batch_id).where(closed), stamp_time, stamp_id)
        days = write_part(days, f"{out}/backups", batch_id)
        days.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).write.mode("overwrite").text(f"{out}/documents/batchId={batch_id}")

    run_until_done(decoded.writeStream.foreachBatch(take), f"{out}/_checkpoint")
    watermark = _watermark(read_version(spark, f"{out}/progress", PROGRESS), partitions, delay_ms)
    waiting = _backups(read_parts(spark, f"{out}/kept", KEPT).where(~_ended(watermark)), stamp_time, stamp_id)
    done = read_parts(spark, f"{out}/backups", BACKUP)
    return done.withColumn("closed", F.lit(True)).unionByName(waiting.withColumn("closed", F.lit(False)))


def daily_backup_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            records_per_file: int = 50_000, files_per_batch: int = 8) -> DataFrame:
    """Back up the message feed day by day as it arrives; returns all days after all input."""
    prepare(spark)
    out = out_dir or new_output_dir(spark, "backup-stream")
    feed = S.load(spark, tables_dir, FEED_TABLE)
    partitions = feed.select("partition").distinct().count()
    landing = land_in_order(feed, f"{out}/landing", ARRIVAL, records_per_file)
    days = stream_backups(spark, landing, out, partitions, files_per_batch=files_per_batch)
    return days.select("windowStart", "messages", "messageCount", "closed", "backupTimestamp", "uuid")
