"""Devices that fall silent, told from the stream of their messages.

The stream's own state keeps the first delivery of each message, so that a message delivered again is no
sign of life.  What a batch adds is brought down to hours before it meets the devices' last messages, so a
device that sends much of the data costs no more than a row for each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.plans.connect import PAYLOADS_TABLE
from streamtables.session import new_output_dir, prepare
from streamtables.sources import topics as S
from streamtables.streaming.keyed import land_in_order
from streamtables.streaming.runs import read_topic_stream, run_until_done
from streamtables.streaming.versions import read_parts, read_version, write_part

PAYLOAD = "mqtt_topic string, payload binary, qos int, message_id int, received_at timestamp"
SILENT_HOURS = 24
#: The last message of each device; the row without a device has the greatest time of receipt of all.
LAST = "device string, lastAt timestamp"
OUTAGE = "device string, silentFrom timestamp, silentTo timestamp"

#: Silent stretches of more than a day, from the whole table at once.
DEVICE_OUTAGES_SQL = """
WITH deliveries AS (
  SELECT *, string_split(mqtt_topic, '/') AS parts FROM device_payloads
), messages AS (
  SELECT parts[2] AS device, min(received_at) AS heard FROM deliveries
  WHERE qos = 1 AND len(parts) > 2 GROUP BY parts[2], mqtt_topic, message_id, payload
  UNION ALL
  SELECT parts[2], received_at FROM deliveries WHERE qos IS DISTINCT FROM 1 AND len(parts) > 2
), stretches AS (
  SELECT device, heard AS "silentFrom", lead(heard) OVER (PARTITION BY device ORDER BY heard) AS "silentTo" FROM messages
)
SELECT * FROM stretches
WHERE coalesce("silentTo", (SELECT max(received_at) FROM device_payloads)) - "silentFrom" > INTERVAL 24 HOUR
"""


def signs_of_life(payloads: DataFrame) -> DataFrame:
    """(device, firstAt, lastAt, seenAt) for each QoS 1 message, and for the other messages of a device and hour.

    ``seenAt`` is the latest delivery, which only moves the clock.  Topics without a device have a null one.
    """
    parts = F.split("mqtt_topic", "/", -1)
    again = F.col("qos").eqNullSafe(1)
    rows = payloads.select(
        F.when(F.size(parts) > 2, F.get(parts, F.lit(1))).alias("device"), "received_at", again.alias("again"),
        F.when(again, F.struct("mqtt_topic", "message_id", F.sha2("payload", 256).alias("payload"))).alias("message"),
        F.when(~again, F.date_trunc("hour", "received_at")).alias("hour"))
    found = rows.groupBy("device", "again", "message", "hour").agg(F.min("received_at").alias("firstAt"), F.max("received_at").alias("seenAt"))
    return found.select("device", "firstAt", F.when(F.col("again"), F.col("firstAt")).otherwise(F.col("seenAt")).alias("lastAt"), "seenAt")


def ended_silences(signs: DataFrame, before: DataFrame, hours: int) -> DataFrame:
    """Stretches of more than ``hours`` without a message that ``signs`` end; ``before`` has each device's last message."""
    known = before.where("device IS NOT NULL").select("device", F.col("lastAt").alias("known"))
    by_hour = (signs.where("device IS NOT NULL").groupBy("device", F.date_trunc("hour", "lastAt").alias("hour"))
                    .agg(F.min("firstAt").alias("firstAt"), F.max("lastAt").alias("lastAt")))
    # messages up to the last known one were counted by an earlier batch
    new = by_hour.join(known, "device", "left").where("known IS NULL OR lastAt > known")
    earlier = Window.partitionBy("device").orderBy("hour")
    new = new.withColumn("silentFrom", F.coalesce(F.lag("lastAt").over(earlier), "known"))
    return new.where(F.col("firstAt") > F.col("silentFrom") + F.make_dt_interval(hours=F.lit(hours))) \
              .select("device", "silentFrom", F.col("firstAt").alias("silentTo"))


def stream_outages(spark: SparkSession, landing: str, out: str, hours: int = SILENT_HOURS, files_per_batch: int = 8) -> DataFrame:
    """Take the payloads that have landed since the last run; returns all outages, a null ``silentTo`` in those that go on.

    Payloads arrive in order of ``received_at``.  Each batch writes the outages that it ends to ``ended`` and the
    devices that are silent after it to ``silent``, so an outage is reported while it lasts.  The first deliveries
    are in the checkpoint and the last messages in ``last``; both survive a restart, and a batch that runs again
    replaces what it wrote.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        signs = write_part(batch, f"{out}/signs", batch_id)
        before = read_version(session, f"{out}/last", LAST, before=batch_id)
        write_part(ended_silences(signs, before, hours), f"{out}/ended", batch_id)
        clock = signs.select(F.lit(None).cast("string").alias("device"), F.col("seenAt").alias("lastAt"))
        now = before.union(signs.where("device IS NOT NULL").select("device", "lastAt")).union(clock)
        now = write_part(now.groupBy("device").agg(F.max("lastAt").alias("lastAt")), f"{out}/last", batch_id)
        latest = now.where("device IS NULL").agg(F.max("lastAt")).first()[0]
        silent = now.where("device IS NOT NULL").where(F.col("lastAt") + F.make_dt_interval(hours=F.lit(hours)) < F.lit(latest))
        write_part(silent.select("device", F.col("lastAt").alias("silentFrom"), F.lit(None).cast("timestamp").alias("silentTo")), f"{out}/silent", batch_id)

    signs = signs_of_life(read_topic_stream(spark, landing, max_files=files_per_batch, schema=PAYLOAD))
    run_until_done(signs.writeStream.outputMode("update").foreachBatch(take), f"{out}/_checkpoint")
    return read_parts(spark, f"{out}/ended", OUTAGE).union(read_version(spark, f"{out}/silent", OUTAGE))


def device_outages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       records_per_file: int = 50_000, files_per_batch: int = 8) -> DataFrame:
    """Every stretch of more than 24 hours without a message from a device."""
    prepare(spark)
    out = out_dir or new_output_dir(spark, "outages")
    payloads = spark.read.schema(PAYLOAD).parquet(S.table_path(tables_dir, PAYLOADS_TABLE))
    landing = land_in_order(payloads, f"{out}/landing", ["received_at"], records_per_file)
    return stream_outages(spark, landing, out, files_per_batch=files_per_batch)
