"""Time-bounded joins of two record streams, and the latest joined result of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.joins import latest_per_key
from streamtables.plans.profiles import ADDRESSES, USERS, keyed_by_first_field
from streamtables.sources import topics as S
from streamtables.streaming.runs import read_topic_stream, run_until_done
from streamtables.streaming.versions import read_parts, write_part

PAIR = ("key string, leftPartition int, leftOffset long, rightPartition int, rightOffset long, "
        "leftValue string, rightValue string, leftTime timestamp, rightTime timestamp")
SIDES = {"inner": "inner", "left": "left_outer", "full": "full_outer"}


def window_join_stream(left: DataFrame, right: DataFrame, bound_ms: int, how: str = "inner",
                       lateness: str = "1 hour") -> DataFrame:
    """Join two keyed record streams within a time bound, with the columns of the batch join.

    A record waits for partners until both streams have passed its time by the bound and ``lateness``,
    the longest time by which a record may come out of order.  Then its state is dropped, and an outer join
    emits it alone if it met nobody.  Repeats of a record within ``lateness`` count once.
    """
    sides = []
    for stream, side in ((left, "left"), (right, "right")):
        once = stream.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["partition", "offset"])
        sides.append(once.select(F.col("key").alias(f"{side}Key"), F.col("partition").alias(f"{side}Partition"),
                                 F.col("offset").alias(f"{side}Offset"), F.col("value").alias(f"{side}Value"),
                                 F.col("timestamp").alias(f"{side}Time")))
    bound = F.expr(f"INTERVAL {bound_ms} MILLISECONDS")
    near = ((F.col("leftKey") == F.col("rightKey")) & (F.col("leftTime") >= F.col("rightTime") - bound)
            & (F.col("leftTime") <= F.col("rightTime") + bound))
    joined = sides[0].join(sides[1], near, SIDES[how])
    return joined.withColumn("key", F.coalesce("leftKey", "rightKey")).select(*[c.split()[0] for c in PAIR.split(", ")])


def stream_user_addresses(spark: SparkSession, landing: str, out: str, bound_ms: int = 1, how: str = "inner",
                          lateness: str = "1 hour") -> DataFrame:
    """Join the user and address records that have landed since the last run; returns all results so far."""
    sides = [keyed_by_first_field(S.scan_topics(read_topic_stream(spark, landing), [topic])) for topic in (USERS, ADDRESSES)]
    joined = window_join_stream(*sides, bound_ms, how, lateness)
    run_until_done(joined.writeStream.format("parquet").option("path", f"{out}/joined"), f"{out}/_joined")
    return spark.read.schema(PAIR).parquet(f"{out}/joined")


def stream_latest_addresses(spark: SparkSession, landing: str, out: str, bound_ms: int = 5000, lateness: str = "1 hour") -> DataFrame:
    """Keep the latest joined result of each user, by two queries: one joins, one follows its output.

    Each batch of the second adds its own latest results, in place of an earlier try, and the latest of these is
    a user's current one.  So the work of a batch follows its size, not that of the table.
    """
    stream_user_addresses(spark, landing, out, bound_ms, "full", lateness)

    def add(batch: DataFrame, batch_id: int) -> None:
        write_part(latest_per_key(batch), f"{out}/latest", batch_id)

    results = spark.readStream.schema(PAIR).parquet(f"{out}/joined")
    run_until_done(results.writeStream.foreachBatch(add), f"{out}/_latest")
    return latest_per_key(read_parts(spark, f"{out}/latest", PAIR))
