"""Retail transaction jobs over the ``purchase_log`` topic.

Transactions arrive as JSON.  A record is accepted when its value is valid
UTF-8 holding one JSON object and its card number is present; the card is
masked before anything is written.  From the masked stream the job feeds
purchase patterns, rewards, large purchases, the coffee and elect branches and
an archive, all from one read of the source.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions import binary as B
from streamtables.functions import json as J
from streamtables.functions import text as T
from streamtables.functions.numbers import saturating_int
from streamtables.functions.times import with_json_time
from streamtables.operators import records as R
from streamtables.operators.hot_keys import is_hot
from streamtables.operators.running import running_sum
from streamtables.schemas import TRANSACTION_JSON
from streamtables.session import new_output_dir, prepare
from streamtables.sinks import files as sinks
from streamtables.sources import topics as S

log = logging.getLogger(__name__)

PURCHASE_TABLE = "purchase_log"
ARRIVAL = ["timestamp", "partition", "offset"]
LARGE_PRICE = 5.0
DEPARTMENT_BRANCHES = ["coffee", "elect"]
TASK_RECORDS = 50_000  # written by one task, which sorts each record once for every output it reaches


def mask_card(card: Column) -> Column:
    """'xxx-xxxx-xxxx-' plus the fourth dash-separated part; 'xxx' under four parts.

    Parts follow the JVM split rules, so trailing empty parts do not count.
    """
    parts = T.java_split(card, T.DASH)
    return (F.when(card.isNull(), F.lit(None))
            .when(F.size(parts) < 4, F.lit("xxx"))
            .otherwise(F.concat(F.lit("xxx-xxxx-xxxx-"), F.get(parts, 3))))


def reward_points(total: Column) -> Column:
    """Whole reward points: the purchase total truncated toward zero, clamped to INT."""
    return saturating_int(total)


def decode_transactions(records: DataFrame) -> DataFrame:
    """Typed transactions with ``reason`` (null when the value decodes).

    Unknown fields are ignored, missing or null numbers are 0, quoted numbers
    are numbers; purchaseDate is ISO text with an offset, epoch milliseconds
    or a date-time array.  The raw value is dropped here.
    """
    df = J.decode_values(records, TRANSACTION_JSON)
    j = F.col("json")
    df = with_json_time(df.withColumn("_rawDate", j["purchaseDate"]), "_rawDate", "_date",
                        forms=("utc", "offset", "epoch_ms", "array"))
    date = F.col("_date")
    return df.select(
        "partition", "offset", "timestamp", "key", "reason",
        j["firstName"].alias("firstName"), j["lastName"].alias("lastName"),
        j["customerId"].alias("customerId"), j["creditCardNumber"].alias("creditCardNumber"),
        j["itemPurchased"].alias("itemPurchased"), j["department"].alias("department"),
        J.number(j["quantity"], 0, "int").alias("quantity"),
        J.number(j["price"], 0.0, "double").alias("price"),
        date.alias("purchaseDate"), j["zipCode"].alias("zipCode"))


def masked_transactions(records: DataFrame) -> DataFrame:
    """Decoded transactions with ``reason`` extended by 'card' and the card masked.

    The raw card number leaves this function only as ``maskedCard``.
    """
    df = decode_transactions(records)
    reason = F.coalesce(F.col("reason"),
                        F.when(F.col("creditCardNumber").isNull(), F.lit("card")))
    branch = R.branch_label([(b, T.equals_ignore_case(F.col("department"), b))
                             for b in DEPARTMENT_BRANCHES], default=None)
    total = F.col("price") * F.col("quantity")
    return (df.withColumn("reason", reason)
              .withColumn("maskedCard", mask_card(F.col("creditCardNumber")))
              .drop("creditCardNumber")
              .withColumn("large", F.col("price") > F.lit(LARGE_PRICE))
              .withColumn("branch", branch)
              .withColumn("purchaseTotal", total)
              .withColumn("rewardPoints", reward_points(total)))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    df = masked_transactions(S.load(spark, tables_dir, PURCHASE_TABLE))
    # filtered after the copies are dropped: a filter next to the decoding would parse the JSON twice
    return S.once(df).where(F.col("reason").isNull())


RETAIL_COLUMNS = ["partition", "offset", "customerId", "maskedCard", "department", "itemPurchased",
                  "quantity", "price", "purchaseDate", "zipCode", "large", "branch", "rewardPoints"]


def fan_out_outputs() -> Column:
    """Names of the outputs a masked transaction reaches (three to five)."""
    return F.filter(F.array(F.lit("patterns"), F.lit("rewards"), F.lit("archive"),
                            F.when(F.col("large"), F.lit("purchases")), F.col("branch")),
                    lambda x: x.isNotNull())


def run_retail_outputs(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write every output of the retail job from one read of the source.

    Accepted records are exploded to the outputs they reach and written as one
    dataset partitioned by ``output`` (patterns, rewards, archive, purchases,
    coffee, elect): each output has its own folder, and a single scan and a
    single write serve all of them.  Rejected records go to ``quarantine`` with
    their position and reason only, never their bytes.

    Tasks hold a bounded number of records, so their memory does not grow with the table.
    """
    prepare(spark)
    records = S.load(spark, tables_dir, PURCHASE_TABLE)
    # copies meet in one task before they are decoded
    spread = records.repartition(records.count() // TASK_RECORDS + 1, "partition", "offset")
    df = masked_transactions(S.once(spread))
    good = F.col("reason").isNull()
    # rewards start with totalPoints 0; the loyalty job replaces it with running totals
    df = df.withColumn("totalPoints", F.lit(0))
    rejected = ["partition", "offset", "timestamp", "reason"]
    kept = [F.col(c) if c in rejected else F.when(good, F.col(c)).alias(c) for c in df.columns]
    everything = df.select(*kept, F.explode(F.when(good, fan_out_outputs()).otherwise(F.array(F.lit("quarantine")))).alias("output"))
    everything.write.mode("overwrite").partitionBy("output").parquet(out_dir)
    return out_dir


def read_output(spark: SparkSession, out_dir: str, output: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/output={output}")


def retail_transactions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole retail job; returns the masked archive, one row per accepted record."""
    out = run_retail_outputs(spark, tables_dir, out_dir or new_output_dir(spark, "retail"))
    return read_output(spark, out, "archive").select(*RETAIL_COLUMNS)


def transaction_quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record: good, or rejected with reason 'null', 'utf8' or 'json'.

    Good rows are written as a typed table, rejected ones with position and
    reason only.
    """
    prepare(spark)
    df = S.once(masked_transactions(S.load(spark, tables_dir, PURCHASE_TABLE))
                .withColumn("reason", F.when(F.col("reason") != "card", F.col("reason"))))
    out = out_dir or new_output_dir(spark, "transaction-quarantine")
    flagged = df.withColumn("good", F.col("reason").isNull())
    flagged.write.mode("overwrite").partitionBy("good").parquet(out)
    back = spark.read.parquet(out).withColumn("good", F.col("good").cast("boolean"))
    return back.select("partition", "offset", "good", "reason",
                       F.when(F.col("good"), F.col("customerId")).alias("customerId"))


def mask_card_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked card number of every decodable record with a card."""
    prepare(spark)
    df = masked_transactions(S.load(spark, tables_dir, PURCHASE_TABLE))
    df = S.once(df.select("partition", "offset", "reason", "maskedCard"))
    return df.where(F.col("reason").isNull()).drop("reason")


def purchase_pattern_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zip code, item, date and unit-price amount of each accepted transaction."""
    return _accepted(spark, tables_dir).select(
        "partition", "offset", "zipCode", F.col("itemPurchased").alias("item"),
        F.col("purchaseDate").alias("date"), F.col("price").alias("amount"))


def purchase_reward_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase total and whole reward points of each accepted transaction."""
    return _accepted(spark, tables_dir).select(
        "partition", "offset", "customerId", "purchaseTotal", "rewardPoints",
        F.lit(0).alias("totalPoints"))


def large_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted transactions with unit price above 5.0, keyed by department and date."""
    df = _accepted(spark, tables_dir).where(F.col("large"))
    return df.select("partition", "offset", F.col("department").alias("keyDepartment"),
                     F.col("purchaseDate").alias("keyDate"), "customerId", "price", "maskedCard")


def route_departments_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coffee and elect branches (case-insensitive, no trimming), each written to its own output."""
    df = _accepted(spark, tables_dir).where(F.col("branch").isNotNull())
    out = out_dir or new_output_dir(spark, "departments")
    df.select("partition", "offset", "branch", "department").write.mode("overwrite") \
      .partitionBy("branch").parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "branch", "department")


def purchases_fan_out_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which outputs each accepted record reached, read back from the written outputs."""
    out = run_retail_outputs(spark, tables_dir, out_dir or new_output_dir(spark, "fan-out"))
    back = spark.read.parquet(out).where(F.col("output") != "quarantine")
    return back.select("partition", "offset", "output")


def loyalty_rewards(accepted: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Rewards keyed by customer with each customer's running point total.

    The running total is exact (BIGINT, no wrap) and ordered by arrival; the
    hot customer is split into time buckets (see :mod:`streamtables.operators.running`).
    """
    return running_sum(accepted, ["customerId"], ARRIVAL, "timestamp",
                       F.col("rewardPoints").cast("bigint"), "totalPoints", bucket_seconds)


def retail_loyalty_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The retail job whose rewards carry each customer's running point total."""
    out = run_retail_outputs(spark, tables_dir, out_dir or new_output_dir(spark, "loyalty"))
    rewards = read_output(spark, out, "rewards").drop("totalPoints")
    with_totals = loyalty_rewards(rewards)
    with_totals.select("partition", "offset", "customerId", "purchaseTotal", "rewardPoints",
                       "totalPoints", "timestamp").write.mode("overwrite").parquet(f"{out}/loyalty-rewards")
    return spark.read.parquet(f"{out}/loyalty-rewards").select(
        "partition", "offset", "customerId", "purchaseTotal", "rewardPoints", "totalPoints")


def customer_points_balance(accepted: DataFrame) -> DataFrame:
    """Per customer: accepted records, point total and latest record time."""
    return (accepted.groupBy("customerId")
                    .agg(F.count(F.lit(1)).alias("records"),
                         F.sum(F.col("rewardPoints").cast("bigint")).alias("totalPoints"),
                         F.max("timestamp").alias("lastOffsetTime")))


def customer_points_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current loyalty state, one row per customer."""
    return customer_points_balance(_accepted(spark, tables_dir))


# ---------------------------------------------------------------- envelope-level jobs


def dedupe_redelivered(records: DataFrame) -> DataFrame:
    """Keep the first copy of each send: equal (key, value, timestamp) are one send.

    Landing repeats collapse first; then, per (key, value, timestamp) compared
    as bytes with nulls equal, the copy with the smallest (partition, offset)
    is kept and ``dropped`` counts the others.  Partial aggregation keeps a
    heavily retried send cheap.
    """
    distinct = S.once(records.select("partition", "offset", "key", "value", "timestamp"))
    first = F.min_by(F.struct("partition", "offset"), F.struct("partition", "offset"))
    return (distinct.groupBy("key", "value", "timestamp")
                    .agg(first.alias("first"), (F.count(F.lit(1)) - 1).alias("dropped"))
                    .select("first.partition", "first.offset", "key", "value", "timestamp", "dropped"))


def dedupe_redelivered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return dedupe_redelivered(S.load(spark, tables_dir, PURCHASE_TABLE))


def retail_daily_report(transactions: DataFrame) -> DataFrame:
    """Purchases, customers, units and revenue per UTC day and lower-cased department.

    Rejected transactions form groups of their own, which have no purchases.  They are
    dropped after the aggregate: a filter next to the decoding would parse the JSON twice.
    """
    day, department, accepted = F.col("purchaseDate").cast("date"), F.lower("department"), F.col("reason").isNull()
    report = transactions.groupBy(day.alias("day"), department.alias("department"), accepted.alias("accepted")).agg(
        F.count_if(accepted).alias("purchases"), F.count_distinct("customerId").alias("customers"),
        F.sum("quantity").alias("units"), F.sum("purchaseTotal").alias("revenue"))
    return report.where("purchases > 0").drop("accepted")


def retail_daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report over accepted transactions; records that were sent again count once."""
    prepare(spark)
    sent = dedupe_redelivered(S.load(spark, tables_dir, PURCHASE_TABLE))
    return retail_daily_report(masked_transactions(sent))


def route_by_key_hash_job(spark: SparkSession, tables_dir: str, partitions: int = 6,
                          out_dir: str | None = None) -> DataFrame:
    """Target partition from murmur2 of the key bytes, as the producer partitioner does."""
    prepare(spark)
    df = S.load(spark, tables_dir, PURCHASE_TABLE).where(F.col("key").isNotNull())
    routed = df.withColumn("target", B.positive_mod(B.murmur2(F.col("key")), partitions))
    routed = S.once(routed.select("partition", "offset", "target", "key", "value", "timestamp"))
    out = out_dir or new_output_dir(spark, "key-hash")
    routed.write.mode("overwrite").partitionBy("target").parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "target")


def repartition_by_key(records: DataFrame, partitions: int) -> DataFrame:
    """Give equal keys the same ``newPartition`` out of ``partitions``; rows are unchanged.

    ``newPartition`` is a hash of the key; null-key records are spread by their position.  The shuffle
    brings the records of a key into one task, unless the key holds much of all records: these are spread evenly.
    """
    position = F.xxhash64("partition", "offset")
    target = F.coalesce(F.when(F.col("key").isNotNull(), F.hash("key")), position)
    alone = F.col("key").isNull() | is_hot(records, F.col("key"), partitions)
    return (records.withColumn("newPartition", F.pmod(target, F.lit(partitions)).cast("int"))
                   .repartition(F.when(alone, position).otherwise(F.xxhash64("key"))))


def repartition_by_key_job(spark: SparkSession, tables_dir: str, partitions: int = 6) -> DataFrame:
    prepare(spark)
    df = S.once(S.load(spark, tables_dir, PURCHASE_TABLE).select("partition", "offset", "key", "value"))
    return repartition_by_key(df, partitions)


def scan_partitions_job(spark: SparkSession, tables_dir: str, topic: str = "transactions",
                        partitions: tuple[int, ...] = (0, 3)) -> DataFrame:
    prepare(spark)
    df = S.scan_partitions(S.load(spark, tables_dir, PURCHASE_TABLE), topic, partitions)
    return S.once(df.select("key", "value", "partition", "offset", "timestamp"))


def scan_from_offset_job(spark: SparkSession, tables_dir: str, start: int = 600) -> DataFrame:
    prepare(spark)
    df = S.scan_from_offset(S.load(spark, tables_dir, PURCHASE_TABLE), start)
    return S.once(df.select("partition", "offset", "key", "value", "timestamp"))


REPLAY_TIME = "2026-03-28 00:00:00"


def offsets_for_times_job(spark: SparkSession, tables_dir: str, at: str = REPLAY_TIME) -> DataFrame:
    prepare(spark)
    return S.offsets_for_times(S.load(spark, tables_dir, PURCHASE_TABLE), at).select(
        "partition", "offset", "timestamp")


def scan_from_time_job(spark: SparkSession, tables_dir: str, at: str = REPLAY_TIME) -> DataFrame:
    prepare(spark)
    df = S.scan_from_time(S.load(spark, tables_dir, PURCHASE_TABLE), at)
    return S.once(df.select("partition", "offset", "key", "value", "timestamp"))


# Reference SQL (DuckDB): per partition the first offset at or after the replay time.
OFFSETS_FOR_TIMES_SQL = """
SELECT "partition", min("offset") AS "offset", arg_min("timestamp", "offset") AS "timestamp"
FROM purchase_log WHERE "timestamp" >= TIMESTAMPTZ '2026-03-28 00:00:00+00'
GROUP BY "partition"
"""

# Reference SQL: records at or after offset 600, each once.
SCAN_FROM_OFFSET_SQL = """
SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM purchase_log WHERE "offset" >= 600
"""

# Reference SQL: records of partitions 0 and 3 of topic transactions, each once.
SCAN_PARTITIONS_SQL = """
SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM purchase_log
WHERE topic = 'transactions' AND "partition" IN (0, 3)
"""

# Reference SQL: replay from the first offset at or after the replay time, per partition.
SCAN_FROM_TIME_SQL = """
WITH s AS (SELECT "partition", min("offset") AS st FROM purchase_log
           WHERE "timestamp" >= TIMESTAMPTZ '2026-03-28 00:00:00+00' GROUP BY "partition")
SELECT DISTINCT p."partition", p."offset", p.key, p.value, p."timestamp"
FROM purchase_log p JOIN s ON p."partition" = s."partition" WHERE p."offset" >= s.st
"""

# Reference SQL: first copy of each (key, value, timestamp) send and how many copies it absorbed.
DEDUPE_REDELIVERED_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM purchase_log)
SELECT "partition", "offset", key, value, "timestamp", cnt - 1 AS dropped FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value, "timestamp" ORDER BY "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY key, value, "timestamp") AS cnt
  FROM d) x
WHERE rn = 1
"""
