"""Jobs over the user profile topics ``user-info`` and ``user-address``.

Values are comma-separated text whose first field is the user id; the two
topics are joined on that id within a time bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions import text as T
from streamtables.operators import joins as JN
from streamtables.operators import records as R
from streamtables.session import new_output_dir, prepare
from streamtables.sources import topics as S

PROFILE_TABLE = "profile_log"
USERS, ADDRESSES = "user-info", "user-address"
JOIN_COLUMNS = ["key", "leftPartition", "leftOffset", "rightPartition", "rightOffset", "value"]


def keyed_by_first_field(records: DataFrame) -> DataFrame:
    """Non-null values decoded, keyed by the text before their first comma."""
    df = records.where(F.col("value").isNotNull())
    text = T.utf8(F.col("value"))
    return df.select(T.first_field(text).alias("key"), "partition", "offset", "timestamp",
                     text.alias("value"))


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    df = S.once(S.load(spark, tables_dir, PROFILE_TABLE), S.RECORD_ID)
    left = keyed_by_first_field(S.scan_topics(df, [USERS]))
    right = keyed_by_first_field(S.scan_topics(df, [ADDRESSES]))
    return left, right


def user_address_join_job(spark: SparkSession, tables_dir: str, bound_ms: int = 1) -> DataFrame:
    left, right = _sides(spark, tables_dir)
    out = JN.window_join(left, right, bound_ms, "inner")
    return out.withColumn("value", JN.joined_value()).select(*JOIN_COLUMNS)


def user_address_left_join_job(spark: SparkSession, tables_dir: str, bound_ms: int = 1) -> DataFrame:
    left, right = _sides(spark, tables_dir)
    out = JN.window_join(left, right, bound_ms, "left")
    return out.withColumn("value", JN.joined_value()).select(*JOIN_COLUMNS)


def user_address_full_join_job(spark: SparkSession, tables_dir: str, bound_ms: int = 1) -> DataFrame:
    left, right = _sides(spark, tables_dir)
    out = JN.window_join(left, right, bound_ms, "full")
    return out.withColumn("value", JN.joined_value()).select(*JOIN_COLUMNS)


def latest_join_by_key_job(spark: SparkSession, tables_dir: str, bound_ms: int = 5000) -> DataFrame:
    """Full join within 5 s as 'left=L, right=R', then the latest result per user id."""
    left, right = _sides(spark, tables_dir)
    out = JN.window_join(left, right, bound_ms, "full")
    out = out.withColumn("value", T.java_concat("left=", F.col("leftValue"), ", right=", F.col("rightValue")))
    latest = JN.latest_per_key(out.select(*JOIN_COLUMNS, "leftTime", "rightTime"))
    return latest.select(*JOIN_COLUMNS)


def merge_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of the two profile topics, duplicates kept, values decoded."""
    prepare(spark)
    df = S.once(S.load(spark, tables_dir, PROFILE_TABLE), S.RECORD_ID)
    users = S.scan_topics(df, [USERS])
    addresses = S.scan_topics(df, [ADDRESSES])
    merged = R.merge(users, addresses)
    return merged.select("topic", "partition", "offset", T.utf8(F.col("value")).alias("value"))


def profile_records(records: DataFrame) -> DataFrame:
    """The three fields of each profile record, with ``good``.

    A good value is valid UTF-8 with exactly two commas and an id; a user's age is a whole
    number that fits INT.  Fields are taken as written, spaces included.
    """
    text = F.when(F.is_valid_utf8("value"), F.col("value").cast("string"))
    parts = F.split(text, ",", -1)
    df = records.select("topic", "partition", "offset", "timestamp", parts.alias("parts"))
    second = F.get("parts", 1), F.get("parts", 2)
    age = F.when(second[1].rlike(r"\A[0-9]+\z"), second[1].try_cast("int"))
    good = (F.size("parts") == 3) & (F.get("parts", 0) != "") & ((F.col("topic") != USERS) | age.isNotNull())
    return df.select("topic", "partition", "offset", "timestamp", F.get("parts", 0).alias("userId"),
                     second[0].alias("second"), second[1].alias("third"), age.alias("age"),
                     F.coalesce(good, F.lit(False)).alias("good"))


def user_profiles(records: DataFrame) -> DataFrame:
    """Per user, the latest name and age beside the latest address.

    One aggregate keeps the latest record of either topic, so a frequent user is
    reduced before the shuffle and repeated landings change nothing.
    """
    order = F.struct("timestamp", "partition", "offset")
    latest = lambda topic, *fields: F.max_by(F.struct(*fields), F.when(F.col("topic") == topic, order))
    return (records.where(F.col("good") & F.col("topic").isin(USERS, ADDRESSES)).groupBy("userId")
                   .agg(latest(USERS, "second", "age").alias("user"),
                        latest(ADDRESSES, "second", "third").alias("address"),
                        F.max("timestamp").alias("updatedAt"))
                   .select("userId", F.col("user.second").alias("name"), "user.age",
                           F.col("address.second").alias("street"), F.col("address.third").alias("city"),
                           "updatedAt"))


def user_profiles_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current profiles; the positions of rejected records go to an output of their own."""
    prepare(spark)
    records = profile_records(S.load(spark, tables_dir, PROFILE_TABLE))
    out = out_dir or new_output_dir(spark, "user-profiles")
    rejected = records.where(~F.col("good")).select("topic", "partition", "offset", "timestamp")
    S.once(rejected, S.RECORD_ID).write.mode("overwrite").parquet(f"{out}/rejected")
    return user_profiles(records)
