"""Jobs over all landed topics at once: scans by topic, reader positions and lag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.schemas import ENVELOPE
from streamtables.session import new_output_dir, prepare
from streamtables.sources import topics as S

#: The topics that each landed table holds.
TABLE_TOPICS = {
    "purchase_log": ["transactions"], "sales_log": ["sales"], "message_log": ["flink_input"],
    "text_log": ["streams-plaintext-input"], "profile_log": ["user-info", "user-address"], "population_log": ["country-population"],
}
TOPIC_TABLES = list(TABLE_TOPICS)
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
SAVED_BEFORE = "2026-03-20 00:00:00"


def all_topics(spark: SparkSession, tables_dir: str, tables: list[str] = TOPIC_TABLES) -> DataFrame:
    """The union of landed topic tables, in the envelope layout."""
    prepare(spark)
    frames = [S.load(spark, tables_dir, t).select(*ENVELOPE_COLUMNS) for t in tables]
    return reduce(DataFrame.unionByName, frames, spark.createDataFrame([], ENVELOPE).select(*ENVELOPE_COLUMNS))


def scan_topics_job(spark: SparkSession, tables_dir: str,
                    topics: tuple[str, ...] = ("transactions", "sales", "user-address")) -> DataFrame:
    """Records of the named topics with their metadata; only tables that hold one of them are opened."""
    tables = [table for table, held in TABLE_TOPICS.items() if set(held) & set(topics)]
    df = S.scan_topics(all_topics(spark, tables_dir, tables), topics)
    return S.once(df, S.RECORD_ID)


def next_offsets_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per topic partition: the next offset to read and the distinct offsets seen, saved as the reader's position."""
    found = S.next_offsets(all_topics(spark, tables_dir).select("topic", "partition", "offset"))
    out = out_dir or new_output_dir(spark, "next-offsets")
    found.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def consumer_lag_job(spark: SparkSession, tables_dir: str, saved_before: str = SAVED_BEFORE) -> DataFrame:
    """Records still pending per topic partition for a reader whose saved position
    is the next offset over records before ``saved_before``."""
    df = all_topics(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
    saved = S.next_offsets(df.where(F.col("timestamp") < F.lit(saved_before).cast("timestamp")))
    return S.consumer_lag(df, saved)


_ALL_TOPICS_SQL = " UNION ALL ".join(
    f'SELECT topic, "partition", "offset", "timestamp" FROM {t}' for t in TOPIC_TABLES)

# Reference SQL (DuckDB, tables as views): next offset and distinct offsets per topic partition.
NEXT_OFFSETS_SQL = f"""
SELECT topic, "partition", max("offset") + 1 AS nextOffset, count(DISTINCT "offset") AS records
FROM ({_ALL_TOPICS_SQL}) t
GROUP BY topic, "partition"
"""

# Reference SQL: lag per topic partition against positions saved before 2026-03-20.
CONSUMER_LAG_SQL = f"""
WITH t AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM ({_ALL_TOPICS_SQL}) u),
saved AS (
  SELECT topic, "partition", max("offset") + 1 AS nxt FROM t
  WHERE "timestamp" < TIMESTAMPTZ '2026-03-20 00:00:00+00' GROUP BY topic, "partition")
SELECT t.topic, t."partition", max(t."offset") + 1 AS endOffset,
       coalesce(any_value(s.nxt), min(t."offset")) AS committed,
       count(*) FILTER (WHERE t."offset" >= coalesce(s.nxt, -1)) AS pending
FROM t LEFT JOIN saved s ON t.topic = s.topic AND t."partition" = s."partition"
GROUP BY t.topic, t."partition"
"""
