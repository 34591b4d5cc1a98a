"""Sales jobs over the ``sales_log`` topic: statistics, seller totals, champions.

Sales arrive as JSON.  Money is summed as exact decimals read from the JSON
text, so totals do not depend on the order in which partial sums meet.  The
order of sales is their arrival: ``(timestamp, partition, offset)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions import json as J
from streamtables.functions import text as T
from streamtables.operators import records as R
from streamtables.operators.running import running_totals
from streamtables.schemas import SALE_JSON
from streamtables.session import new_output_dir, prepare
from streamtables.sources import topics as S

log = logging.getLogger(__name__)

SALES_TABLE = "sales_log"
ARRIVAL = ["timestamp", "partition", "offset"]
MONEY = "decimal(38,10)"


def decode_sales(records: DataFrame) -> DataFrame:
    """Typed sales with ``good``; extra fields ignored, missing numbers 0.0.

    ``exactAmount`` is the sale amount as an exact decimal of its JSON text.
    """
    df = J.decode_values(records, SALE_JSON)
    j = F.col("json")
    good = F.col("reason").isNull()
    return df.select(
        "partition", "offset", "timestamp", "key", good.alias("good"),
        j["userName"].alias("userName"), j["department"].alias("department"),
        F.when(good, J.number(j["saleAmount"], 0.0)).alias("saleAmount"),
        F.when(good, J.number(j["totalSalesAmount"], 0.0)).alias("totalSalesAmount"),
        F.when(good, J.number(j["saleAmount"], 0, MONEY)).alias("exactAmount"))


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable sales, each distinct record once."""
    prepare(spark)
    return S.once(decode_sales(S.load(spark, tables_dir, SALES_TABLE))).where(F.col("good"))


def _order_desc() -> list[Column]:
    """Sort key under which an earlier arrival is greater (for max_by tie-breaks)."""
    return [-F.unix_micros("timestamp"), -F.col("partition"), -F.col("offset")]


def sales_decode_lenient_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record, typed when decodable; rejected records go to their own output."""
    prepare(spark)
    df = S.once(decode_sales(S.load(spark, tables_dir, SALES_TABLE)).drop("exactAmount", "key"))
    out = out_dir or new_output_dir(spark, "sales-decode")
    df.write.mode("overwrite").partitionBy("good").parquet(out)
    back = spark.read.parquet(out).withColumn("good", F.col("good").cast("boolean"))
    return back.select("partition", "offset", "good", "userName", "department", "saleAmount",
                       "totalSalesAmount")


def department_stats(sales: DataFrame) -> DataFrame:
    """Per department: count, exact total and average; saleAmount stays 0.0."""
    df = sales.where(F.col("department").isNotNull())
    agg = df.groupBy("department").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("exactAmount").alias("total"))
    return agg.select("department", F.col("n").cast("int").alias("count"),
                      F.col("total").cast("double").alias("totalAmount"),
                      (F.col("total").cast("double") / F.col("n")).alias("averageAmount"),
                      F.lit(0.0).alias("saleAmount"))


def department_sales_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_stats(_sales(spark, tables_dir))


def sales_stats_changelog_job(spark: SparkSession, tables_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """One updated statistics row per sale: the department's figures up to that sale.

    Departments are few and large, so the running figures are built per time
    bucket and carried across buckets (no department is held in one task).
    """
    sales = _sales(spark, tables_dir).where(F.col("department").isNotNull())
    running = running_totals(sales, ["department"], ARRIVAL, "timestamp",
                             {"_n": None, "_total": F.col("exactAmount")}, bucket_seconds)
    return running.select("partition", "offset", "department", F.col("_n").cast("int").alias("count"),
                          F.col("_total").cast("double").alias("totalAmount"),
                          (F.col("_total").cast("double") / F.col("_n")).alias("averageAmount"))


def seller_totals(sales: DataFrame) -> DataFrame:
    """Per seller: the latest sale, with its total replaced by the exact sum of all sales."""
    df = sales.where(F.col("userName").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    return (df.groupBy("userName")
              .agg(F.max_by(F.struct("department", "saleAmount"), order).alias("last"),
                   F.sum("exactAmount").alias("total"), F.count(F.lit(1)).alias("sales"))
              .select("userName", "last.department", "last.saleAmount",
                      F.col("total").cast("double").alias("totalSalesAmount"), "sales"))


def seller_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_totals(_sales(spark, tables_dir))


def department_top_sale(sales: DataFrame) -> DataFrame:
    """Per department, the greatest sale; on equal amounts the earliest holds."""
    df = sales.where(F.col("department").isNotNull())
    rank = F.struct(F.col("saleAmount"), *_order_desc())
    return (df.groupBy("department")
              .agg(F.max_by(F.struct("userName", "saleAmount", "partition", "offset"), rank).alias("top"))
              .select("department", "top.userName", "top.saleAmount", "top.partition", "top.offset"))


def department_top_sale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_top_sale(_sales(spark, tables_dir))


def sales_champion(sales: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per department, the sale at which a seller's running total was highest.

    Running totals are per seller across all departments, in arrival order;
    each sale competes in its own department.  On equal totals the earlier
    sale wins, so a later refund never unseats a champion.  The per-department
    pick is a ``max_by`` aggregate with partial aggregation.
    """
    df = sales.where(F.col("userName").isNotNull())
    running = running_totals(df, ["userName"], ARRIVAL, "timestamp",
                             {"runningTotal": F.col("exactAmount")}, bucket_seconds)
    cands = running.where(F.col("department").isNotNull())
    rank = F.struct(F.col("runningTotal"), *_order_desc())
    best = F.struct("userName", "saleAmount", "runningTotal", "partition", "offset")
    return (cands.groupBy("department").agg(F.max_by(best, rank).alias("c"))
                 .select("department", "c.userName", "c.saleAmount",
                         F.col("c.runningTotal").cast("double").alias("totalSalesAmount"),
                         "c.partition", "c.offset"))


def sales_champion_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Champion table, written to a folder; undecodable records are counted and skipped."""
    prepare(spark)
    decoded = S.once(decode_sales(S.load(spark, tables_dir, SALES_TABLE)))
    observed, obs = R.peek(decoded, "sales_decode",
                           F.count_if(~F.col("good")).alias("undecodable"))
    champions = sales_champion(observed.where(F.col("good")))
    out = out_dir or new_output_dir(spark, "sales-champion")
    champions.write.mode("overwrite").parquet(out)
    log.info("sales champion: %s undecodable records skipped", obs.get.get("undecodable"))
    return spark.read.parquet(out)


def route_by_key_parity(records: DataFrame) -> DataFrame:
    """Partition 0 when the key's UTF-16 length is even, else 1; null keys left out."""
    key = T.utf8(F.col("key"))
    return records.where(F.col("key").isNotNull()).withColumn(
        "target", (T.utf16_length(key) % 2).cast("int"))


def route_by_key_parity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    df = route_by_key_parity(S.load(spark, tables_dir, SALES_TABLE))
    return S.once(df.select("partition", "offset", "target"))


def route_explicit(records: DataFrame, explicit: Column, rule: Column) -> DataFrame:
    """The caller's partition when given, else the rule's."""
    return records.withColumn("target", F.coalesce(explicit, rule).cast("int"))


def route_explicit_job(spark: SparkSession, tables_dir: str, null_key_partition: int = 2) -> DataFrame:
    """Null-key records go to an explicit partition; the rest follow key-length parity."""
    prepare(spark)
    df = S.load(spark, tables_dir, SALES_TABLE)
    explicit = F.when(F.col("key").isNull(), F.lit(null_key_partition))
    rule = T.utf16_length(T.utf8(F.col("key"))) % 2
    return S.once(route_explicit(df, explicit, rule).select("partition", "offset", "target"))


def print_labeled(records: DataFrame, label: str) -> DataFrame:
    """The console line '[label]: key, value' of each record, nulls as 'null'."""
    return records.withColumn("line", T.java_concat(f"[{label}]: ", T.utf8(F.col("key")), ", ",
                                                    T.utf8(F.col("value"))))


def print_labeled_job(spark: SparkSession, tables_dir: str, label: str = "sales") -> DataFrame:
    prepare(spark)
    df = print_labeled(S.load(spark, tables_dir, SALES_TABLE), label)
    return S.once(df.select("partition", "offset", "line"))


# Decodable sales in DuckDB: valid UTF-8 holding a JSON object, amounts as exact decimals.
_GOOD_SALES_SQL = """
WITH raw AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM sales_log),
txt AS (SELECT *, CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS v FROM raw),
good AS (
  SELECT "partition", "offset", "timestamp",
         json_extract_string(v, '$.userName') AS userName,
         json_extract_string(v, '$.department') AS department,
         coalesce(TRY_CAST(json_extract_string(v, '$.saleAmount') AS DECIMAL(38,10)), 0) AS amt,
         coalesce(TRY_CAST(json_extract_string(v, '$.saleAmount') AS DOUBLE), 0.0) AS saleAmount
  FROM txt WHERE v IS NOT NULL AND json_valid(v) AND json_type(v::JSON) = 'OBJECT')
"""

# Reference SQL: per department count, exact total and average.
DEPARTMENT_SALES_STATS_SQL = _GOOD_SALES_SQL + """
SELECT department, count(*)::INTEGER AS count, sum(amt)::DOUBLE AS totalAmount,
       sum(amt)::DOUBLE / count(*) AS averageAmount, 0.0::DOUBLE AS saleAmount
FROM good WHERE department IS NOT NULL GROUP BY department
"""

# Reference SQL: per seller the latest sale with the exact sum of all their sales.
SELLER_TOTALS_SQL = _GOOD_SALES_SQL + """
SELECT userName, department, saleAmount, tot::DOUBLE AS totalSalesAmount, n AS sales FROM (
  SELECT *, sum(amt) OVER (PARTITION BY userName) AS tot, count(*) OVER (PARTITION BY userName) AS n,
         row_number() OVER (PARTITION BY userName ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM good WHERE userName IS NOT NULL) x
WHERE rn = 1
"""

# Reference SQL: per department the greatest sale, the earliest on ties.
DEPARTMENT_TOP_SALE_SQL = _GOOD_SALES_SQL + """
SELECT department, userName, saleAmount, "partition", "offset" FROM good WHERE department IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY department ORDER BY saleAmount DESC, "timestamp", "partition", "offset") = 1
"""

# Reference SQL: per department the sale at which a seller's running total was highest.
SALES_CHAMPION_SQL = _GOOD_SALES_SQL + """
, r AS (SELECT *, sum(amt) OVER (PARTITION BY userName ORDER BY "timestamp", "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rt
        FROM good WHERE userName IS NOT NULL)
SELECT department, userName, saleAmount, rt::DOUBLE AS totalSalesAmount, "partition", "offset"
FROM r WHERE department IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY department ORDER BY rt DESC, "timestamp", "partition", "offset") = 1
"""
