"""The table of department sales champions, kept up to date from a stream of sales."""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.plans.sales import ARRIVAL, MONEY, SALES_TABLE, decode_sales
from streamtables.session import new_output_dir, prepare
from streamtables.sources import topics as S
from streamtables.streaming.keyed import land_in_order, state_parts, with_keyed_state
from streamtables.streaming.runs import read_topic_stream, run_until_done
from streamtables.streaming.versions import read_version, write_part

log = logging.getLogger(__name__)

CHAMPION = (f"department string, userName string, saleAmount double, runningTotal {MONEY}, "
            "timestamp timestamp, partition int, offset long")


def add_up_sales(rows: list[tuple], seller: tuple | None) -> tuple[list[tuple], tuple]:
    """Give each sale its seller's total so far; a record at or before the last position is a repeat."""
    total, last = seller or (Decimal(0), None)
    out = []
    for department, name, amount, exact, *position in rows:
        if last is None or position > last:
            total, last = total + exact, position
            out.append((department, name, amount, total, *position))
    return out, (total, last)


def better_champions(sales: DataFrame) -> DataFrame:
    """Per department, the sale with the greatest running total; on equal totals the earlier one."""
    rank = F.struct("runningTotal", -F.unix_micros("timestamp"), -F.col("partition"), -F.col("offset"))
    best = sales.where(F.col("department").isNotNull()).groupBy("department")
    return best.agg(F.max_by(F.struct(*[c for c in sales.columns if c != "department"]), rank).alias("best")).select("department", "best.*")


def stream_champions(spark: SparkSession, landing: str, out: str, files_per_batch: int = 32) -> DataFrame:
    """Take the sales that have landed since the last run; returns the champions as of now.

    Sellers' totals are state of the stream.  Each batch writes the next version of the champion
    table, and the rows that it changed to ``changes``.  Records that don't decode are skipped and counted.
    """
    decoded = decode_sales(read_topic_stream(spark, landing, max_files=files_per_batch))
    counted = decoded.observe("decoded", F.count_if(~F.col("good")).alias("undecodable"))
    sold = counted.where(F.col("good") & F.col("userName").isNotNull())
    sold = sold.select("department", "userName", "saleAmount", "exactAmount", *ARRIVAL)
    totals = with_keyed_state(sold, ["userName"], ARRIVAL, add_up_sales, CHAMPION)

    def merge(batch: DataFrame, batch_id: int) -> None:
        before = read_version(batch.sparkSession, f"{out}/champions", CHAMPION, before=batch_id)
        now = write_part(better_champions(before.unionByName(batch)).select(before.columns), f"{out}/champions", batch_id)
        write_part(now.exceptAll(before), f"{out}/changes", batch_id)

    query = run_until_done(totals.writeStream.foreachBatch(merge), f"{out}/_checkpoint", state_parts(spark))
    skipped = sum(p.observedMetrics["decoded"].undecodable for p in query.recentProgress if "decoded" in p.observedMetrics)
    log.info("sales champions: %s undecodable records skipped", skipped)
    return read_version(spark, f"{out}/champions", CHAMPION)


def sales_champion_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              records_per_file: int = 50_000, files_per_batch: int = 32) -> DataFrame:
    """Keep the champion table up to date from the sales topic; returns it after all sales."""
    prepare(spark)
    out = out_dir or new_output_dir(spark, "champions")
    landing = land_in_order(S.load(spark, tables_dir, SALES_TABLE), f"{out}/landing", ARRIVAL, records_per_file)
    champions = stream_champions(spark, landing, out, files_per_batch)
    return champions.select("department", "userName", "saleAmount", F.col("runningTotal").cast("double").alias("totalSalesAmount"),
                            "partition", "offset")
