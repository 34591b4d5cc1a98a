"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from streamtables.plans import connect, population, reports, retail, sales, topics
from streamtables.streaming import outages

TABLES = ["purchase_log", "sales_log", "message_log", "text_log", "profile_log", "population_log", "shop_orders", "device_payloads"]

CASES = [
    (topics.next_offsets_job, topics.NEXT_OFFSETS_SQL),
    (topics.consumer_lag_job, topics.CONSUMER_LAG_SQL),
    (retail.offsets_for_times_job, retail.OFFSETS_FOR_TIMES_SQL),
    (retail.scan_from_offset_job, retail.SCAN_FROM_OFFSET_SQL),
    (retail.scan_partitions_job, retail.SCAN_PARTITIONS_SQL),
    (retail.scan_from_time_job, retail.SCAN_FROM_TIME_SQL),
    (retail.dedupe_redelivered_job, retail.DEDUPE_REDELIVERED_SQL),
    (population.compact_changelog_job, population.COMPACT_CHANGELOG_SQL),
    (connect.delivery_report_job, connect.DELIVERY_REPORT_SQL),
    (sales.department_sales_stats_job, sales.DEPARTMENT_SALES_STATS_SQL),
    (sales.seller_totals_job, sales.SELLER_TOTALS_SQL),
    (sales.department_top_sale_job, sales.DEPARTMENT_TOP_SALE_SQL),
    (sales.sales_champion_job, sales.SALES_CHAMPION_SQL),
    (reports.product_revenue_share_job, reports.PRODUCT_REVENUE_SHARE_SQL),
    (outages.device_outages_job, outages.DEVICE_OUTAGES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, tables, job, sql):
    folder = f"{data_dir}/{tables}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    want = _rows(res.fetchall())
    df = job(spark, folder)
    got = _rows(df.collect())
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert want, "reference result is empty"
    assert got == want
