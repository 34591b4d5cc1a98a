"""Streams with state: what arrives in parts, with stops, failures and repeats between, gives the result of one run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from streamtables.operators.joins import latest_per_key, window_join
from streamtables.plans import profiles, retail, sales
from streamtables.session import new_output_dir
from streamtables.sources import topics as S
from streamtables.streaming import champions, customers, joins

CUTS = ["2026-03-01", "2026-03-08 12:00", "2026-03-20", "2026-04-01"]


def weeks(records):
    """The records of three consecutive periods."""
    return [records.where((F.col("timestamp") >= a) & (F.col("timestamp") < b)) for a, b in zip(CUTS, CUTS[1:])]


def arrive(records, landing):
    records.coalesce(1).write.mode("append").parquet(landing)


def rows(df):
    return sorted(map(str, df.collect()))


def test_customers_are_remembered_across_restarts(spark, data_dir):
    records = S.load(spark, f"{data_dir}/sf0.001", "purchase_log")
    out = new_output_dir(spark, "test")
    parts = weeks(records)
    for part in [parts[0], parts[1], parts[0], parts[2]]:  # the first period is sent again
        arrive(part, f"{out}/landing")
        known = customers.stream_customers(spark, f"{out}/landing", out)
    sent = retail.dedupe_redelivered(records).withColumn("topic", F.lit("transactions"))
    bought = retail.masked_transactions(sent).where("reason IS NULL").withColumn("department", F.lower("department"))
    so_far = Window.partitionBy("customerId").orderBy(*retail.ARRIVAL)
    same = Window.partitionBy("customerId", "department").orderBy(*retail.ARRIVAL)
    want = bought.select("partition", "offset", "customerId", (F.row_number().over(so_far) - 1).alias("earlierPurchases"),
                         F.lag("timestamp").over(so_far).alias("lastPurchaseAt"), (F.row_number().over(same) == 1).alias("newDepartment"),
                         "rewardPoints", F.sum(F.col("rewardPoints").cast("long")).over(so_far).alias("totalPoints"))
    assert known.count() > 500
    assert rows(known) == rows(want)


def test_champions_survive_a_failed_batch(spark, data_dir, monkeypatch):
    records = S.load(spark, f"{data_dir}/sf0.001", "sales_log")
    out = new_output_dir(spark, "test")
    parts, write = weeks(records), champions.write_part
    for i, part in enumerate(parts):
        arrive(part, f"{out}/landing")
        if i == 1:
            def fail(df, path, batch_id):
                if path.endswith("changes"):
                    raise OSError("no space")
                return write(df, path, batch_id)

            monkeypatch.setattr(champions, "write_part", fail)
            with pytest.raises(Exception, match="no space"):
                champions.stream_champions(spark, f"{out}/landing", out)
            monkeypatch.setattr(champions, "write_part", write)
        now = champions.stream_champions(spark, f"{out}/landing", out)
        seen = S.once(sales.decode_sales(records.where(F.col("timestamp") < CUTS[i + 1]))).where("good")
        want = sales.sales_champion(seen)
        assert rows(now.select("department", "userName", "saleAmount", F.col("runningTotal").cast("double").alias("totalSalesAmount"),
                               "partition", "offset")) == rows(want)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_stream_joins_equal_batch_joins(spark, data_dir, how):
    records = S.load(spark, f"{data_dir}/sf0.001", "profile_log")
    out = new_output_dir(spark, "test")
    # made up: later records of other users, which tell that all others have come
    later = records.where("topic = 'user-info'").limit(1).withColumn("timestamp", F.lit("2026-05-01").cast("timestamp"))
    later = later.withColumns({"offset": F.lit(10**9).cast("long"), "value": F.lit(b"none,x,1")})
    last = later.union(later.withColumn("topic", F.lit("user-address")).withColumn("value", F.lit(b"nobody,x,y")).select(later.columns))
    for part in [*weeks(records), last]:
        arrive(part, f"{out}/landing")
        joined = joins.stream_user_addresses(spark, f"{out}/landing", out, bound_ms=5000, how=how)
    sides = [profiles.keyed_by_first_field(S.once(records.where(F.col("topic") == t), S.RECORD_ID)) for t in (profiles.USERS, profiles.ADDRESSES)]
    want = window_join(*sides, 5000, how)
    found = joined.select(want.columns)
    assert want.count() > 0
    assert rows(found) == rows(want)


def test_latest_results_are_kept_by_a_second_query(spark, data_dir):
    records = S.load(spark, f"{data_dir}/sf0.001", "profile_log")
    out = new_output_dir(spark, "test")
    for part in weeks(records):
        arrive(part, f"{out}/landing")
        latest = joins.stream_latest_addresses(spark, f"{out}/landing", out)
    want = latest_per_key(spark.read.schema(joins.PAIR).parquet(f"{out}/joined"))
    assert rows(latest) == rows(want)
    assert latest.groupBy("key").count().where("count > 1").count() == 0 < latest.count()
