"""Retail outputs are written by tasks of bounded size."""

import glob

from pyspark.sql import functions as F

from streamtables.plans import retail
from streamtables.session import new_output_dir


def test_more_records_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(retail, "TASK_RECORDS", 500, raising=False)
    folder, out = new_output_dir(spark, "tables"), new_output_dir(spark, "retail")
    value = '{"customerId": "a", "creditCardNumber": "1-2-3-4", "department": "coffee", "price": 9, "quantity": 1}'  # made up
    rows = spark.range(6000).select(F.lit(None).cast("binary").alias("key"), F.lit(value).cast("binary").alias("value"), F.lit("t").alias("topic"),
                                    (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"))
    rows.union(rows.limit(100)).write.parquet(f"{folder}/purchase_log.parquet")
    assert retail.retail_transactions_job(spark, folder, out_dir=out).count() == 6000
    files = glob.glob(f"{out}/output=archive/*.parquet")
    assert len(files) >= 10
    assert max(spark.read.parquet(f).count() for f in files) < 1000
