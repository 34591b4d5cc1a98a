"""Streams take their input in few, large batches, since each batch has a fixed price."""

import os

import pytest
from pyspark.sql import functions as F

from streamtables.session import new_output_dir
from streamtables.streaming import champions, customers

# made-up records
VALUES = {
    "sales_log": '{"userName": "a", "department": "b", "saleAmount": 2}',
    "purchase_log": '{"customerId": "a", "creditCardNumber": "1-2-3-4", "department": "coffee", "price": 2, "quantity": 1}',
    "text_log": "one two",
}


@pytest.fixture(scope="module")
def tables(spark):
    folder = new_output_dir(spark, "tables")
    for name, value in VALUES.items():
        rows = spark.range(4000).select(F.lit(None).cast("binary").alias("key"), F.lit(value).cast("binary").alias("value"), F.lit("t").alias("topic"),
                                        (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"))
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/commits"))


@pytest.mark.parametrize(("module", "job", "result"), [
    (customers, customers.keyed_state_job, 4000),
    (champions, champions.sales_champion_stream_job, 1),
])
def test_state_of_many_keys_is_kept_in_few_parts(spark, tables, monkeypatch, module, job, result):
    monkeypatch.setattr(module, "state_parts", lambda session: 2, raising=False)
    out = new_output_dir(spark, "test")
    assert job(spark, tables, out_dir=out, records_per_file=200).count() == result
    assert batches(f"{out}/_checkpoint") == 1
    assert sum(name.isdigit() for name in os.listdir(f"{out}/_checkpoint/state/0")) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
