"""What is known of a customer when a purchase arrives, kept as state of the purchase stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.plans.retail import ARRIVAL, PURCHASE_TABLE, masked_transactions
from streamtables.session import new_output_dir, prepare
from streamtables.sources import topics as S
from streamtables.streaming.keyed import land_in_order, state_parts, with_keyed_state
from streamtables.streaming.runs import read_topic_stream, run_until_done

KNOWN = ("partition int, offset long, customerId string, earlierPurchases long, lastPurchaseAt timestamp, "
         "newDepartment boolean, rewardPoints int, totalPoints long")


def remember_purchases(rows: list[tuple], history: tuple | None) -> tuple[list[tuple], tuple]:
    """Compare each purchase with the customer's earlier ones.

    The history has their number, the time of the last one, the departments, the points and the last sends.
    In an ordered stream a record from before the last purchase can only be a repeat, and copies of one
    send share its time.  So the sends of the last moment are all that has to be kept to count each once.
    """
    count, last, departments, points, sends = history or (0, None, set(), 0, [])
    out = []
    for partition, offset, at, customer, department, reward, send, accepted in rows:
        if not accepted or (last is not None and (at < last or (at == last and send in sends))):
            continue
        points += reward
        new = department not in departments
        out.append((partition, offset, customer, count, last, new, reward, points))
        departments.add(department)
        if at != last:
            sends = []
        sends.append(send)
        count, last = count + 1, at
    return out, (count, last, departments, points, sends)


def customers_as_known(records: DataFrame) -> DataFrame:
    """For each accepted purchase of a record stream in order: what earlier purchases tell of its customer.

    Next to these it carries the reward points and the customer's total so far.
    """
    # copies of one send have equal bytes in key and value; their hash takes the key's place
    hashed = records.withColumn("key", F.xxhash64("key", "value"))
    # rejected records are left out by the update: a filter next to the decoding would parse the JSON twice
    needed = masked_transactions(hashed).select(
        "partition", "offset", "timestamp", "customerId", F.lower("department").alias("department"), "rewardPoints",
        F.col("key").alias("send"), F.col("reason").isNull().alias("accepted"))
    return with_keyed_state(needed, ["customerId"], ARRIVAL, remember_purchases, KNOWN)


def stream_customers(spark: SparkSession, landing: str, out: str, files_per_batch: int = 32) -> DataFrame:
    """Take what has landed since the last run, and return all that has been written below ``out``.

    The state and the position are in the checkpoint, and readers see the files of committed batches only.
    """
    known = customers_as_known(read_topic_stream(spark, landing, max_files=files_per_batch))
    run_until_done(known.writeStream.format("parquet").option("path", f"{out}/known"), f"{out}/_checkpoint", state_parts(spark))
    return spark.read.schema(KNOWN).parquet(f"{out}/known")


def keyed_state_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    records_per_file: int = 50_000, files_per_batch: int = 32) -> DataFrame:
    """Tell for each purchase, as it arrives, what is known of its customer."""
    prepare(spark)
    out = out_dir or new_output_dir(spark, "customers")
    landing = land_in_order(S.load(spark, tables_dir, PURCHASE_TABLE), f"{out}/landing", ARRIVAL, records_per_file)
    return stream_customers(spark, landing, out, files_per_batch).drop("rewardPoints", "totalPoints")
