"""Topic folders and saved positions over several runs, and splitting of long lines."""

import time
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from streamtables.functions import text as T
from streamtables.plans import connect, population, retail, text
from streamtables.plans.text import peek_metrics_job
from streamtables.session import new_output_dir
from streamtables.sinks import files as sinks


def records(spark, offsets, topic="sales"):
    rows = spark.createDataFrame([(i,) for i in offsets], "offset long")
    return rows.select(F.lit(None).cast("binary").alias("key"), F.lit(b"{}").alias("value"), F.lit(topic).alias("topic"),
                       (F.col("offset") % 2).cast("int").alias("partition"), "offset", F.lit("2026-03-01").cast("timestamp").alias("timestamp"))


def test_second_write_keeps_the_first(spark):
    path = new_output_dir(spark, "append")
    sinks.write_topic(records(spark, [0]), path, write_id="a")
    sinks.write_topic(records(spark, [2, 4]), path, write_id="b")
    sinks.write_topic(records(spark, [2, 4]), path, write_id="b")
    assert sorted(r.offset for r in sinks.read_topic_folder(spark, path).collect()) == [0, 2, 4]


def test_peek_reads_a_table_that_is_a_folder(spark):
    folder, out = new_output_dir(spark, "tables"), new_output_dir(spark, "peek")
    table = f"{folder}/text_log.parquet"
    records(spark, range(5)).repartition(3).write.parquet(table)
    assert sum(r.records for r in peek_metrics_job(spark, folder, out).collect()) == 5
    records(spark, range(5, 9)).write.mode("append").parquet(table)
    assert sum(r.records for r in peek_metrics_job(spark, folder, out).collect()) == 9
    assert sinks.read_topic_folder(spark, f"{out}/records").count() == 9


def test_split_drops_trailing_empty_tokens_in_linear_time(spark):
    lines = {"a b  ": ["a", "b"], " a": ["", "a"], "": [""], "  ": [], None: None, "a": ["a"], "a" + "中" * 100_000 + "b": ["a", "b"]}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    start = time.monotonic()
    got = {r.line: r.words for r in df.select("line", T.java_split(F.col("line"), T.ASCII_NON_WORD).alias("words")).collect()}
    assert got == lines
    assert time.monotonic() - start < 60


def test_second_runs_into_one_folder_add_nothing(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    writers = [text.topic_copy_job, text.capitalize_job, connect.write_topic_job, connect.publish_orders_json_job,
            connect.land_raw_payloads_job, connect.telemetry_collection_job, connect.write_documents_job, population.foreach_sink_job]
    for job in writers:
        out = new_output_dir(spark, "twice")
        once = job(spark, tables, out_dir=out).count()
        assert job(spark, tables, out_dir=out).count() == once > 0, job.__name__


def test_files_are_taken_once(spark):
    folder, out = new_output_dir(spark, "tables"), new_output_dir(spark, "lines")
    land = lambda *files: spark.createDataFrame([(p, None, len(c), c) for p, c in files], connect.FILES).coalesce(1) \
        .write.mode("append").parquet(f"{folder}/text_files.parquet")
    lines = lambda job, at: sorted(tuple(r) for r in job(spark, folder, out_dir=f"{out}/{at}").select("path", "lineNumber").collect())
    land(("a", b"one\r\ntwo"), ("b", b""))
    assert lines(connect.scan_text_lines_job, "scan") == lines(connect.file_line_ingest_job, "ingest") == [("a", 1), ("a", 2)]
    land(("a", b"one\r\ntwo"), ("c", b"\n"))
    assert lines(connect.scan_text_lines_job, "scan") == lines(connect.file_line_ingest_job, "ingest") == [("a", 1), ("a", 2), ("c", 1)]


def test_first_error_goes_to_the_handler(spark):
    out = new_output_dir(spark, "errors")

    def note(error, row):
        with population.json_lines_target(f"{out}/errors")(0) as handle:
            handle(row)

    rows = records(spark, range(5)).select("partition", "offset", F.when(F.col("offset") == 3, F.lit(b"x")).alias("bad")).coalesce(1)
    with pytest.raises(Exception, match="not JSON serializable"):
        population.foreach_sink(rows, population.json_lines_target(f"{out}/rows"), lambda e, r: note(e, Row(offset=r.offset)))
    assert [r.offset for r in spark.read.json(f"{out}/errors").collect()] == [3]


def test_hot_key_is_spread(spark):
    rows = records(spark, range(9000)).withColumn("key", F.when(F.col("offset") % 3 > 0, F.col("offset") % 997).otherwise(-1).cast("string").cast("binary"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = retail.repartition_by_key(rows, 8).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sizes = sorted(Counter(r.task for r in placed).values())
    assert len(placed) == 9000 and sizes[-1] < 2 * sizes[len(sizes) // 2]
    assert len({(r.key, r.newPartition) for r in placed}) == len({r.key for r in placed})
    assert len({(r.key, r.task) for r in placed if r.key != b"-1"}) == len({r.key for r in placed}) - 1
