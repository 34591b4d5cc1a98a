"""Moving records between topics, files and document collections.

Covers landing raw payloads and file lines as topic records, publishing typed
rows as keyed JSON, storing JSON values as documents, writing topics with a
chosen compression and reporting where written records landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions import binary as B
from streamtables.functions import json as J
from streamtables.functions import text as T
from streamtables.operators.running import assign_offsets
from streamtables.session import new_output_dir, prepare
from streamtables.sinks import files as sinks
from streamtables.sources import topics as S
from streamtables.streaming.runs import read_table_stream, run_until_done

SALES_TABLE = "sales_log"
ORDERS_TABLE = "shop_orders"
PAYLOADS_TABLE = "device_payloads"
FILES_TABLE = "text_files"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(S.table_path(tables_dir, name))


# ---------------------------------------------------------------- topics


def write_topic_job(spark: SparkSession, tables_dir: str, topic: str = "sales-copy",
                    compression: str = "snappy", out_dir: str | None = None) -> DataFrame:
    """Copy the sales topic into topic folder ``topic`` with the chosen compression."""
    prepare(spark)
    df = S.once(S.load(spark, tables_dir, SALES_TABLE))
    out = out_dir or new_output_dir(spark, f"topic-{compression}")
    sinks.write_topic(df, out, topic=topic, compression=compression, write_id=sinks.WHOLE_TABLE)
    back = sinks.read_topic_folder(spark, out)
    return back.select("topic", "partition", "offset", "key", "value", "timestamp")


def delivery_report(written: DataFrame) -> DataFrame:
    """Per topic partition: records landed and the lowest and highest offsets."""
    return (written.groupBy("topic", "partition")
                   .agg(F.count_distinct("offset").alias("records"),
                        F.min("offset").alias("minOffset"), F.max("offset").alias("maxOffset")))


def delivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_report(write_topic_job(spark, tables_dir))


def keyed_partition(key_bytes: Column, partitions: int) -> Column:
    """Producer partition of a keyed record: murmur2 of the key bytes."""
    return B.positive_mod(B.murmur2(key_bytes), partitions)


def publish_orders_json_job(spark: SparkSession, tables_dir: str, topic: str = "orders",
                            partitions: int = 3, out_dir: str | None = None) -> DataFrame:
    """Typed orders as JSON values keyed by the order id, written to a topic folder.

    Every input row is one record (a repeated row is published twice).  Offsets
    are numbered per partition in order-id order.
    """
    orders = _table(spark, tables_dir, ORDERS_TABLE)
    key = F.col("orderId").cast("string")
    value = F.to_json(F.struct("orderId", "productId", "productNum", "orderAmount"),
                      {"ignoreNullFields": "false"})
    recs = orders.select(key.alias("k"), value.alias("v"), "orderId")
    recs = recs.withColumn("partition", keyed_partition(F.encode("k", "UTF-8"), partitions))
    recs = assign_offsets(recs, "partition", ["orderId", "v"],
                          F.floor(F.col("orderId") / 100000))
    envelope = recs.select(F.encode("k", "UTF-8").alias("key"), F.encode("v", "UTF-8").alias("value"),
                           F.lit(topic).alias("topic"), "partition", "offset",
                           F.current_timestamp().alias("timestamp"))
    out = out_dir or new_output_dir(spark, "orders-topic")
    sinks.write_topic(envelope, out, write_id=sinks.WHOLE_TABLE)
    back = sinks.read_topic_folder(spark, out)
    return back.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


# ---------------------------------------------------------------- documents


def json_objects(df: DataFrame, value_col: str) -> DataFrame:
    """Rows whose bytes are valid UTF-8 holding one JSON object, with ``document`` text."""
    decoded = J.decode_values(df, "_unused STRING", value_col=value_col, out="_parsed")
    return decoded.withColumn("document", F.when(F.col("reason").isNull(), J.value_text(F.col(value_col))))


def write_documents_job(spark: SparkSession, tables_dir: str, collection: str = "MyCollection",
                        out_dir: str | None = None) -> DataFrame:
    """Store JSON-object values of the sales topic as documents; rejects reported apart."""
    prepare(spark)
    df = S.once(S.load(spark, tables_dir, SALES_TABLE).select("partition", "offset", "value"))
    checked = json_objects(df, "value")
    out = out_dir or new_output_dir(spark, "documents")
    checked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason") \
           .write.mode("overwrite").parquet(f"{out}/_rejected")
    sinks.write_documents(checked.where(F.col("reason").isNull()), F.col("document"), out, collection, sinks.WHOLE_TABLE)
    return sinks.read_documents(spark, out, collection)


def land_raw_payloads(payloads: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Raw payloads as records of one topic: key is the source topic name, bytes unchanged.

    Records are spread by key hash; offsets are numbered per partition in
    arrival order.
    """
    recs = payloads.select(F.encode("mqtt_topic", "UTF-8").alias("key"), F.col("payload").alias("value"),
                           F.col("received_at").alias("timestamp"), "message_id", "qos")
    recs = recs.withColumn("partition", keyed_partition(F.col("key"), partitions))
    recs = assign_offsets(recs, "partition", ["timestamp", "key", "message_id", "qos", "value"],
                          F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)))
    return recs.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp")


def land_raw_payloads_job(spark: SparkSession, tables_dir: str, topic: str = "connect-custom",
                          partitions: int = 4, out_dir: str | None = None) -> DataFrame:
    landed = land_raw_payloads(_table(spark, tables_dir, PAYLOADS_TABLE), topic, partitions)
    out = out_dir or new_output_dir(spark, "raw-payloads")
    sinks.write_topic(landed, out, write_id=sinks.WHOLE_TABLE)
    return sinks.read_topic_folder(spark, out).select("topic", "key", "value", "timestamp")


def telemetry_collection_job(spark: SparkSession, tables_dir: str, topic: str = "connect-custom",
                             collection: str = "MyCollection", partitions: int = 4,
                             out_dir: str | None = None) -> DataFrame:
    """Land payloads in a topic, then store the JSON-object payloads as documents."""
    out = out_dir or new_output_dir(spark, "telemetry")
    landed = land_raw_payloads(_table(spark, tables_dir, PAYLOADS_TABLE), topic, partitions)
    sinks.write_topic(landed, f"{out}/topics", write_id=sinks.WHOLE_TABLE)
    records = sinks.read_topic_folder(spark, f"{out}/topics")
    checked = json_objects(records, "value")
    checked.where(F.col("reason").isNotNull()).groupBy("reason").count() \
           .write.mode("overwrite").parquet(f"{out}/rejected-counts")
    docs = checked.where(F.col("reason").isNull()).select(
        F.col("key").cast("string").alias("mqttTopic"), F.col("timestamp").alias("receivedAt"),
        "document")
    docs.write.mode("overwrite").parquet(f"{out}/collections/{collection}")
    return spark.read.parquet(f"{out}/collections/{collection}")


def device_daily_readings(payloads: DataFrame) -> DataFrame:
    """Number, least, greatest and mean temperature per device and UTC day.

    A reading is a JSON object whose ``temp`` is a number.  Copies of a QoS 1
    message count once, on the day of the first delivery; any other delivery is a
    message of its own.
    """
    text = J.value_text(F.col("payload"))
    parsed = J.parse_object(text, "temp DOUBLE")
    parts = F.split("mqtt_topic", "/", -1)
    readings = payloads.select(
        "mqtt_topic", "message_id", "payload", "qos", "received_at",
        F.when(F.size(parts) > 2, F.get(parts, 1)).alias("device"),
        parsed["temp"].alias("temp"))
    readings = readings.where(F.col("device").isNotNull() & F.col("temp").isNotNull())
    again = F.col("qos").eqNullSafe(1)
    once = (readings.where(again).groupBy("mqtt_topic", "message_id", "payload", "device", "temp")
                    .agg(F.min("received_at").alias("received_at")))
    columns = ["device", "received_at", "temp"]
    messages = once.select(*columns).union(readings.where(~again).select(*columns))
    return messages.groupBy("device", F.col("received_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp").alias("minTemp"),
        F.max("temp").alias("maxTemp"), F.avg("temp").alias("avgTemp"))


def device_daily_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_daily_readings(_table(spark, tables_dir, PAYLOADS_TABLE))


# ---------------------------------------------------------------- text files

FILES = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
LINE_BREAK = r"\r\n|\r|\n"


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: path, 1-based lineNumber, line.

    Lines end at CR LF, CR or LF; a final line without terminator is a line
    and nothing follows a final terminator; an empty file has no lines.  A
    leading byte-order mark stays in the first line.
    """
    text = T.utf8(F.col("content"))
    body = F.regexp_replace(text, f"(?:{LINE_BREAK})\\z", "")
    lines = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK, -1))
    return files.select("path", F.posexplode(lines).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("lineNumber"), "line")


def take_new_files(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the lines of files not taken by an earlier run into ``out``; returns the lines of all runs.

    The stream's checkpoint knows the paths that were taken, also of files that are landed again.
    """
    files = read_table_stream(spark, tables_dir, FILES_TABLE, schema=FILES).dropDuplicates(["path"])
    run_until_done(file_lines(files).writeStream.format("parquet").option("path", f"{out}/lines"), f"{out}/_checkpoint")
    return spark.read.schema("path string, lineNumber long, line string").parquet(f"{out}/lines")


def scan_text_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per line of every file; a later run with the same ``out_dir`` reads new files only."""
    prepare(spark)
    return take_new_files(spark, tables_dir, out_dir or new_output_dir(spark, "text-lines"))


FILE_SOURCE_NAME = "test-file-source"


def file_line_records(lines: DataFrame, data_source: str = FILE_SOURCE_NAME) -> DataFrame:
    """Each line as ``{"line": ..., "data_source": ...}`` JSON."""
    doc = F.struct(F.col("line"), F.lit(data_source).alias("data_source"))
    return lines.withColumn("value", F.to_json(doc, {"ignoreNullFields": "false"}))


def file_line_ingest_job(spark: SparkSession, tables_dir: str, topic: str = "connect-transformation",
                         out_dir: str | None = None) -> DataFrame:
    """File lines to JSON records in a topic folder; a later run with the same ``out_dir`` adds new files only."""
    prepare(spark)
    out = out_dir or new_output_dir(spark, "file-ingest")
    files = read_table_stream(spark, tables_dir, FILES_TABLE, schema=FILES).dropDuplicates(["path"])
    records = file_line_records(file_lines(files)).withColumn("topic", F.lit(topic))
    writer = records.writeStream.format("parquet").option("path", f"{out}/topics").partitionBy("topic")
    run_until_done(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/topics").select("path", "lineNumber", "value")


# Reference SQL (DuckDB): where the copied sales records land, per partition.
DELIVERY_REPORT_SQL = """
SELECT 'sales-copy' AS topic, "partition", count(DISTINCT "offset") AS records,
       min("offset") AS minOffset, max("offset") AS maxOffset
FROM sales_log GROUP BY "partition"
"""
