"""Jobs over a plain-text topic (one line of text per record value).

The text topic is ``text_log``.  Every job counts repeated landings of a
record once; values are decoded as UTF-8 with invalid bytes replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions import text as T
from streamtables.operators import records as R
from streamtables.operators.running import running_count
from streamtables.session import new_output_dir, prepare
from streamtables.sinks import files as sinks
from streamtables.sources.topics import load, once
from streamtables.streaming.runs import read_table_stream, run_until_done

TEXT_TABLE = "text_log"
ARRIVAL = ["timestamp", "partition", "offset"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return load(spark, tables_dir, TEXT_TABLE)


def _lines(spark: SparkSession, tables_dir: str, with_key: bool = False,
           with_time: bool = False) -> DataFrame:
    """Distinct records with non-null values, decoded: partition, offset, [key,] line."""
    df = _records(spark, tables_dir).where(F.col("value").isNotNull())
    cols = ["partition", "offset"] + (["timestamp"] if with_time else [])
    cols += [T.utf8(F.col("value")).alias("line")]
    if with_key:
        cols.append(T.utf8(F.col("key")).alias("key"))
    return once(df.select(*cols))


def _tokens(lines: DataFrame, pattern: str, transform=None) -> DataFrame:
    line = F.col("line") if transform is None else transform(F.col("line"))
    return R.flat_map(lines, T.java_split(line, pattern), "word", "position")


def _word_counts(words: DataFrame) -> DataFrame:
    # partial aggregation before the shuffle keeps hot words cheap
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- filters and maps

KAFKA = "kafka"


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _records(spark, tables_dir)
    return df.select("partition", "offset", T.utf8(F.col("key")).alias("key"),
                     T.utf8(F.col("value")).alias("value"))


def filter_records_job(spark: SparkSession, tables_dir: str, word: str = KAFKA) -> DataFrame:
    """Records whose value contains ``word`` (case-sensitive substring)."""
    df = _decoded(spark, tables_dir)
    return once(R.filter_records(df, F.col("value").contains(word)).select("partition", "offset", "value"))


def filter_not_job(spark: SparkSession, tables_dir: str, word: str = KAFKA) -> DataFrame:
    """The exact complement of :func:`filter_records_job`, null values included."""
    df = _decoded(spark, tables_dir)
    return once(R.filter_not(df, F.col("value").contains(word)).select("partition", "offset", "value"))


def map_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New key = the value, new value = its length in UTF-16 code units."""
    df = _decoded(spark, tables_dir).where(F.col("value").isNotNull())
    out = R.map_records(df, F.col("value"), T.utf16_length(F.col("value")), "key", "length")
    return once(out.select("partition", "offset", "key", "length"))


def key_value_upper_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value = upper(key + '----' + value), nulls written as 'null'."""
    df = _decoded(spark, tables_dir)
    out = R.map_values(df, F.upper(T.java_concat(F.col("key"), "----", F.col("value"))))
    return once(out.select("partition", "offset", "key", "value"))


def select_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-key each record by its own value."""
    df = _decoded(spark, tables_dir)
    out = R.select_key(df, F.col("value"), "newKey")
    return once(out.select("partition", "offset", "newKey", "value"))


def values_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the decoded value of each distinct record (a multiset)."""
    df = _records(spark, tables_dir)
    return once(df.select("partition", "offset", T.utf8(F.col("value")).alias("value"))).select("value")


def uppercase_long_values_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              min_length: int = 5) -> DataFrame:
    """Keep non-null lines longer than ``min_length`` UTF-16 units and upper-case them.

    Counts of records before and after the filter are observed on the same
    pass that writes the output topic folder.
    """
    df = once(_decoded(spark, tables_dir))
    seen, before = R.peek(df, "before_filter", F.count(F.lit(1)).alias("records"))
    kept = R.filter_records(seen, F.col("value").isNotNull() & (T.utf16_length(F.col("value")) > min_length))
    upper = R.map_values(kept, F.upper(F.col("value")))
    counted, after = R.peek(upper, "after_filter", F.count(F.lit(1)).alias("records"))
    out = out_dir or new_output_dir(spark, "uppercase-long-values")
    counted.select("partition", "offset", "key", "value").write.mode("overwrite").parquet(out)
    spark.conf.set("streamtables.uppercase_long_values.records_in", str(before.get["records"]))
    spark.conf.set("streamtables.uppercase_long_values.records_out", str(after.get["records"]))
    return spark.read.parquet(out)


def capitalize_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   target_topic: str = "streams-output-upper") -> DataFrame:
    """Upper-case every value into another topic folder; returns the written records."""
    df = _records(spark, tables_dir)
    upper = df.withColumn("value", F.encode(F.upper(T.utf8(F.col("value"))), "UTF-8"))
    out = out_dir or new_output_dir(spark, "capitalize")
    sinks.write_topic(once(upper), out, topic=target_topic, write_id=sinks.WHOLE_TABLE)
    back = sinks.read_topic_folder(spark, out)
    return back.select("partition", "offset", T.utf8(F.col("key")).alias("key"),
                       F.col("value").cast("string").alias("value"))


def topic_copy_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   target_topic: str = "streams-pipe-output") -> DataFrame:
    """Copy a topic byte for byte into another topic folder; returns the copy read back."""
    df = _records(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "topic-copy")
    sinks.write_topic(once(df), out, topic=target_topic, write_id=sinks.WHOLE_TABLE)
    return sinks.read_topic_folder(spark, out).select("partition", "offset", "key", "value", "timestamp")


def write_text_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each value as one text line (null as 'null'); returns the lines read back."""
    df = once(_records(spark, tables_dir).select("partition", "offset", "value"))
    out = out_dir or new_output_dir(spark, "text-lines")
    # a decoded value may itself contain line breaks; the sink writes it as is
    sinks.write_lines(df, T.utf8(F.col("value")), out)
    return sinks.read_lines(spark, out)


def route_by_value_match_job(spark: SparkSession, tables_dir: str, marker: str = KAFKA) -> DataFrame:
    """Partition 0 when the value contains the marker, else 1 (null gives 1)."""
    df = _decoded(spark, tables_dir)
    target = F.when(F.coalesce(F.col("value").contains(marker), F.lit(False)), 0).otherwise(1)
    return once(df.select("partition", "offset", target.cast("int").alias("target")))


# ---------------------------------------------------------------- branches

BRANCH_WORDS = ["apache", "kafka", "streams"]


def branch_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch by first matching word, upper-case the 'streams' branch, merge apache+default."""
    df = once(_decoded(spark, tables_dir))
    parts = R.branch(df, [(w, F.col("value").contains(w)) for w in BRANCH_WORDS], "default")
    parts = R.branch_transform(parts, "streams", lambda b: b.withColumn("value", F.upper("value")))
    merged = R.merge(parts["apache"], parts["default"]).withColumn("merged", F.lit(True))
    rest = R.merge(parts["kafka"], parts["streams"]).withColumn("merged", F.lit(False))
    return R.merge(merged, rest).select("partition", "offset", "branch", "value", "merged")


# ---------------------------------------------------------------- word jobs


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lower-cased words split on non-word ASCII characters."""
    words = _tokens(_lines(spark, tables_dir), T.ASCII_NON_WORD, F.lower)
    return _word_counts(words)


def word_count_unicode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count where letters, marks and digits of any script stay inside words."""
    words = _tokens(_lines(spark, tables_dir), T.UNICODE_NON_WORD, F.lower)
    return _word_counts(words)


def word_count_filtered_job(spark: SparkSession, tables_dir: str, marker: str = "FILTER") -> DataFrame:
    """Upper-case lines, keep those containing the marker, count their words."""
    lines = _lines(spark, tables_dir).withColumn("line", F.upper("line"))
    lines = R.filter_records(lines, F.col("line").contains(marker))
    return _word_counts(_tokens(lines, T.ASCII_NON_WORD))


def line_split_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per ASCII word, case and key kept; written to a topic folder."""
    words = _tokens(_lines(spark, tables_dir, with_key=True), T.ASCII_NON_WORD)
    out_df = words.select("partition", "offset", F.col("position").cast("int"), "key", "word")
    out = out_dir or new_output_dir(spark, "line-split")
    out_df.write.mode("overwrite").partitionBy("partition").parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "position", "key", "word")


def token_count_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count whitespace tokens, case-sensitively, as a per-token table."""
    return _word_counts(_tokens(_lines(spark, tables_dir), T.WHITESPACE))


def token_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (token, UTF-16 length) record per whitespace token."""
    words = _tokens(_lines(spark, tables_dir), T.WHITESPACE)
    return words.select("partition", "offset", F.col("position").cast("int"),
                        F.col("word").alias("key"), T.utf16_length(F.col("word")).alias("length"))


def upper_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One upper-cased record per whitespace token, keeping the record key."""
    words = _tokens(_lines(spark, tables_dir, with_key=True), T.WHITESPACE)
    return words.select("partition", "offset", F.col("position").cast("int"), "key",
                        F.upper("word").alias("value"))


def running_word_count_job(spark: SparkSession, tables_dir: str,
                           bucket_seconds: int = 60) -> DataFrame:
    """For every whitespace token, how many times that token has occurred so far."""
    words = _tokens(_lines(spark, tables_dir, with_time=True), T.WHITESPACE)
    counted = running_count(words, ["word"], ARRIVAL + ["position"], "timestamp", "n", bucket_seconds)
    return counted.select("partition", "offset", F.col("position").cast("int"), "word", "n")


def prefix_length_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased two-character prefix: total line length and number of lines."""
    lines = _lines(spark, tables_dir)
    return (lines.groupBy(T.two_char_prefix(F.col("line")).alias("prefix"))
                 .agg(F.sum(T.utf16_length(F.col("line")).cast("bigint")).alias("total"),
                      F.count(F.lit(1)).alias("lines")))


def batch_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-hour batch of records, counts of single-space tokens, as text."""
    lines = _lines(spark, tables_dir, with_time=True).withColumn(
        "batchStart", F.date_trunc("hour", "timestamp"))
    words = _tokens(lines, T.ONE_SPACE)
    return (words.groupBy("batchStart", "word")
                 .agg(F.count(F.lit(1)).cast("string").alias("count")))


def peek_metrics_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pass records through unchanged while reporting per-partition metrics per batch.

    The topic is read as a stream.  Each micro-batch is persisted once, written
    on unchanged to the next step, and its per-partition counts are appended
    to a metrics table from the persisted rows, so the source is read once.
    The returned table sums the per-batch metrics.
    """
    prepare(spark)
    out = out_dir or new_output_dir(spark, "peek")
    stream = once(read_table_stream(spark, tables_dir, TEXT_TABLE))

    def observe_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sinks.write_topic(batch, f"{out}/records", write_id=f"batch-{batch_id}")
        metrics = (batch.groupBy("partition")
                        .agg(F.count(F.lit(1)).alias("records"),
                             F.count_if(F.col("value").isNull()).alias("nullValues"),
                             F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"))
                        .withColumn("batchId", F.lit(batch_id)))
        metrics.write.mode("overwrite").parquet(f"{out}/metrics/batchId={batch_id}")
        batch.unpersist()

    run_until_done(stream.writeStream.foreachBatch(observe_batch), f"{out}/_checkpoint")
    metrics = spark.read.parquet(f"{out}/metrics")
    return (metrics.groupBy("partition")
                   .agg(F.sum("records").alias("records"), F.sum("nullValues").alias("nullValues"),
                        F.sum("bytes").alias("bytes")))
