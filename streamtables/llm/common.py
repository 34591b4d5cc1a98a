"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.session import new_output_dir, ship_package


#: Ten thousand rows, Spark's own limit, may be a hundred megabytes of text or token ids, which the JVM and the Python worker both hold.
BATCH_BYTES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def workers_ready(df: DataFrame) -> SparkSession:
    """Make this package importable on the executors and have Spark hand over few megabytes at a time; return the session."""
    ship_package(df.sparkSession)
    for name, value in BATCH_BYTES.items():
        df.sparkSession.conf.set(name, value)
    return df.sparkSession


#: Makes Spark delete a query's shuffle files when the query ends, not when its plan is garbage-collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The written table cuts the lineage: later steps, and the loss of an executor,
    never run the steps before it again.  Its shuffle files are of no more use then
    and go at once, so a job of many steps never holds the shuffles of all of them.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def read_bytes(path: str) -> bytes:
    """A small local parameter file, such as a vocabulary, read where the job starts."""
    with open(os.path.expanduser(path), "rb") as f:
        return f.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def texts_as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string or binary column; null reads as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def in_pieces(texts: list[bytes], size: int) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that hold about ``size`` bytes together.

    A text longer than that makes a range of its own.
    """
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def in_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices whose texts hold about ``size`` bytes; a longer text is a slice of its own.

    After each slice Arrow gives back the memory it has no more use for, which an idle worker would keep.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
            start = end


def crc32_bucket(column: str, n: int) -> F.Column:
    """crc32 of the column's text form, modulo ``n``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % n


def label_sample(rows: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label``, or all if there are fewer; at most twice as many.

    A row is in the sample if the hash of its key is below its label's share, so only keys
    and labels are looked at.  ``label`` has few values.  Rows with a null label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    at = F.pmod(F.xxhash64(key), F.lit(1 << 31))
    chosen = F.lit(False)
    for r in counts:
        chosen |= (F.col(label) == r[label]) & (at < int(size / r["count"] * (1 << 31)))
    return rows.where(chosen).limit(max(1, 2 * size * len(counts)))


def slice_of(text: str, size: int) -> F.Column:
    """At most ``size`` characters of a text, from a place that its hash picks."""
    room = F.greatest(F.length(text) - size, F.lit(0)) + 1
    return F.substring(text, F.pmod(F.xxhash64(text), room).cast("int") + 1, F.lit(size))
