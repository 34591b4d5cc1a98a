"""Running values per key in event order, without putting a hot key in one task.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every record of a key
to one task; a key that holds a third of the data then stalls the job.  Here
the order is cut into time buckets: the running value is the sum over the
key's earlier buckets (from a small per-(key, bucket) aggregate, itself built
with partial aggregation) plus the running value inside the record's bucket,
whose window is partitioned by ``(key, bucket)``.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60


def _bucket(time_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                   values: Mapping[str, Column | None],
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   bucket: Column | None = None) -> DataFrame:
    """Add one running sum per entry of ``values`` (``None`` counts rows).

    Each output is the sum over the key's rows up to and including this one in
    ``order``, which must start with ``time_col`` so that buckets respect it.
    Null keys form one group.  Sums are exact for integral and decimal values.
    ``bucket`` replaces the time bucket by any column that is non-decreasing
    in ``order`` (then ``time_col`` is unused).
    """
    keys = list(keys)
    b = "_bucket"
    bucket_col = _bucket(time_col, bucket_seconds) if bucket is None else bucket
    vals = {f"_v{i}": (F.lit(1).cast("bigint") if v is None else v) for i, v in enumerate(values.values())}
    outs = dict(zip(values.keys(), vals.keys()))
    with_b = df.withColumn(b, bucket_col).withColumns(vals)

    inside = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = with_b.withColumns({f"{v}_in": F.sum(v).over(inside) for v in vals})

    per_bucket = with_b.groupBy(*keys, b).agg(*[F.sum(v).alias(f"{v}_b") for v in vals])
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, b, *[F.sum(f"{v}_b").over(earlier).alias(f"{v}_pre") for v in vals])

    cond = [local[k].eqNullSafe(offsets[k]) for k in keys] + [local[b] == offsets[b]]
    joined = local.join(offsets, cond, "inner").select(local["*"], *[offsets[f"{v}_pre"] for v in vals])
    result = {}
    for out, v in outs.items():
        zero = F.lit(0).cast(local.schema[f"{v}_in"].dataType)
        result[out] = F.col(f"{v}_in") + F.coalesce(F.col(f"{v}_pre"), zero)
    drop = [b] + [c for v in vals for c in (v, f"{v}_in", f"{v}_pre")]
    return joined.withColumns(result).drop(*drop)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                value: Column | None, out: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one."""
    return running_totals(df, keys, order, time_col, {out: value}, bucket_seconds)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                  out: str = "n", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: how many rows of the same key occurred up to and including this one."""
    return running_totals(df, keys, order, time_col, {out: None}, bucket_seconds)


def assign_offsets(df: DataFrame, partition_col: str, order: Sequence[str], bucket: Column,
                   out: str = "offset") -> DataFrame:
    """Consecutive offsets from 0 within each target partition, in ``order``.

    ``bucket`` must be non-decreasing in ``order``; it splits each partition's
    numbering across tasks, so a partition is never numbered by one task.
    """
    counted = running_totals(df, [partition_col], order, order[0], {out: None}, bucket=bucket)
    return counted.withColumn(out, F.col(out) - 1)
