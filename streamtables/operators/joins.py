"""Stream-stream joins with a symmetric time bound.

Pairs are records with equal keys whose timestamps are at most ``bound_ms``
apart, both ends inclusive; every matching pair counts.  A plain key join
followed by a time filter would compare every pair of a frequent key; here
both sides are also keyed by a time bucket.  Each right record sits in the one
bucket of its timestamp, and each left record is repeated into the (at most
three) buckets its bound reaches, so every pair within the bound meets exactly
once, and a hot key only meets records of nearby buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.functions.text import java_concat


def _bucket_width(bound_ms: int, bucket_ms: int | None) -> int:
    return max(bucket_ms or 0, bound_ms, 1000)


def window_join(left: DataFrame, right: DataFrame, bound_ms: int, how: str = "inner",
                bucket_ms: int | None = None) -> DataFrame:
    """Join two keyed record frames within a time bound.

    Both inputs have ``key``, ``partition``, ``offset``, ``timestamp`` and
    ``value``.  The result has ``key``, ``leftPartition``, ``leftOffset``,
    ``rightPartition``, ``rightOffset``, ``leftValue``, ``rightValue`` and the
    two timestamps.  ``how`` is ``inner``, ``left`` or ``full``: unmatched
    records of the kept sides appear once with the other side null.
    """
    width = _bucket_width(bound_ms, bucket_ms)
    l_ms = F.unix_millis(F.col("timestamp"))
    lft = left.select(F.col("key").alias("lk"), F.col("partition").alias("leftPartition"),
                      F.col("offset").alias("leftOffset"), F.col("timestamp").alias("leftTime"),
                      F.col("value").alias("leftValue"),
                      F.explode(F.sequence(F.floor((l_ms - bound_ms) / width),
                                           F.floor((l_ms + bound_ms) / width))).alias("lb"))
    r_ms = F.unix_millis(F.col("timestamp"))
    rgt = right.select(F.col("key").alias("rk"), F.col("partition").alias("rightPartition"),
                       F.col("offset").alias("rightOffset"), F.col("timestamp").alias("rightTime"),
                       F.col("value").alias("rightValue"), F.floor(r_ms / width).alias("rb"))
    cond = ((F.col("lk") == F.col("rk")) & (F.col("lb") == F.col("rb"))
            & (F.abs(F.unix_millis("leftTime") - F.unix_millis("rightTime")) <= bound_ms))
    pairs = lft.join(rgt, cond, "inner").select(
        F.col("lk").alias("key"), "leftPartition", "leftOffset", "rightPartition", "rightOffset",
        "leftValue", "rightValue", "leftTime", "rightTime")
    if how == "inner":
        return pairs
    null_right = [F.lit(None).cast("int").alias("rightPartition"), F.lit(None).cast("bigint").alias("rightOffset"),
                  F.lit(None).cast("string").alias("rightValue"), F.lit(None).cast("timestamp").alias("rightTime")]
    null_left = [F.lit(None).cast("int").alias("leftPartition"), F.lit(None).cast("bigint").alias("leftOffset"),
                 F.lit(None).cast("string").alias("leftValue"), F.lit(None).cast("timestamp").alias("leftTime")]
    matched_l = pairs.select("leftPartition", "leftOffset").distinct()
    lonely_l = (left.join(matched_l, (left["partition"] == matched_l["leftPartition"])
                          & (left["offset"] == matched_l["leftOffset"]), "left_anti")
                    .select("key", F.col("partition").alias("leftPartition"), F.col("offset").alias("leftOffset"),
                            F.col("value").alias("leftValue"), F.col("timestamp").alias("leftTime"), *null_right))
    out = pairs.unionByName(lonely_l)
    if how == "left":
        return out
    if how != "full":
        raise ValueError(f"unsupported join type {how}")
    matched_r = pairs.select("rightPartition", "rightOffset").distinct()
    lonely_r = (right.join(matched_r, (right["partition"] == matched_r["rightPartition"])
                           & (right["offset"] == matched_r["rightOffset"]), "left_anti")
                     .select("key", F.col("partition").alias("rightPartition"), F.col("offset").alias("rightOffset"),
                             F.col("value").alias("rightValue"), F.col("timestamp").alias("rightTime"), *null_left))
    return out.unionByName(lonely_r)


def joined_value(sep: str = "-----") -> Column:
    """``left + sep + right`` with a missing side written as ``null``."""
    return java_concat(F.col("leftValue"), sep, F.col("rightValue"))


def latest_per_key(joined: DataFrame) -> DataFrame:
    """Keep the latest join result per key.

    Order: the later of the two timestamps, then the left record's and the
    right record's (partition, offset), a missing side sorting first.
    """
    neg = F.lit(-1)
    order = F.struct(F.greatest("leftTime", "rightTime").alias("t"),
                     F.coalesce("leftPartition", neg).alias("lp"), F.coalesce("leftOffset", neg.cast("bigint")).alias("lo"),
                     F.coalesce("rightPartition", neg).alias("rp"), F.coalesce("rightOffset", neg.cast("bigint")).alias("ro"))
    cols = [c for c in joined.columns if c != "key"]
    return (joined.groupBy("key").agg(F.max_by(F.struct(*cols), order).alias("r"))
                  .select("key", "r.*"))
