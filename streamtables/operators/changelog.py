"""Changelogs read as tables: last value per key wins, a null value deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column, cols: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` (a partial-aggregation ``max_by``)."""
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_last"))
              .select(*keys, "_last.*"))


def changelog_table(df: DataFrame, key: str = "key", order: Column | None = None,
                    cols: Sequence[str] = ("value", "partition", "offset")) -> DataFrame:
    """Table view of a changelog: skip null keys, keep the last record per key and
    drop keys whose last value is null (deleted)."""
    order = F.struct("partition", "offset") if order is None else order
    last = latest_per_key(df.where(F.col(key).isNotNull()), [key], order, list(cols))
    return last.where(F.col("value").isNotNull())


def compact(df: DataFrame, keys: Sequence[str] = ("partition", "key")) -> DataFrame:
    """Log compaction: per (partition, key) the record with the greatest offset,
    delete markers (null values) included; null keys are dropped."""
    cols = [c for c in df.columns if c not in keys]
    return latest_per_key(df.where(F.col("key").isNotNull()), list(keys), F.col("offset"), cols)
