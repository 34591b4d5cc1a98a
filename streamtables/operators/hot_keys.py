"""Finds the few keys that hold much of a table, so that their rows can be spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_hot(df: DataFrame, key: Column, tasks: int) -> Column:
    """Whether a row's key holds more than a quarter of an even task's share of ``df``.

    One pass with a frequency sketch over the hashes of the keys finds them.  There can be at most 4 * ``tasks``
    such keys, whatever the size of the table, so they fit into an expression.
    """
    most = 4 * tasks
    hashed = F.xxhash64(key)
    found = (df.where(key.isNotNull()).select(hashed.alias("key"))
               .agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(key, {most}, {16 * most})").alias("top")).first())
    hot = [k["item"] for k in found["top"] or [] if k["count"] * most > found["rows"]]
    return hashed.isin(hot) if hot else F.lit(False)
