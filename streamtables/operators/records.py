"""Stateless record operators: filter, map, re-key, flat-map, branch, merge, peek.

All are narrow transformations (no shuffle) built from Spark built-ins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep records for which the predicate holds; a null predicate counts as false."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def filter_not(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the exact complement of :func:`filter_records`."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def map_records(df: DataFrame, key: Column, value: Column,
                key_name: str = "key", value_name: str = "value") -> DataFrame:
    """Replace key and value together; both expressions see the old record."""
    return df.withColumns({key_name: key, value_name: value})


def map_values(df: DataFrame, value: Column, value_name: str = "value") -> DataFrame:
    """Replace the value, keeping the key."""
    return df.withColumn(value_name, value)


def select_key(df: DataFrame, key: Column, key_name: str = "key") -> DataFrame:
    """Derive a new key, keeping the value."""
    return df.withColumn(key_name, key)


def flat_map(df: DataFrame, items: Column, item_name: str = "item",
             position_name: str = "position") -> DataFrame:
    """One row per element of an array column, with its 0-based position."""
    return (df.select("*", F.posexplode(items).alias(position_name, item_name)))


def branch_label(branches: Sequence[tuple[str, Column]], default: str | None = "default") -> Column:
    """Label of the first branch whose predicate holds; ``default`` otherwise.

    With ``default=None`` unmatched records get a null label and are dropped by
    :func:`branch`.
    """
    label = None
    for name, pred in branches:
        cond = F.coalesce(pred, F.lit(False))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label.otherwise(F.lit(default)) if default is not None else label


def branch(df: DataFrame, branches: Sequence[tuple[str, Column]],
           default: str | None = "default", label_col: str = "branch") -> dict[str, DataFrame]:
    """Split records into named branches; each record goes to the first match.

    Returns one DataFrame per label, each a filter of one labelled frame, so
    the labelling expression is evaluated once per record.
    """
    labelled = df.withColumn(label_col, branch_label(branches, default))
    names = [n for n, _ in branches] + ([default] if default is not None else [])
    return {n: labelled.where(F.col(label_col) == n) for n in names}


def branch_transform(branches: dict[str, DataFrame], name: str,
                     fn: Callable[[DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Apply a function to one branch only."""
    out = dict(branches)
    out[name] = branches[name].transform(fn)
    return out


def merge(*frames: DataFrame) -> DataFrame:
    """Union that keeps duplicates, with no order between inputs."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def peek(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe metrics of the records flowing through, leaving them unchanged.

    The metrics are computed by the same pass that produces the rows; read
    them from the returned :class:`Observation` once an action has run.
    """
    obs = Observation(name)
    return df.observe(obs, *metrics), obs
