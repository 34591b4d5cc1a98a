"""User functions applied to records, vectorized with Arrow.

Built-in column expressions are preferred everywhere; these wrappers are for
logic a user supplies as Python.  One-to-one and one-to-many functions run as
pandas UDFs over Arrow batches.  Folds and window aggregates must be
mergeable: partial results are built in parallel over bounded groups (a key
within a time bucket, or a window within one input partition) and only the
small partial results are merged, so no key or window is ever gathered whole
into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def map_with(fn: Callable[[Any], Any], return_type: DataType | str) -> Callable[[Column], Column]:
    """Turn a one-to-one Python function into a vectorized column function (nulls stay null)."""
    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))
    return apply


def predicate_with(fn: Callable[[Any], bool]) -> Callable[[Column], Column]:
    """A Python predicate as a vectorized boolean column function (null input is false)."""
    @F.pandas_udf("boolean")
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: False if v is None else bool(fn(v)))
    return apply


def flat_map_with(df: DataFrame, column: str, fn: Callable[[Any], Sequence[Any]],
                  element_type: DataType | str, out: str = "item",
                  position: str = "position") -> DataFrame:
    """One row per element that a one-to-many Python function returns for ``column``."""
    @F.pandas_udf(ArrayType(element_type) if isinstance(element_type, DataType) else f"array<{element_type}>")
    def expand(values: pd.Series) -> pd.Series:
        return values.map(lambda v: [] if v is None else list(fn(v)))
    return df.select("*", F.posexplode(expand(F.col(column))).alias(position, out))


def fold_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                 init: Callable[[], dict], add: Callable[[dict, dict], dict],
                 merge: Callable[[dict, dict], dict], finish: Callable[[dict], dict],
                 acc_schema: str, result_schema: str) -> DataFrame:
    """Fold each key's rows in ``order`` with ``init`` and ``add``; partials by bucket.

    ``bucket`` must be non-decreasing in ``order``.  Rows of one (key, bucket)
    are folded in order in one pandas group; the partial accumulators are then
    merged per key in bucket order (``merge(earlier, later)``) and finished.
    ``acc_schema`` and ``result_schema`` are DDL of the accumulator and result
    fields (the keys are added to both).
    """
    keys = list(keys)
    key_ddl = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    cols = [c for c in df.columns]

    def fold_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order), kind="stable")
        acc = init()
        for rec in pdf[cols].to_dict("records"):
            acc = add(acc, rec)
        row = {k: pdf[k].iloc[0] for k in keys}
        row["_bucket"] = pdf["_bucket"].iloc[0]
        row.update(acc)
        return pd.DataFrame([row])

    partial_schema = f"{key_ddl}, _bucket bigint, {acc_schema}"
    acc_fields = [f.name for f in StructType.fromDDL(acc_schema).fields]
    partials = (df.withColumn("_bucket", bucket.cast("bigint"))
                  .groupBy(*keys, "_bucket").applyInPandas(fold_bucket, partial_schema))

    def merge_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bucket", kind="stable")
        acc = None
        for rec in pdf[acc_fields].to_dict("records"):
            acc = rec if acc is None else merge(acc, rec)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(finish(acc))
        return pd.DataFrame([row])

    return partials.groupBy(*keys).applyInPandas(merge_key, f"{key_ddl}, {result_schema}")


def window_aggregate(df: DataFrame, window_col: str, create: Callable[[], dict],
                     add: Callable[[dict, dict], dict], merge: Callable[[dict, dict], dict],
                     result: Callable[[dict], dict], acc_schema: str, result_schema: str) -> DataFrame:
    """A user's window aggregate with mergeable partial results.

    Each input partition builds one accumulator per window (``mapInPandas``);
    the partial accumulators of a window, one per input partition at most, are
    then merged and turned into the result (``applyInPandas``).
    """
    win_type = df.schema[window_col].dataType.simpleString()
    cols = df.columns
    acc_fields = [f.name for f in StructType.fromDDL(acc_schema).fields]

    def partial(batches):
        accs: dict = {}
        for pdf in batches:
            for rec in pdf[cols].to_dict("records"):
                w = rec[window_col]
                accs[w] = add(accs.get(w) or create(), rec)
        if accs:
            yield pd.DataFrame([{window_col: w, **a} for w, a in accs.items()])

    partials = df.mapInPandas(partial, f"{window_col} {win_type}, {acc_schema}")

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for rec in pdf[acc_fields].to_dict("records"):
            acc = rec if acc is None else merge(acc, rec)
        return pd.DataFrame([{window_col: pdf[window_col].iloc[0], **result(acc)}])

    return partials.groupBy(window_col).applyInPandas(finish, f"{window_col} {win_type}, {result_schema}")
