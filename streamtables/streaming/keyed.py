"""State per key that lives in a stream's checkpoint, and streams that deliver records in order."""

from __future__ import annotations

import pickle
import re
import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType, TimestampType

from streamtables.session import ship_package

Update = Callable[[list[tuple], Any], tuple[list[tuple], Any]]


def state_parts(spark: SparkSession) -> int:
    """Parts of the state that keep all cores busy, even if some take longer than others."""
    return 2 * spark.sparkContext.defaultParallelism


def plain_values(column: pd.Series) -> list:
    """The values of a column as Python's own types, nulls as None."""
    values = pd.DatetimeIndex(column).to_pydatetime() if column.dtype.kind == "M" else column.tolist()
    missing = column.isna()
    return [None if m else v for v, m in zip(values, missing, strict=True)] if missing.any() else list(values)


def with_keyed_state(stream: DataFrame, keys: list[str], order: list[str], update: Update,
                     output: str, groups: int = 1024) -> DataFrame:
    """Update a state of your own for each key as its records arrive.

    ``update(rows, state)`` gets the key's new records as tuples, sorted by ``order``, and its state, None at
    first.  It returns the rows to emit, as tuples with the fields of the DDL ``output``, and the new state, any
    value that can be pickled.  The state is committed with the position of the stream, so a restart goes on from it.

    Spark hands over and keeps the state of many keys at once, since each handover has a fixed price far above that
    of a record.  ``groups`` is the number of such handovers in a batch; a checkpoint only fits the number it began
    with.  A batch's records of one group meet in one task: bound the batches, not the keys.
    """
    ship_package(stream.sparkSession)
    fields = StructType.fromDDL(output).fields
    taken = stream.columns
    names, times = [f.name for f in fields], [f.name for f in fields if isinstance(f.dataType, TimestampType)]

    def run(group: tuple, parts: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(parts), ignore_index=True).sort_values(order, ignore_index=True)
        states = pickle.loads(held.get[0]) if held.exists else {}
        new: dict[str, list[tuple]] = {}
        for key, row in zip(rows["_key"], zip(*(plain_values(rows[c]) for c in taken), strict=True), strict=True):
            new.setdefault(key, []).append(row)
        out = []
        for key, own in new.items():
            found, states[key] = update(own, states.get(key))
            out += found
        held.update((pickle.dumps(states, pickle.HIGHEST_PROTOCOL),))
        yield pd.DataFrame(out, columns=names, dtype=object).astype(dict.fromkeys(times, "datetime64[us]"))

    # arrays keep nulls as JSON, so that a null key differs from every text
    key = F.to_json(F.array(*[F.col(k).cast("string") for k in keys]))
    grouped = stream.withColumn("_key", key).withColumn("_group", F.pmod(F.xxhash64("_key"), F.lit(groups)))
    return grouped.groupBy("_group").applyInPandasWithState(run, output, "states binary", "append", GroupStateTimeout.NoTimeout)


def land_in_order(records: DataFrame, path: str, order: list[str], records_per_file: int) -> str:
    """Write records as files that a stream takes in the order of the records.

    The records are spread over tasks by ranges, so a file holds consecutive records, about
    ``records_per_file`` whatever the settings of the session.  Streams take
    files by modification time; the files get times in their own order, a millisecond apart.  The file
    system has to keep such times, as local and HDFS folders do.
    """
    spark = records.sparkSession
    ranges = records.repartitionByRange(records.count() // records_per_file + 1, *order)
    ranges.sortWithinPartitions(*order).write.option("maxRecordsPerFile", str(records_per_file)).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [f.getPath() for f in system.listStatus(folder)]
    numbered = sorted((tuple(map(int, re.findall(r"^part-(\d+)-.*-c(\d+)\.", f.getName())[0])), i)
                      for i, f in enumerate(files) if f.getName().startswith("part-"))
    first = int(time.time() * 1000) - len(numbered)
    for place, (_, i) in enumerate(numbered):
        system.setTimes(files[i], first + place, -1)
    times = [f.getModificationTime() for f in sorted(system.listStatus(folder), key=lambda f: f.getModificationTime())
             if f.getPath().getName().startswith("part-")]
    if len(set(times)) < len(numbered):
        raise OSError(f"{path} does not keep modification times, which order the stream")
    return path
