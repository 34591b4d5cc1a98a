"""Comparing query vectors with tiles of a vector table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score {}"
#: ids and vectors of a tile in order of id, then ids and vectors of some queries -> rows of the queries, vector places, scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v): vectors as doubles, without null, empty and non-finite ones.

    If sizes differ, the most frequent size counts and other vectors take no part.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where("id is not null and size(v) > 0 and forall(v, x -> coalesce(abs(x) < double('infinity'), false))")
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return rows.where(F.size("v") == (sizes[0]["size"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of an Arrow column as rows of one array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_tiles(vectors: DataFrame, queries: DataFrame, search: Search, kind: str, rows: int = 512) -> DataFrame:
    """(query_id, vec_id, score) of what ``search`` finds for each query in the tiles it is sent to.

    Both tables have (tile, id, v).  A task holds the vectors of one tile at a time, which
    the caller bounds, while any number of queries passes by.  Of several vectors with one
    id in a tile, one counts.
    """
    both = vectors.select("tile", F.lit(0).alias("kind"), "id", "v").union(queries.select("tile", F.lit(1).alias("kind"), "id", "v"))
    both = both.repartition("tile").sortWithinPartitions("tile", "kind", "id", "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        tile, ready = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles, kinds, ids = (batch.column(c).to_numpy() for c in ("tile", "kind", "id"))
            values = matrix(batch.column("v"))
            cuts = np.flatnonzero((np.diff(tiles) != 0) | (np.diff(kinds) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
                if tiles[a] != tile:
                    tile, held, ready = tiles[a], [], None
                if kinds[a] == 0:
                    held.append((ids[a:b].copy(), values[a:b].copy()))
                    continue
                if ready is None and held:
                    own = np.concatenate([x for x, _ in held])
                    first = np.r_[True, own[1:] != own[:-1]]
                    ready, held = (own[first], np.concatenate([x for _, x in held])[first]), []
                for k in range(a, b, rows) if ready else ():
                    asked = ids[k : min(b, k + rows)]
                    query, place, score = search(*ready, asked, values[k : min(b, k + rows)])
                    yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(ready[0][place]), pa.array(score)], names=["query_id", "vec_id", "score"])

    return both.mapInArrow(run, FOUND.format(kind))


def best(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores of each query, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def spread(key: str | Column, n: int | Column) -> Column:
    """A number from 0 to n - 1 by the hash of the key."""
    return F.pmod(F.xxhash64(key), n if isinstance(n, Column) else F.lit(n)).cast("long")
