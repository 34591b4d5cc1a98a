"""Exact search for the largest inner products by bounds from segment statistics.

Vectors are cut into segments, few long ones first and shorter ones next.  The means and
deviations of the segments bound the distance of two vectors from below, and with their
norms the inner product from above.  Only vectors whose bounds reach the scores found so
far go on to the next resolution, and the last survivors are compared in full.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.common import workers_ready
from streamtables.llm.vectors import best, search_tiles, spread, usable

LEVELS = (4, 16)
TILE_ROWS = 16_384


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, each times the root of the segment's length.

    For two rows the distance of these statistics is at most the distance of the rows, and
    their inner product is at least that of the rows.
    """
    out = []
    for part in np.array_split(x, min(segments, x.shape[1]), axis=1):
        root = math.sqrt(part.shape[1])
        out += [part.mean(axis=1) * root, part.std(axis=1) * root]
    return np.stack(out, axis=1)


def largest_products(k: int):
    """A tile search for the ``k`` largest inner products of whole-numbered vectors, never with the query's own id."""
    cached: dict = {}

    def search(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray):
        if cached.get("of") is not vectors:
            cached.update(of=vectors, levels=[segment_statistics(vectors, s) for s in LEVELS], norm=np.sqrt((vectors * vectors).sum(axis=1).max(initial=0)))
        coarse, fine = cached["levels"]
        q_coarse, q_fine = (segment_statistics(queries, s) for s in LEVELS)
        out = []
        for i, query in enumerate(queries):
            slack = 1e-9 * (1 + cached["norm"] * math.sqrt(float(query @ query)))  # rounding of the bounds
            bound = coarse @ q_coarse[i]
            other = ids != asked[i]
            bound[~other] = -np.inf
            n = min(k, int(other.sum()))
            if not n:
                continue
            # the scores of the most promising vectors are what others have to reach
            first = np.argpartition(bound, -n)[-n:]
            reach = (vectors[first] @ query).min() - slack
            left = np.flatnonzero(bound >= reach)
            left = left[fine[left] @ q_fine[i] >= reach]
            score = np.rint(vectors[left] @ query).astype(np.int64)
            top = np.argsort(-score, kind="stable")[:n]
            out.append((np.full(n, i), left[top], score[top]))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 3

    return search


def top_products(vectors: DataFrame, is_query, k: int, key: str, vector: str, scale: float = 256, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its ``k`` largest inner products with all other rows.

    Components x count as floor(scale * x), and scores are exact whole numbers up to 2**53.
    Ties go to the smaller id.  Rows with the query's own id are no candidates; repeated
    rows count once.  Vectors that are null or hold null or non-finite values take no part.
    """
    workers_ready(vectors)
    rows = usable(vectors, key, vector).withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    tiles = max(1, -(-vectors.count() // tile_rows))
    queries = rows.where(is_query(F.col("id"))).groupBy("id").agg(F.min("v").alias("v"))
    queries = queries.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)).cast("array<long>")))
    found = search_tiles(rows.withColumn("tile", spread("id", tiles)), queries, largest_products(k), "long")
    return best(found, k)


def top_products_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector, exact on components in steps of 1/256."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_products(vectors, lambda i: i % 50 == 0, 5, "vec_id", "embedding")
