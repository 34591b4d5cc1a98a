"""Approximate nearest neighbours with balanced posting lists.

Centroids of a sample split the vectors into lists of similar length.  A vector at the
border of two lists is kept in both.  The centroids form a graph in memory, which is
walked from neighbour to neighbour.  A query goes to all lists up to a ratio of the
distance of the closest one.  The ratio is measured on the sample: it is the one that
finds enough of the true neighbours there, so vectors without clusters get more lists.
Lists that queries ask together share a tile, which is searched once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.common import stored, workers_ready
from streamtables.llm.vectors import best, matrix, search_tiles, spread, usable

SAMPLE_ROWS = 160_000
SAMPLE_BYTES = 64 << 20
LIST_ROWS = 400  # wanted length of a list
CENTROIDS = 16_384  # beyond this number lists grow with the table
TILE_ROWS = 8192  # a longer list is split
COPIES, NEAR = 2, 1.05  # a border vector is kept in so many lists, up to this ratio of the smallest distance
FOUND = 0.97  # share of the true neighbours in the sample whose lists a query has to reach
BEAM = 48  # centroids that a walk keeps in view at first
PASSES = 3  # in which centroids move to the middle of their points


@dataclass
class CentroidGraph:
    """Centroids, the neighbours of each in the graph, where walks begin, and the largest norm of a vector."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    norm: float


def lifted(x: np.ndarray, norm: float, query: bool) -> np.ndarray:
    """One more component, with which the nearest vector is the one with the largest inner product."""
    own = np.sqrt((x * x).sum(axis=1))
    if query:
        return np.c_[x / np.maximum(own, 1e-300)[:, None], np.zeros(len(x))]
    return np.c_[x / norm, np.sqrt(np.maximum(0, 1 - (own / norm) ** 2))]


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T))


def smallest(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the ``n`` smallest of each row, or all if there are fewer, in order."""
    n = min(n, values.shape[1])
    at = np.argpartition(values, n - 1, axis=1)[:, :n]
    at = np.take_along_axis(at, np.argsort(np.take_along_axis(values, at, axis=1), axis=1, kind="stable"), axis=1)
    return at, np.take_along_axis(values, at, axis=1)


def balanced_centroids(x: np.ndarray, size: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Split the points in two around the middle of the line between two centres until at most ``size`` are together."""
    if len(x) <= size:
        return [x.mean(axis=0)]
    a, b = x[rng.choice(len(x), 2, replace=False)]
    for _ in range(6):
        side = x @ (a - b)
        upper = side >= np.median(side)
        if upper.all():
            break
        a, b = x[upper].mean(axis=0), x[~upper].mean(axis=0)
    if upper.all() or not upper.any():  # all points are alike; the list is split by id later on
        return [x.mean(axis=0)]
    return balanced_centroids(x[upper], size, rng) + balanced_centroids(x[~upper], size, rng)


def build_graph(sample: np.ndarray, norm: float, lists: int, degree: int = 24) -> CentroidGraph:
    """Centroids of the sample, each linked with its nearest ones and a few random ones."""
    rng = np.random.default_rng(3)
    points = lifted(sample, norm, query=False)
    centroids = np.stack(balanced_centroids(points, max(1, -(-len(points) // lists)), rng))
    n = len(centroids)
    unit = lambda x: x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)  # a centroid inside the sphere of the points would be near to all of them
    centroids = unit(centroids)
    for _ in range(PASSES):  # the halves cut through clusters; centroids move to the middle of the points next to them
        own = np.concatenate([distances(points[i : i + 2048], centroids).argmin(axis=1) for i in range(0, len(points), 2048)])
        order = np.argsort(own, kind="stable")
        held, first = np.unique(own[order], return_index=True)
        centroids[held] = unit(np.add.reduceat(points[order], first))
    near = np.concatenate([smallest(distances(centroids[i : i + 512], centroids), degree + 1)[0][:, 1:] for i in range(0, n, 512)])
    links = np.c_[near, rng.integers(0, n, (n, 4))]
    return CentroidGraph(centroids, links, rng.choice(n, min(n, BEAM), replace=False), norm)


def walk(graph: CentroidGraph, points: np.ndarray, ratio: float = 0.0) -> np.ndarray:
    """Distances of each point from the centroids met on its walk; infinite for all others.

    A walk opens the nearest centroids met so far.  It ends when the nearest ``BEAM`` are
    open, and goes on with more while all of those are within ``ratio`` of the smallest distance.
    """
    count = len(graph.centroids)
    reached, opened = np.full((len(points), count), np.inf), np.zeros((len(points), count), bool)
    reached[:, graph.entries] = distances(points, graph.centroids[graph.entries])
    rows, width = np.arange(len(points)), min(BEAM, count)
    while len(rows):
        left = rows
        while len(left):
            beam, far = smallest(reached[left], width)
            far[opened[left[:, None], beam]] = np.inf
            step, far = smallest(far, max(4, min(width // 8, 1200 // len(left))))
            going = np.isfinite(far[:, 0])
            left, at = left[going], np.take_along_axis(beam, step, axis=1)[going]
            opened[left[:, None], at] = True
            new = graph.links[at].reshape(len(left), at.shape[1] * graph.links.shape[1])
            gap = graph.centroids[new] - points[left][:, None]
            reached[left[:, None], new] = np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))
        far = smallest(reached[rows], width)[1]
        rows = rows[far[:, -1] <= np.maximum(far[:, 0], 1e-6) * ratio] if width < count else rows[:0]
        width = min(4 * width, count)
    return reached


def own_lists(graph: CentroidGraph, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, list): the closest list of each stored vector, and others for vectors at a border."""
    lists, far = smallest(walk(graph, points), COPIES)
    keep = far <= np.maximum(far[:, :1], 1e-6) * NEAR
    keep[:, 0] = True
    row, place = np.nonzero(keep)
    return row, lists[row, place]


def asked_lists(graph: CentroidGraph, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, list): all lists within ``ratio`` of the smallest distance of each query."""
    far = walk(graph, points, ratio)
    return np.nonzero(far <= np.maximum(far.min(axis=1, keepdims=True), 1e-6) * ratio)


def needed_ratio(graph: CentroidGraph, sample: np.ndarray, k: int, queries: int = 512) -> float:
    """The ratio at which queries from the sample reach ``FOUND`` of their ``k`` nearest vectors in it."""
    chosen, needed = np.random.default_rng(5).permutation(len(sample))[:queries], [np.ones(1)]
    for i in range(0, len(chosen), 64):
        own = chosen[i : i + 64]
        scores = -sample[own] @ sample.T
        scores[np.arange(len(own)), own] = np.inf
        near, score = smallest(scores, k)
        query, place = np.nonzero(np.isfinite(score))
        far = distances(lifted(sample[own], graph.norm, query=True), graph.centroids)
        far = np.maximum(far, 1e-6) / np.maximum(far.min(axis=1, keepdims=True), 1e-6)
        row, held = own_lists(graph, lifted(sample[near[query, place]], graph.norm, query=False))
        least = np.full(len(query), np.inf)
        np.minimum.at(least, row, far[query[row], held])
        needed.append(least)
    return float(np.quantile(np.concatenate(needed), FOUND)) * (1 + 1e-9)


def asked_together(graph: CentroidGraph, sample: np.ndarray, ratio: float, queries: int = 256) -> int:
    """How many lists a query asks, in the middle of some queries from the sample."""
    chosen = lifted(sample[np.random.default_rng(7).permutation(len(sample))[:queries]], graph.norm, query=True)
    counts = [np.bincount(asked_lists(graph, chosen[i : i + 64], ratio)[0]) for i in range(0, len(chosen), 64)]
    return max(1, int(np.median(np.concatenate(counts))))


def shared_tiles(sizes: np.ndarray, together: int) -> np.ndarray:
    """The tile of each list: up to ``together`` neighbouring lists with at most ``TILE_ROWS`` vectors, or one longer list."""
    tiles, tile, held, lists = np.zeros(len(sizes), np.int64), 0, 0, 0
    for i, size in enumerate(sizes.tolist()):
        if lists == together or lists and held + size > TILE_ROWS:
            tile, held, lists = tile + 1, 0, 0
        tiles[i], held, lists = tile, held + size, lists + 1
    return tiles


def with_lists(rows: DataFrame, source, ratio: float | None = None, tiles: np.ndarray | None = None) -> DataFrame:
    """(list, id, v): stored vectors in their lists or, with a ``ratio``, queries in all lists that they ask.

    With ``tiles``, the tile of each list, ``list`` is a tile, to which a query goes once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = source.value
        size = max(8, min(256, (1 << 20) // len(graph.centroids)))
        for whole in batches:
            for k in range(0, whole.num_rows, size):
                batch = whole.slice(k, size)
                points = lifted(matrix(batch.column("v")), graph.norm, query=ratio is not None)
                row, lists = own_lists(graph, points) if ratio is None else asked_lists(graph, points, ratio)
                if tiles is not None:
                    row, lists = np.unique(np.stack([row, tiles[lists]]), axis=1)
                for i in range(0, len(row), 10_000):
                    own = pa.array(row[i : i + 10_000])
                    yield pa.RecordBatch.from_arrays([pa.array(lists[i : i + 10_000].astype(np.int64)), batch.column("id").take(own), batch.column("v").take(own)],
                                                     names=["list", "id", "v"])

    return rows.select("id", "v").mapInArrow(run, "list long, id long, v array<double>")


def nearest_in_tile(k: int):
    """A tile search for the ``k`` largest inner products, never with the query's own id."""

    def search(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray):
        scores = queries @ vectors.T
        scores[asked[:, None] == ids] = -np.inf
        n = min(k, len(ids))
        least = np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n]
        out = []
        for i, query in enumerate(queries):
            # equal vectors get equal scores only if each is summed in the same way
            left = np.flatnonzero((scores[i] >= least[i] - 1e-9 * (1 + abs(least[i]))) & np.isfinite(scores[i]) if np.isfinite(least[i]) else np.isfinite(scores[i]))
            score = (vectors[left] * query).sum(axis=1)
            top = np.argsort(-score, kind="stable")[:k]
            out.append((np.full(len(top), i), left[top], score[top]))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    return search


def nearest(vectors: DataFrame, is_query, k: int, key: str, vector: str) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` largest inner products of each query row with all other rows.

    The lists are laid out from a sample of at most about ``SAMPLE_ROWS`` vectors and ``SAMPLE_BYTES``; every vector is stored and
    can be found.  Scores are exact, ties go to the smaller id.  Rows with the query's own
    id are no candidates and repeated rows count once.  Vectors that are null, zero or hold
    null or non-finite values take no part.
    """
    spark = workers_ready(vectors)
    rows = usable(vectors, key, vector).where("exists(v, x -> x != 0)")
    size = rows.agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).alias("norm"), F.max(F.size("v")).alias("width")).first()
    if not size.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    wanted = max(1, min(SAMPLE_ROWS, SAMPLE_BYTES // (8 * size.width)))
    share = int(min(1.0, wanted / size.n) * (1 << 31))
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 31)) <= share).select("v").limit(2 * wanted).toArrow()
    points = matrix(sample.column("v").combine_chunks()) if sample.num_rows else np.array([rows.first().v])
    made = build_graph(points, size.norm, min(CENTROIDS, -(-size.n // LIST_ROWS)))
    ratio = needed_ratio(made, points, max(1, -(-k * len(points) // size.n)))
    graph = spark.sparkContext.broadcast(made)
    placed = stored(with_lists(rows, graph), "posting-lists")
    counts = placed.groupBy("list").count().toArrow()  # at most a row for each centroid
    sizes = np.zeros(len(made.centroids), np.int64)
    sizes[counts.column("list").to_numpy()] = counts.column("count").to_numpy()
    shared = shared_tiles(sizes, asked_together(made, points, ratio))
    parts = np.maximum(1, -(-np.bincount(shared, sizes).astype(np.int64) // TILE_ROWS))
    lists = spark.createDataFrame(pa.table({"list": np.arange(len(shared)), "of": shared, "parts": parts[shared]}))
    tiles = spark.createDataFrame(pa.table({"of": np.arange(len(parts)), "parts": parts}))
    tile = lambda part: (F.col("of") * (1 << 32) + part).alias("tile")
    held = placed.join(F.broadcast(lists), "list").select(tile(spread("id", F.col("parts"))), "id", "v")
    queries = rows.where(is_query(F.col("id"))).groupBy("id").agg(F.min("v").alias("v"))
    asked = with_lists(queries, graph, ratio, shared).withColumnRenamed("list", "of").join(F.broadcast(tiles), "of")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(tile(F.col("part")), "id", "v")
    found = search_tiles(held, asked, nearest_in_tile(k), "double")
    return best(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, lambda i: i % 20 == 0, 20, "vec_id", "embedding")
