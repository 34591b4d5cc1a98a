"""Vector searches against brute force, and web archives against the pages they were made from."""

import io

import numpy as np
import pytest

from streamtables.llm import neighbours, topk, warc


def vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((600, 24)) * 0.3 + rng.standard_normal((12, 24))[rng.integers(0, 12, 600)]
    x[40:60] = x[0]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [float("nan")] * 24), (902, [None] * 24), (903, [1.0]), (904, []), (3, rows[3][1])]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)


def nearest(x, i, k):
    scores = np.round((x * x[i]).sum(axis=1), 9)
    return [j for j in np.lexsort((np.arange(len(x)), -scores)) if j != i][:k]


def test_exact_products(spark):
    x, df = vectors(spark)
    got = topk.top_products(df, lambda i: i % 50 == 0, 5, "vec_id", "embedding", tile_rows=100).toPandas().sort_values(["query_id", "rank"])
    whole = np.floor(256 * x)
    assert {q: list(g.vec_id) for q, g in got.groupby("query_id")} == {i: nearest(whole, i, 5) for i in range(0, 600, 50)}
    assert topk.top_products(df.limit(0), lambda i: i % 50 == 0, 5, "vec_id", "embedding").count() == 0


def test_recall_of_posting_lists(spark, monkeypatch):
    x, df = vectors(spark)
    monkeypatch.setattr(neighbours, "LIST_ROWS", 40)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 30)
    got = neighbours.nearest(df, lambda i: i % 20 == 0, 10, "vec_id", "embedding").toPandas()
    found = {q: set(g.vec_id) for q, g in got.groupby("query_id")}
    assert np.mean([len(found[i] & set(nearest(x, i, 10))) / 10 for i in range(0, 600, 20)]) >= 0.9
    assert neighbours.nearest(df.limit(0), lambda i: i % 20 == 0, 10, "vec_id", "embedding").count() == 0


def test_lists_asked_together_share_a_tile(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 300)
    assert neighbours.shared_tiles(np.array([100, 100, 100, 1, 0, 900, 5]), 9).tolist() == [0, 0, 0, 1, 1, 2, 3]
    assert neighbours.shared_tiles(np.array([10, 10, 10]), 1).tolist() == [0, 1, 2]
    # without clusters a query asks most lists, and each tile gives its nearest vectors once
    monkeypatch.setattr(neighbours, "LIST_ROWS", 20)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(8).standard_normal((600, 24)))]
    made, search = [], neighbours.search_tiles
    monkeypatch.setattr(neighbours, "search_tiles", lambda *a: made.append(search(*a)) or made[-1])
    neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 20 == 0, 10, "vec_id", "embedding")
    assert 300 <= made[0].count() <= 30 * 10 * 6


def test_archives_give_back_the_pages(spark):
    pages = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, None), (4, "http://a/4\r\nX: y", ""), (5, "u", "é" * 100_000), (2, "http://a/2", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(df)).collect()
    kinds = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in got)
    page = "urn:page:{}".format
    assert kinds == [(page(1), "response", None, 4), (page(2), "revisit", page(1), 4), (page(2), "revisit", page(1), 4),
                     (page(3), "response", None, 0), (page(4), "revisit", page(3), 0), (page(5), "response", None, 200_000)]
    assert next(bytes(r.payload).decode() for r in got if r.record_id == page(5)) == "é" * 100_000
    assert warc.read_archives(warc.write_archives(df.limit(0))).count() == 0


def test_damaged_records_are_errors():
    good = warc.record_bytes("urn:page:1", "u", b"text", warc.digest_of(b"text"), 4, None, "2026-01-01T00:00:00Z")
    assert len(list(warc.members(io.BytesIO(good * 3)))) == 3
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.members(io.BytesIO(good[:-9])))
    data = next(warc.members(io.BytesIO(good)))
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(data.replace(b"text\r\n\r\n", b"test\r\n\r\n"))
