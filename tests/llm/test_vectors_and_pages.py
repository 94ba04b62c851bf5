"""Vector operators against brute force, and a round trip of pages through archives."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from payflow.llm import vector_dedup, vector_search, warc
from payflow.llm.vector_search import hilbert_keys
from payflow.sources.scratch import Scratch

VECTORS = "vec_id long, embedding array<float>, label int, node string"


def made_up_vectors():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 16)).astype(np.float32)
    points[100:140] = points[0] + 0.05 * rng.normal(size=(40, 16))
    points[200:230] = points[1]
    rows = [(i, p.tolist(), None, "x") for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    return points.astype(float), rows, [(1000 + i, v, 1, None) for i, v in enumerate(odd)]


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_neighbours_match_brute_force(spark):
    points, rows, odd = made_up_vectors()
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 50 == 0, k=5).collect()
    expected = []
    for q in range(0, 400, 50):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        expected += [(q, rank + 1, int(i), distance[i]) for rank, i in enumerate(np.lexsort((np.arange(400), distance))[:5])]
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found)
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert np.allclose([f[3] for f in found], [e[3] for e in expected])


def test_a_group_of_copies_larger_than_the_window_finds_its_members(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 8)
    places = np.arange(4000) / 1000  # along a line, so few blocks hold the neighbours
    places[2000:2150] = 2
    rows = [(i, [float(x), 1.0], None, None) for i, x in enumerate(places)]
    asks = (F.col("vec_id") % 40 == 0) | (F.col("vec_id") == 2149)
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, VECTORS), asks, k=3).collect()
    assert len(found) == 3 * 101
    for query, expected in ((2149, [2000, 2001, 2002]), (2120, [2000, 2001, 2002]), (2000, [2001, 2002, 2003])):
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [(i, 0) for i in expected]


def test_similar_vectors_match_brute_force(spark):
    points, rows, odd = made_up_vectors()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in vector_dedup.similar_vectors(spark.createDataFrame(rows + odd, VECTORS)).collect()}
    assert len(found) == 406 and all(found[i].n_links == 0 and found[i].component_id == i for i in range(1000, 1006))
    links = near.sum(axis=1) - 1
    assert all(found[i].n_links <= links[i] for i in range(400))
    assert sum(found[i].n_links for i in range(400)) >= 0.98 * links.sum()
    assert {found[i].component_id for i in range(200, 230)} == {1} and all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_empty_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert vector_dedup.similar_vectors(empty).count() == 0
    assert vector_search.nearest_neighbours(empty, F.lit(True)).count() == 0


def test_pages_survive_archives(spark):
    pages = [(3, "http://a/", "<p>é</p>"), (1, "http://b/", "<p>é</p>"), (2, None, None), (4, "http://c/\r\nX: y", ""),
             (5, "http://d/", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3), (None, "http://e/", "y"), (6, "", "z" * 100_000)]
    frame = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, record_type string")
    path = Scratch(spark, "archives").new_path()
    warc.write_archives(frame, path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    found = {r.page_id: r for r in captures}
    assert len(captures) == len(pages)
    for page_id, _, html in pages:
        data, response = (html or "").encode(), found[page_id].response
        assert response.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert response.payload_bytes == len(data) and found[page_id].request.record_id and found[page_id].metadata
        first = {3: 1, 4: 2}.get(page_id)
        assert (response.record_type, found[page_id].original_page_id) == (("revisit", first) if first else ("response", None))
        assert response.payload == (None if first else html or "")


def test_small_payloads_are_never_revisits(spark):
    frame = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    path = Scratch(spark, "archives").new_path()
    warc.write_archives(frame, path, min_revisit_bytes=3)
    assert {r.record_type for r in warc.read_records(spark, path).collect()} == {"request", "response", "metadata"}


def test_requests_name_host_and_target(spark):
    urls = ["https://u@shop.example:8443/a b?q=1#top", "http://shop.example?q=2", None, "no address"]
    frame = spark.createDataFrame([(n, url, "x") for n, url in enumerate(urls)], "page_id long, url string, html string")
    path = Scratch(spark, "archives").new_path()
    warc.write_archives(frame, path)
    text = "\r\n".join(r.value for r in spark.read.option("lineSep", "\r\n").text(path).collect())
    assert "GET /a%20b?q=1 HTTP/1.1\r\nHost: shop.example:8443\r\n\r\n" in text
    assert "GET /?q=2 HTTP/1.1\r\nHost: shop.example\r\n\r\n" in text
    assert text.count("GET / HTTP/1.1\r\n\r\n") == 2
