"""Neighbours found by the index against a comparison with every vector."""

import numpy as np

from outbreak_lens.llm import permutation_index
from outbreak_lens.llm.permutation_index import nearest_neighbours


def exact(vectors, query, k):
    scores = sorted((-float(np.dot(v, vectors[query])), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scores[:k]]


def test_recall_on_shapeless_vectors(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK_VECTORS", 2500)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 150)
    rng = np.random.default_rng(3)
    data = rng.normal(size=(6000, 64))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    data = data.astype(np.float32)
    data[77] *= 50
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    by_query = {}
    for row in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert len(by_query) == 300 and all(len(v) == 20 for v in by_query.values())
    vectors = dict(enumerate(data.astype(np.float64)))
    hits = [len({i for i, _ in exact(vectors, q, 20)} & {i for i, _ in got}) / 20 for q, got in by_query.items()]
    assert np.mean(hits) >= 0.93
    for q, got in by_query.items():
        assert all(abs(s - vectors[q] @ vectors[i]) < 1e-9 for i, s in got) and got == sorted(got, key=lambda x: (-x[1], x[0]))


def test_recall_on_vectors_of_mixed_length(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(4000, 64))
    data *= np.exp(rng.normal(size=(4000, 1)) / 2) / np.linalg.norm(data, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    by_query = {}
    for row in nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        by_query.setdefault(row.query_id, set()).add(row.vec_id)
    scores = data @ data.T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(got & set(np.argsort(-scores[q])[:20].tolist())) / 20 for q, got in by_query.items()]
    assert len(by_query) == 200 and np.mean(hits) >= 0.95


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [0.5, 2.0]), (9, [1.0]), (10, []), (None, [1.0, 1.0]), (2, [1.0, 0.0]), (20, [0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    got = nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 8, 0.5)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).collect() == []


def test_the_least_of_different_vectors_with_one_id_counts(spark):
    rows = [(0, [1.0, 1.0]), (1, [3.0, 0.0]), (1, [2.0, 9.0]), (1, [2.0, 5.0]), (2, [4.0, 0.0])]
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, "vec_id long, embedding array<double>").repartition(3)
        got = nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in got] == [(1, 7.0), (2, 4.0)]
