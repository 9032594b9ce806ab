"""Graph search against brute force."""

import numpy as np
import pytest

from halfstar.llm import neighbours
from halfstar.llm.neighbours import NeighbourGraph, nearest_neighbours


@pytest.mark.parametrize("shard", [700, neighbours.SHARD_VECTORS])
def test_recall_and_odd_vectors(spark, monkeypatch, shard):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", shard)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 16)).astype(np.float32).astype(float)
    x[100:130] = x[99]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] * 16), (None, x[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    queries = range(0, 3000, 50)
    for q in queries:
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(len(x)), -score))[:5]
        own = found[found["query_id"] == q].sort_values("rank")
        assert len(own) == 5 and np.allclose(own["score"], (unit @ unit[q])[own["vec_id"]])
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 5 * len(queries)
    assert found[found["query_id"] == 100].sort_values("rank")["vec_id"].tolist() == [99, 101, 102, 103, 104]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_large_graph_of_separate_clusters():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(12_000, 32)) + 4 * rng.normal(size=(60, 32))[rng.integers(0, 60, 12_000)]
    unit = neighbours._unit(x)
    asked = unit[::100]
    found = NeighbourGraph(unit).search(asked)[0][:, :5]
    best = np.argsort(-(asked @ unit.T), axis=1)[:, :5]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(found, best)]) >= 0.9 * 5


def test_lengths_and_large_ids(spark):
    big = 2**60 + 1
    rows = [(big, [1.0, 0.0]), (big + 1, [1.0, 0.1]), (big + 2, [0.0, 1.0]), (5, [1.0, 0.0, 0.0]), (6, [1.0, 1.0, 0.0]), (7, [2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where(f"vec_id in (5, 7, {big})")).select("query_id", "rank", "vec_id").collect()
    assert sorted(map(tuple, found)) == [(5, 1, 6), (big, 1, big + 1), (big, 2, big + 2)]


def test_close_vectors_are_told_apart():
    rng = np.random.default_rng(3)
    unit = neighbours._unit(rng.normal(size=(20, 32))[rng.integers(0, 20, 4000)] + 1e-5 * rng.normal(size=(4000, 32)))
    asked = unit[::40]
    found = NeighbourGraph(unit).search(asked)[0][:, :5]
    best = np.argsort(-(asked @ unit.T), axis=1)[:, :5]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(found, best)]) >= 0.9 * 5


def test_beam_widens_until_enough_is_found():
    x = np.random.default_rng(6).normal(size=(3000, 128)) + 2
    shard = neighbours._Shard(128, x.tobytes(), np.arange(3000, dtype="<i8")[:, None].tobytes(),
                              NeighbourGraph(neighbours._unit(x)).edges.astype("<i4").tobytes())
    asked = np.arange(0, 3000, 30)
    found = shard.nearest(asked, x[asked], 5, 8).groupby("query_id")["vec_id"].agg(set)
    score = shard.graph.unit[asked] @ shard.graph.unit.T
    score[np.arange(len(asked)), asked] = -2
    assert np.mean([len(found[q] & set(np.argsort(-s)[:5])) for q, s in zip(asked, score)]) >= 0.9 * 5
