"""Hard negatives against a full ranking of every anchor."""

import math

import numpy as np
import pytest

from halfstar.llm import negatives


def mined_by_hand(rows, anchors, window):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    x = np.array([[math.floor(256 * v) for v in r[1]] for r in rows])
    for a in np.flatnonzero(np.isin(ids, anchors)):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in order if labels[i] != labels[a] and window[0] * score[p] <= 100 * score[i] <= window[1] * score[p]]
            for rank, n in enumerate(inside[:3], 1):
                yield tuple(map(int, (ids[a], ids[p], rank, ids[n], score[p], score[n])))


@pytest.mark.parametrize("shard, block", [(1 << 16, 1 << 13), (100, 7)])
def test_negatives_match_a_full_ranking(spark, monkeypatch, shard, block):
    monkeypatch.setattr(negatives, "SHARD_VECTORS", shard)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 20)) + 2 * rng.normal(size=(6, 20))[np.arange(600) % 6]
    x[200:260] = x[199]
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [], 1), (902, [float("nan")] * 20, 1), (903, [None] * 20, 1), (904, [1e9] * 20, 1),
           (None, rows[0][1], 1), (905, rows[0][1], None), (906, [1.0] * 3, 2), rows[5]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, rank int").repartition(4)
    for window in ((50, 95), (10, 90)):
        found = negatives.hard_negatives(table, table.where("vec_id % 50 = 0 or vec_id > 900"), window=window)
        assert sorted(map(tuple, found.collect())) == sorted(mined_by_hand(rows, range(0, 600, 50), window))
    assert negatives.hard_negatives(table.limit(0), table).count() == 0
