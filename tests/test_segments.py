"""Segments of users by taste, against their laws."""

import numpy as np

from halfstar.plans import jobs
from halfstar.plans.segments import taste_segments
from halfstar.session import TableStore
from halfstar.sources.tables import Archive

from .conftest import tables


def _tastes(archive):
    """Each user's genre shares, from plain loops over all rows."""
    words = {m["item_id"]: {w for w in m["genres"].split("|") if w} for m in archive.movies().collect()}
    order = {w: i for i, w in enumerate(sorted(set().union(*words.values())))}
    counts = {}
    for r in archive.ratings().where("rating is not null").collect():
        for w in words.get(r["item_id"], ()):
            counts.setdefault(r["user_id"], np.zeros(len(order)))[order[w]] += 1
    return {u: c / c.sum() for u, c in counts.items()}


def test_users_are_in_the_nearest_segment(spark):
    for folder in ("sf0.01", "odd"):
        archive = Archive(spark, tables(folder))
        store = TableStore.fresh(spark, "segments")
        found = jobs.taste_segments(spark, tables(folder), store=store).toPandas().set_index("user_id").sort_index()
        tastes = _tastes(archive)
        assert sorted(tastes) == found.index.tolist()
        x = np.stack([tastes[u] for u in found.index])
        own = found["segment"].to_numpy()
        assert set(own) == set(range(1, 9))
        centres = np.stack([x[own == s].mean(axis=0) for s in range(1, 9)])
        far = np.linalg.norm(x[:, None] - centres, axis=2)
        mine = far[np.arange(len(x)), own - 1]
        assert np.allclose(found["distance"], mine, atol=1e-9)
        assert (far.min(axis=1) < mine - 1e-6).mean() <= 0.01
        sizes = np.bincount(own)[1:]
        assert (np.diff(sizes) <= 0).all()
        stored = store.read("segments").toPandas()
        assert stored.groupby("segment")["n_users"].first().tolist() == sizes.tolist()
        assert np.allclose(stored.sort_values(["segment", "genre"])["share"], centres.ravel(), atol=1e-9)


def test_order_and_partitions_change_nothing(spark):
    archive = Archive(spark, tables("odd"))
    first, _ = taste_segments(archive.ratings(), archive.movies(), seed=3)
    again, _ = taste_segments(archive.ratings().repartition(13).orderBy("ts"), archive.movies().repartition(3), seed=3)
    assert sorted(first.collect()) == sorted(again.collect())


def test_fewer_tastes_than_segments(spark):
    movies = spark.createDataFrame([(1, "A|B"), (2, "B||B"), (3, "|")], "item_id long, genres string")
    ratings = spark.createDataFrame([(1, 1, 4.0), (2, 2, 4.0), (3, 2, 1.0), (4, 3, 1.0), (5, 9, 1.0), (6, 1, None)],
                                    "user_id long, item_id long, rating double")
    members, centres = taste_segments(ratings, movies)
    assert sorted(tuple(r) for r in members.collect()) == [(1, 2, 0.0), (2, 1, 0.0), (3, 1, 0.0)]
    assert centres.where("segment = 2").select("genre", "share").collect() == [("A", 0.5), ("B", 0.5)]
    assert taste_segments(ratings.limit(0), movies)[0].isEmpty()
