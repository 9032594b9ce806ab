"""Segments of users with a similar taste.

A user's taste is the share of each genre word in what they rated.  Segments
come from k-means: users go to the nearest centre, and centres move to the mean
of their users, until nearly all users stay.

Shares are whole numbers of 2^-40, so that sums are exact.  The segments then
don't depend on the order or the partitions of the rows.  A pass over the users
sends a few sums for each batch through the shuffle, and the driver holds only
the centres.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.text import genre_words
from halfstar.operators.relational import broadcast_if_bounded, rated
from halfstar.session import materialize

ONE = 1 << 40
# Distinct tastes among which the first centres are chosen.
FIRST_CHOICE = 2_000
# Share of users that may still be nearer to another centre at the end, and by how much one must be nearer to count.
MAX_RESTLESS = 0.001
NEARER = 1e-7


def genre_shares(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, list[str]]:
    """(user_id, taste) with the share of every genre word as a multiple of 1 / ``ONE``, and the words in order.

    A rating counts once for each word of its movie.  Users without any have no row.
    """
    listed = movies.select("item_id", F.explode(genre_words("genres")).alias("genre")).distinct()
    words = [row["genre"] for row in listed.select("genre").distinct().orderBy("genre").collect()]
    place = F.create_map(*[F.lit(x) for pair in zip(words, range(len(words))) for x in pair]) if words else F.create_map()
    listed = listed.select("item_id", F.element_at(place, F.col("genre")).alias("word")) if words else listed.select(
        "item_id", F.lit(0).alias("word"))
    counts = (rated(ratings).join(broadcast_if_bounded(listed), "item_id").groupBy("user_id", "word").agg(F.count("*").alias("n"))
              .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("n"), F.sum("n").alias("total")))
    share = F.transform(F.sequence(F.lit(0), F.lit(max(len(words), 1) - 1)),
                        lambda w: F.round(F.coalesce(F.try_element_at("n", w), F.lit(0)) / F.col("total") * ONE).cast("long"))
    return counts.select("user_id", share.alias("taste")), words


def _distances(tastes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distance of each taste from each centre, rounded so that equal ones are ties."""
    apart = [np.sqrt(np.square(tastes / ONE - centre).sum(axis=1)) for centre in centres]
    return np.round(np.stack(apart, axis=1), 12)


def _first_centres(users: DataFrame, k: int, seed: int) -> np.ndarray:
    """Up to ``k`` different tastes, each chosen with a chance that grows with its distance from those before."""
    few = (users.select("taste").distinct().orderBy(F.xxhash64(F.lit(seed), "taste"), "taste").limit(FIRST_CHOICE).collect())
    tastes = np.array([row["taste"] for row in few], dtype=np.int64)
    rng = np.random.default_rng(seed)
    chosen = [0]
    while len(chosen) < min(k, len(tastes)):
        gap = np.square(_distances(tastes, tastes[chosen] / ONE).min(axis=1))
        gap[chosen] = 0
        if not gap.any():
            break
        chosen.append(int(rng.choice(len(tastes), p=gap / gap.sum())))
    return tastes[chosen] / ONE


def _moved(users: DataFrame, before: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Users of each centre, their mean tastes, and how many are nearer to another centre than to the one they had."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            tastes = np.stack(batch["taste"].to_list())
            far = _distances(tastes, centres)
            held = _distances(tastes, before).argmin(axis=1)
            own = far.argmin(axis=1)
            restless = far[np.arange(len(own)), held] > far.min(axis=1) + NEARER
            for segment in np.unique(own):
                inside = own == segment
                yield pd.DataFrame({"segment": int(segment), "word": np.arange(tastes.shape[1]), "n": inside.sum(),
                                    "restless": restless[inside].sum(), "total": tastes[inside].sum(axis=0)})

    parts = users.select("taste").mapInPandas(sums, "segment int, word int, n long, restless long, total long")
    rows = parts.groupBy("segment", "word").agg(F.sum("n").alias("n"), F.sum("restless").alias("restless"),
                                                F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    size, mean, restless = np.zeros(len(centres), dtype=np.int64), centres.copy(), 0
    for row in rows:
        size[row["segment"]] = row["n"]
        mean[row["segment"], row["word"]] = float(row["total"]) / row["n"] / ONE
        restless += row["restless"] if row["word"] == 0 else 0
    return size, mean, restless


def _assigned(users: DataFrame, by: np.ndarray, centres: np.ndarray, names: np.ndarray) -> DataFrame:
    """(user_id, segment, distance): the users nearest to each row of ``by``, measured from the row of ``centres``."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                tastes = np.stack(batch["taste"].to_list())
                own = _distances(tastes, by).argmin(axis=1)
                yield pd.DataFrame({"user_id": batch["user_id"], "segment": names[own],
                                    "distance": np.sqrt(np.square(tastes / ONE - centres[own]).sum(axis=1))})

    return users.mapInPandas(assign, "user_id long, segment int, distance double")


def _refilled(users: DataFrame, centres: np.ndarray, empty: np.ndarray) -> np.ndarray | None:
    """``centres`` with the empty ones moved to the tastes farthest from any other; None if no taste is left."""
    full = centres[~empty]
    gap = F.pandas_udf(lambda tastes: pd.Series(_distances(np.stack(tastes.to_list()), full).min(axis=1)), "double")
    far = (users.select("taste").distinct().select("taste", gap("taste").alias("gap")).where("gap > 0")
           .orderBy(F.desc("gap"), "taste").limit(int(empty.sum())).collect())
    if not far:
        return None
    return np.concatenate([full, np.array([row["taste"] for row in far]) / ONE])


def taste_segments(ratings: DataFrame, movies: DataFrame, k: int = 8, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """(user_id, segment, distance) of all users, and (segment, genre, share, n_users) of all segments.

    Segment 1 has the most users.  With fewer than ``k`` different tastes, each
    is a segment of its own.
    """
    shares, words = genre_shares(ratings, movies)
    users = materialize(shares)
    spark = users.sparkSession
    if users.isEmpty():
        return (spark.createDataFrame([], "user_id long, segment int, distance double"),
                spark.createDataFrame([], "segment int, genre string, share double, n_users long"))
    n_users = users.count()
    by = _first_centres(users, k, seed)
    size, centres, _ = _moved(users, by, by)
    while True:
        if len(by) < k or not size.all():
            empty = np.append(size == 0, np.ones(k - len(by), dtype=bool))
            padded = np.concatenate([centres, np.zeros((k - len(by), centres.shape[1]))])
            refilled = _refilled(users, padded, empty)
            if refilled is not None:
                by = refilled
                size, centres, _ = _moved(users, by, by)
                continue
            by, centres, size = by[size > 0], centres[size > 0], size[size > 0]
        next_size, next_centres, restless = _moved(users, by, centres)
        if restless <= MAX_RESTLESS * n_users:
            break
        by, size, centres = centres, next_size, next_centres
    order = np.lexsort([*centres.T[::-1], -size])
    names = np.empty(len(order), dtype=np.int32)
    names[order] = np.arange(1, len(order) + 1)
    table = [(int(names[s]), word, float(centres[s, w]), int(size[s])) for s in order for w, word in enumerate(words)]
    return (_assigned(users, by, centres, names),
            spark.createDataFrame(table, "segment int, genre string, share double, n_users long"))
