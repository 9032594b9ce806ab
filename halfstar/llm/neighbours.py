"""Approximate nearest neighbours with robust-pruned graphs.

Vectors are dealt into shards of up to 32,768.  Each shard gets a directed
graph: a greedy search for a new vector proposes neighbours, and pruning keeps
one only if no kept neighbour is clearly closer to it, so that edges point in
different directions.  A query runs a beam search in every shard, and the best
finds of all shards are ranked by their exact cosine.  Each shard goes to one
task, and the queries stream past it.  Some of them are compared with the whole
shard too; if the search missed too much for them, its beam is widened.

Equal vectors take one place in a graph, which lists their smallest ids; that
is all that a result can need of them.

Results for odd input: vectors that are null, empty, zero, or hold a null or
non-finite component take no part, and neither do rows without an id.  Vectors
only meet others of their length.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.session import materialize

# Bounds of a shard: building its graph takes a task about half a minute, and its components take 128 MB.
SHARD_VECTORS = 1 << 15
SHARD_COMPONENTS = 1 << 24
DEGREE = 24
# Finds that a search keeps while it builds a graph, and while it answers a query.
BEAM = 64
QUERY_BEAM = 384
# A search starts from the nearest ``STARTS`` of the first ``ENTRIES`` vectors and those that no edge leads to.
ENTRIES = 512
STARTS = 8
# Finds whose neighbours a search looks up at once.
STEP = 4
# Share of the nearest vectors that a search must find for the ``CHECKED`` queries of a batch that are checked.
RECALL = 0.95
CHECKED = 32
# How much closer to a kept neighbour a candidate must be to be left out.
SLACK = 1.2
NEAREST = 5
_BATCH = 256
_NO_ID = np.iinfo(np.int64).min


class NeighbourGraph:
    """Unit vectors and, for each, the places of up to ``DEGREE`` neighbours (-1: none)."""

    def __init__(self, unit: np.ndarray, edges: np.ndarray | None = None):
        self.unit = unit
        self.edges = edges
        if edges is None:
            self._build()
        led_to = np.zeros(len(unit) + 1, dtype=bool)  # the last place is for -1
        led_to[self.edges] = True
        led_to[:ENTRIES] = False
        self.entries = np.flatnonzero(~led_to[:-1])

    def _distance(self, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        """1 - cosine between each row's vector and the vectors at places ``to``; infinite for -1."""
        return np.where(to < 0, np.inf, 1 - np.einsum("bd,bmd->bm", rows, self.unit[to]))

    def search(self, rows: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the nearest finds for each row, nearest first, padded with -1."""
        n = len(rows)
        every = np.arange(n)[:, None]
        place = np.full((n, beam), -1)
        near = np.argsort(-(rows @ self.unit[self.entries].T), axis=1, kind="stable")[:, :STARTS]
        place[:, :near.shape[1]] = self.entries[near]
        far = self._distance(rows, place)
        done = place < 0
        seen = np.zeros((n, len(self.unit) + 1), dtype=bool)  # the last column is for -1
        seen[every, place] = True
        seen[:, -1] = True
        while not done.all():
            at = np.argsort(done, axis=1, kind="stable")[:, :STEP]
            near = np.where(done[every, at][:, :, None], -1, self.edges[place[every, at]]).reshape(n, -1)
            done[every, at] = True
            near = np.where(seen[every, near], -1, near)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            seen[every, near] = True
            place, far, done = (np.concatenate(x, axis=1) for x in (
                (place, near), (far, self._distance(rows, near)), (done, near < 0)))
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            place, far, done = (np.take_along_axis(x, best, axis=1) for x in (place, far, done))
        return place, far

    def _pruned(self, own: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` neighbours for the vectors ``own`` from the candidates ``place``."""
        place = np.where(place == own[:, None], -1, np.sort(place, axis=1))
        place[:, 1:][place[:, 1:] == place[:, :-1]] = -1
        far = self._distance(self.unit[own], place)
        order = np.argsort(far, axis=1, kind="stable")[:, :2 * BEAM]
        place, far = np.take_along_axis(place, order, axis=1), np.take_along_axis(far, order, axis=1)
        vectors = self.unit[place]
        between = 1 - vectors @ vectors.transpose(0, 2, 1)
        kept = np.full((len(own), DEGREE), -1)
        every = np.arange(len(own))
        for k in range(DEGREE):
            at = far.argmin(axis=1)
            alive = np.isfinite(far[every, at])
            if not alive.any():
                break
            kept[alive, k] = place[every, at][alive]
            far = np.where(SLACK * between[every, at] <= far, np.inf, far)
            far[every, at] = np.inf
        return kept

    def _build(self) -> None:
        n = len(self.unit)
        self.edges = np.full((n, DEGREE), -1)
        start = 1
        while start < n:
            new = np.arange(start, min(n, start + min(start, _BATCH)))
            self.entries = np.arange(min(start, ENTRIES))
            found, _ = self.search(self.unit[new])
            self.edges[new] = self._pruned(new, found)
            # The new vectors' neighbours point back, and are pruned again.
            source, column = np.nonzero(self.edges[new] >= 0)
            target = self.edges[new][source, column]
            order = np.argsort(target, kind="stable")
            target, source = target[order], new[source[order]]
            touched, first, count = np.unique(target, return_index=True, return_counts=True)
            for some in range(0, len(touched), _BATCH):
                t, f, c = touched[some:some + _BATCH], first[some:some + _BATCH], count[some:some + _BATCH]
                back = np.full((len(t), c.max()), -1)
                step = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)
                back[np.repeat(np.arange(len(t)), c), step] = source[np.repeat(f, c) + step]
                self.edges[t] = self._pruned(t, np.concatenate([self.edges[t], back], axis=1))
            start = new[-1] + 1


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision: single precision can't tell close neighbours apart."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def graph_index(vectors: DataFrame, *, nearest: int = NEAREST) -> DataFrame:
    """One row for each shard of (vec_id, vector): size, vectors, ids and edges as arrays in bytes.

    All vectors are in the index.  Of equal ones it names the ``nearest`` + 1
    smallest ids; Spark drops the others before it shuffles.
    """
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    places = materialize(vectors.withColumn("n", first).where(F.col("n") <= nearest + 1)
                         .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    size = places.agg(F.count("*").alias("vectors"), F.sum(F.size("vector")).alias("components")).first()
    shards = max(1, -(-size["vectors"] // SHARD_VECTORS), -(-(size["components"] or 0) // SHARD_COMPONENTS))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        # In random order, so that the first vectors, where searches start, are of all kinds.
        shard = shard.sort_values("first").sample(frac=1, random_state=1, ignore_index=True)
        x = np.stack(shard["vector"].to_list()).astype("<f8")
        ids = np.full((len(x), nearest + 1), _NO_ID, dtype="<i8")
        for row, own in zip(ids, shard["ids"]):
            row[:len(own)] = own
        graph = NeighbourGraph(_unit(x))
        return pd.DataFrame({"shard": shard["shard"][:1], "width": x.shape[1], "vectors": [x.tobytes()],
                             "ids": [ids.tobytes()], "edges": [graph.edges.astype("<i4").tobytes()]})

    dealt = places.select("vector", "ids", F.element_at("ids", 1).alias("first"), F.size("vector").alias("width"),
                          F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"))
    return dealt.groupBy("shard", "width").applyInPandas(
        build, "shard int, width int, vectors binary, ids binary, edges binary")


class _Shard:
    """A stored shard, ready for queries."""

    def __init__(self, width: int, vectors: bytes, ids: bytes, edges: bytes):
        self.vectors = np.frombuffer(vectors, "<f8").reshape(-1, width)
        self.ids = np.frombuffer(ids, "<i8").reshape(len(self.vectors), -1)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.graph = NeighbourGraph(_unit(self.vectors), np.frombuffer(edges, "<i4").reshape(len(self.vectors), -1))
        self.beam = 0

    def _wide_enough(self, asked: np.ndarray, nearest: int, beam: int) -> int:
        """The beam, doubled until the search finds enough of the nearest vectors of all."""
        wanted = min(nearest + 1, len(self.vectors))
        last = np.partition(1 - asked @ self.graph.unit.T, wanted - 1, axis=1)[:, wanted - 1]
        while beam < len(self.vectors):
            far = self.graph.search(asked, beam)[1][:, :wanted]
            if np.mean(far <= last[:, None] + 1e-12) >= RECALL:
                break
            beam *= 2
        return beam

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, nearest: int, beam: int) -> pd.DataFrame:
        """The best ``nearest`` finds of each query by exact cosine."""
        asked = _unit(queries)
        self.beam = self._wide_enough(asked[::-(-len(asked) // CHECKED)], nearest, max(beam, self.beam))
        place = self.graph.search(asked, self.beam)[0][:, :2 * nearest + 1]
        score = (np.einsum("qd,qmd->qm", queries, self.vectors[place])
                 / (np.linalg.norm(queries, axis=1)[:, None] * self.norms[place]))
        query, column = np.nonzero(place >= 0)
        copies = self.ids.shape[1]
        found = pd.DataFrame({"query_id": np.repeat(query_ids[query], copies),
                              "vec_id": self.ids[place[query, column]].ravel(),
                              "score": np.repeat(score[query, column], copies)})
        found = found[(found["vec_id"] != _NO_ID) & (found["vec_id"] != found["query_id"])]
        return (found.sort_values(["score", "vec_id"], ascending=[False, True])
                .groupby("query_id", sort=False).head(nearest))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, nearest: int = NEAREST,
                       beam: int = QUERY_BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``nearest`` finds for every query, itself left out.

    ``vectors`` and ``queries`` have vec_id and embedding.  A task reads a shard
    and then, a batch at a time, all queries of its vectors' length.  A wider
    ``beam`` finds more of the nearest vectors and takes longer.
    """
    def usable(table):
        return (table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = None
        for batch in batches:
            # A shard comes before its queries, so each stretch of queries belongs to the last shard read.
            stored = batch["edges"].notna().to_numpy()
            for _, part in batch.groupby(np.cumsum(stored), sort=True):
                first = part.iloc[0]
                if first["edges"] is not None:
                    shard = _Shard(first["width"], first["vectors"], first["ids"], first["edges"])
                    part = part.iloc[1:]
                for at in range(0, len(part), _BATCH):
                    some = part.iloc[at:at + _BATCH]
                    yield shard.nearest(some["vec_id"].to_numpy(dtype=np.int64), np.stack(some["vector"].to_list()),
                                        nearest, beam)

    index = materialize(graph_index(usable(vectors), nearest=nearest))
    shards = index.select("shard", "width")
    asked = usable(queries).withColumn("width", F.size("vector")).join(shards, "width")
    # An id of 0, not null, keeps the column a whole number in pandas.
    rows = index.withColumn("vec_id", F.lit(0).cast("long")).unionByName(asked, allowMissingColumns=True)
    found = (rows.repartition(max(1, shards.count()), "shard", "width")
             .sortWithinPartitions("shard", "width", F.col("edges").isNull(), "vec_id")
             .mapInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.distinct().withColumn("rank", rank).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
