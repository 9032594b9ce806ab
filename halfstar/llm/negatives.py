"""Hard negatives for contrastive training, found by a vertical scan of vector components.

An anchor's positives are the rows of its label with the highest scores.  Hard
negatives for a positive are the best rows of other labels whose score lies in
a window below the positive's: close enough to teach something, and not so
close that the label is likely wrong.

Vectors are stored by component.  An anchor reads components in falling order
of its own magnitude there.  After every few, what the others can still add
lies between two sums of the components' smallest and largest values.  Rows
that these bounds rule out leave the candidates, so most components are read
for few rows.  Scores are whole numbers, so the bounds and results are exact.

Vectors are dealt into shards and anchors into blocks, and every block is
searched in every shard.  Only a shard's best few rows for an anchor leave it.

Results for odd input: rows without an id or label take no part, and neither do
vectors that are null, empty, hold a null or non-finite component or one whose
scaled value takes more than 24 bits.  Vectors only meet others of their
length.  Rows with equal ids count as one, that of the smallest label.  Ties go
to the smaller id.  An anchor alone in its label has no result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these percentages of its positive's.
WINDOW = (50, 95)
SHARD_VECTORS = 1 << 16
ANCHOR_BLOCK = 1 << 13
# Components read between two looks at the bounds.
_STEP = 8
_LARGEST = 1 << 23


class VerticalShard:
    """Vectors by component, ordered by label, then id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.low, self.high = columns.min(axis=1).astype(np.int64), columns.max(axis=1).astype(np.int64)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """The rows that ``keep`` leaves, with their scores.

        ``keep`` gets the least and the most that each row's score can be, and
        says which rows stay.  At the end both are the score.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the components from each place on can add, at least and at most.
        least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
        most = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
        score = np.zeros(len(rows), dtype=np.int64)
        for at in range(0, len(order), _STEP):
            for d in order[at:at + _STEP]:
                score += anchor[d] * self.columns[d][rows]
            done = min(at + _STEP, len(order))
            stay = keep(score + least[done], score + most[done])
            rows, score = rows[stay], score[stay]
            if not len(rows):
                break
        return rows, score

    def _first(self, rows, score, count):
        best = np.lexsort((self.ids[rows], -score))[:count]
        return self.ids[rows[best]], score[best]

    def positives(self, own_id: int, label: int, anchor: np.ndarray, count: int):
        """Ids and scores of the best ``count`` other rows of the anchor's label."""
        rows = np.arange(*np.searchsorted(self.labels, [label, label + 1]))

        def keep(least, most):
            if len(least) <= count:
                return np.ones(len(least), dtype=bool)
            return most >= np.partition(least, -count)[-count]

        return self._first(*self.scan(anchor, rows[self.ids[rows] != own_id], keep), count)

    def negatives(self, own_id: int, label: int, anchor: np.ndarray, windows: np.ndarray, count: int):
        """For each (lowest, highest) score, ids and scores of the best ``count`` rows of other labels between them."""
        first, last = np.searchsorted(self.labels, [label, label + 1])
        rows = np.concatenate([np.arange(first), np.arange(last, len(self.ids))])

        def keep(least, most):
            stay = np.zeros(len(least), dtype=bool)
            for low, high in windows:
                sure = least[(least >= low) & (most <= high)]
                if len(sure) > count:
                    low = np.partition(sure, -count)[-count]
                stay |= (most >= low) & (least <= high)
            return stay

        rows, score = self.scan(anchor, rows[self.ids[rows] != own_id], keep)
        for low, high in windows:
            inside = (score >= low) & (score <= high)
            yield self._first(rows[inside], score[inside], count)


def _vertical_index(rows: DataFrame) -> DataFrame:
    """One row for each shard: size and its ids, labels and components as arrays in bytes."""
    shards = -(-rows.count() // SHARD_VECTORS) or 1

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["label", "vec_id"], ignore_index=True)
        columns = np.stack(shard["vector"].to_list()).T.astype("<i4")
        return pd.DataFrame({"shard": shard["shard"][:1], "width": len(columns),
                             "ids": [shard["vec_id"].to_numpy("<i8").tobytes()],
                             "labels": [shard["label"].to_numpy("<i8").tobytes()], "columns": [columns.tobytes()]})

    return (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
            .groupBy("shard", "width").applyInPandas(build, "shard int, width int, ids binary, labels binary, columns binary"))


def _in_every_shard(anchors: DataFrame, index: DataFrame, search, schema: str) -> DataFrame:
    """``search`` each block of anchors in each shard; it takes a shard and an anchor's row and yields result rows."""
    blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1
    keys = ["shard", "width", "block"]
    names = [part.split()[0] for part in schema.split(", ")]

    def find(some: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(shard):
            own = shard.iloc[0]
            ids = np.frombuffer(own["ids"], "<i8")
            table = VerticalShard(ids, np.frombuffer(own["labels"], "<i8"), np.frombuffer(own["columns"], "<i4").reshape(-1, len(ids)))
            for row in some.itertuples():
                found += search(table, row)
        return pd.DataFrame(found, columns=names)

    asked = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .join(index.select("shard", "width").toDF("shard", "width"), "width"))
    tables = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return asked.groupBy(keys).cogroup(tables.groupBy(keys)).applyInPandas(find, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, *, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label, ``anchors`` the vec_id of some
    of its rows.  A score is the inner product of two vectors whose components
    are multiplied by ``scale`` and rounded down.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall(F.col("embedding").cast("array<double>"), lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x * scale) < _LARGEST), F.lit(False)))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fits)
            .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("vector")).alias("r"))
            .groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.*").withColumn("width", F.size("vector")))
    rows = materialize(rows)
    index = materialize(_vertical_index(rows))
    asked = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")

    def best_positives(table, row):
        anchor = np.asarray(row.vector, dtype=np.int64)
        ids, scores = table.positives(row.vec_id, row.label, anchor, positives)
        return [(row.vec_id, i, s) for i, s in zip(ids.tolist(), scores.tolist())]

    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    pairs = materialize(_in_every_shard(asked, index, best_positives, "anchor_id long, positive_id long, positive_score long")
                        .withColumn("place", place).where(F.col("place") <= positives).drop("place"))

    def best_negatives(table, row):
        anchor = np.asarray(row.vector, dtype=np.int64)
        score = np.array([p["positive_score"] for p in row.positives], dtype=np.int64)
        windows = np.column_stack([-(-window[0] * score // 100), window[1] * score // 100])
        for p, (ids, scores) in zip(row.positives, table.negatives(row.vec_id, row.label, anchor, windows, negatives)):
            yield from ((row.vec_id, p["positive_id"], p["positive_score"], i, s) for i, s in zip(ids.tolist(), scores.tolist()))

    found = _in_every_shard(
        asked.join(pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "vec_id"),
        index, best_negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
