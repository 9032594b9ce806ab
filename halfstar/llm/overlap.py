"""Documents with nearly the same word shingles, joined through an R-tree of count vectors.

A document is its set of distinct shingles.  Hashing the shingles into groups
and counting them gives a point.  Two sets share at most the sum of their
coordinates' minima, and two boxes of points at most that of their upper
corners, so the join walks down pairs of tree nodes and leaves those that can't
reach the wanted similarity.  Pairs of points that survive are verified on
their shingles.

The tree's top level is dealt over the cluster.  Linked sets differ in at most
a known number d of shingles.  With d + 1 + s bands of groups, they agree in all
coordinates of s + 1 bands at least.  So they agree in one that is not among
the s bands with the fewest shingles of either, and those are left out: they
look alike in unrelated sets.  Sets that a chain of equal bands connects form a
region, and each region is joined on its own.  A region too large for one task
is cut into blocks, and every pair of blocks is joined.

Of the links inside a set of blocks only so many are returned as connect the
same documents.

Results for odd input: null, empty and blank texts have no shingles and link
with nothing.  A text with fewer words than a shingle has one shingle, all of
its words.  Equal texts belong together.  Rows with equal ids stay, and null is the smallest id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import TEXT_ROWS, exchange_rows, slices
from halfstar.llm.components import components
from halfstar.llm.tokens import shingle_sets
from halfstar.llm.words import mixed
from halfstar.session import materialize

PERCENT = 80
WORDS = 5
# Coordinates of a point in the tree.
GROUPS = 64
# Sizes in a class differ by this much more than those of two linked sets.
CLASS_SLACK = 1.08
# Bands left out for each shingle in which linked sets may differ.
SPARE_BANDS = 0.25
LEAF = 8
# Shingles that a block of a region holds on average.
BLOCK_SHINGLES = 1 << 20
_NO_ID = -(1 << 63)
# Point pairs and shingles that a task compares at a time.
_PAIRS = 1 << 16
_SHINGLES = 1 << 20


def _classes(n: np.ndarray, ratio: float) -> np.ndarray:
    return np.floor(np.log(n) / np.log(ratio) + 1e-9).astype(np.int64)


def _most_different(largest: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles two linked sets of at most ``largest`` can have that the other hasn't."""
    return 2 * largest * (100 - percent) // (100 + percent)


def set_features(texts, words: int, percent: int) -> pd.DataFrame:
    """For each text: n, the size of its set; key, a hash of it; and bands, a hash for each band of each size class."""
    n_all, key_all, bands_all = [], [], []
    ratio = CLASS_SLACK * 100 / percent
    for _, part in slices(texts):
        doc, h = shingle_sets(part, words)
        n = np.bincount(doc, minlength=len(part))
        n_all.append(n)
        sums = np.cumsum(np.append(np.uint64(0), mixed(h ^ np.uint64(0x5BD1E995))), dtype=np.uint64)
        ends = np.cumsum(n)
        key_all.append(mixed(sums[ends] - sums[ends - n]).view(np.int64))
        own = _classes(np.maximum(n, 1), ratio)
        # A larger partner may lie in the next class.
        both = _classes(np.maximum(n * 100 // percent, 1), ratio) > own
        hashes = [[] for _ in part]
        for up in (0, 1):
            chosen = (n > 0) & (both | (up == 0))
            cls = own + up
            differ = _most_different(np.ceil(ratio ** (cls + 1)).astype(np.int64), percent)
            spare = (SPARE_BANDS * differ).astype(np.int64)
            count = np.where(chosen, differ + 1 + spare, 0)
            offset = np.cumsum(count) - count
            inside = chosen[doc]
            # The high bits choose the band, all bits the group.  The sum hashes the band's counts.
            band = ((h[inside] >> np.uint64(32)) * count[doc[inside]].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            total, size = np.zeros(int(count.sum()), dtype=np.uint64), np.zeros(int(count.sum()), dtype=np.int64)
            at = offset[doc[inside]] + band
            # Shingles come in order of their hash, so each band's are together.
            new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, np.int64)
            if len(new):
                total[at[new]] = np.add.reduceat(mixed(h[inside]), new)
                size[at[new]] = np.diff(new, append=len(at))
            owner = np.repeat(np.arange(len(part)), count)
            place = np.arange(len(total)) - offset[owner]
            salt = (cls[owner] << 32 | place).astype(np.uint64)
            total = mixed(total + mixed(salt + np.uint64(1))).view(np.int64)
            # The fullest bands last, in an order that sets with equal bands share.
            total = total[np.lexsort((place, size, owner))]
            for i in np.flatnonzero(chosen):
                hashes[i].append(total[offset[i] + spare[i]:offset[i] + count[i]])
        bands_all += [np.concatenate(x) if x else np.zeros(0, np.int64) for x in hashes]
    return pd.DataFrame({"n": np.concatenate([*n_all, np.zeros(0, np.int64)]),
                         "key": np.concatenate([*key_all, np.zeros(0, np.int64)]), "bands": pd.Series(bands_all, dtype=object)})


class _Sets:
    """Shingle sets end to end, each with its region, and their points."""

    def __init__(self, region: np.ndarray, side: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, percent: int):
        self.region, self.side, self.sizes, self.percent = region, side, sizes, percent
        self.begins = np.cumsum(sizes) - sizes
        self.ids = np.unique(shingles, return_inverse=True)[1]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        group = (mixed(shingles) >> np.uint64(58)).astype(np.int64)
        self.points = np.bincount(owner * GROUPS + group, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS).astype(np.int32)
        self.mark = np.zeros(len(shingles) + 1, dtype=bool)
        self.label = np.arange(len(sizes))

    def near(self, shared, size_a, size_b):
        """Whether sets of these sizes with so many shared shingles are similar enough."""
        return (100 + self.percent) * shared >= self.percent * (size_a + size_b)

    def links(self) -> np.ndarray:
        """Pairs of sets that connect the same sets as all links; with two sides, links within one may be missing."""
        order, nodes = self._tree()
        found = []
        # Pairs of nodes of one level, the last one first; a node pairs with itself, too.
        roots = np.arange(len(nodes[0]) - 1)
        stack = [(0, roots, roots)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > _PAIRS // LEAF ** 2:
                half = len(a) // 2
                stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            a, b = self._overlapping(order, nodes[level], a, b)
            if level + 1 < len(nodes):
                child = np.searchsorted(nodes[level + 1], nodes[level])
                one_a, one_b = child[a + 1] - child[a] == 1, child[b + 1] - child[b] == 1
                a, b = child[a], child[b]
                pairs = [(a, b), (a[~one_b], b[~one_b] + 1), (a[~one_a & (a != b)] + 1, b[~one_a & (a != b)]),
                         (a[~one_a & ~one_b] + 1, b[~one_a & ~one_b] + 1)]
                stack.append((level + 1, *map(np.concatenate, zip(*pairs))))
            elif len(a):
                found += self._verified(*self._point_pairs(order, nodes[level], a, b))
        return np.array(found, dtype=np.int64).reshape(-1, 2)

    def _tree(self):
        """Places by tree order, and each level's node starts, from one node for each region to leaves."""
        order = np.argsort(self.region, kind="stable")
        region = self.region[order]
        starts = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1]]))
        levels = [np.append(starts, len(order))]
        while np.diff(levels[-1]).max(initial=0) > LEAF:
            cuts = levels[-1]
            size = np.diff(cuts)
            points = self.points[order]
            spread = np.maximum.reduceat(points, cuts[:-1]) - np.minimum.reduceat(points, cuts[:-1])
            node = np.repeat(np.arange(len(size)), size)
            value = points[np.arange(len(order)), spread.argmax(axis=1)[node]]
            order = order[np.lexsort((value, node))]
            levels.append(np.union1d(cuts, (cuts[:-1] + (size + 1) // 2)[size > LEAF]))
        return order, levels

    def _overlapping(self, order, cuts, a, b):
        """The node pairs whose boxes allow a link that isn't known yet."""
        used = np.unique(np.concatenate([a, b]))
        size = cuts[used + 1] - cuts[used]
        flat = order[np.repeat(cuts[used] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        begin = np.cumsum(size) - size
        if not len(used):
            return a, b
        most = np.maximum.reduceat(self.points[flat], begin)
        least = np.minimum.reduceat(self.sizes[flat], begin)
        low, high = np.minimum.reduceat(self.label[flat], begin), np.maximum.reduceat(self.label[flat], begin)
        a_, b_ = np.searchsorted(used, a), np.searchsorted(used, b)
        bound = np.minimum(most[a_], most[b_]).sum(axis=1)
        open_ = (low[a_] != high[a_]) | (low[b_] != high[b_]) | (low[a_] != low[b_])
        keep = self.near(bound, least[a_], least[b_]) & open_
        return a[keep], b[keep]

    def _point_pairs(self, order, cuts, a, b):
        """The pairs of points in leaf pairs whose coordinates allow a link."""
        width, count = cuts[b + 1] - cuts[b], (cuts[a + 1] - cuts[a]) * (cuts[b + 1] - cuts[b])
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        width = np.repeat(width, count)
        x, y = np.repeat(cuts[a], count) + step // width, np.repeat(cuts[b], count) + step % width
        distinct = (x < y) | np.repeat(a != b, count)
        x, y = order[x[distinct]], order[y[distinct]]
        wanted = (self.side[x] != self.side[y]) | (self.side[x] == 2)
        x, y = x[wanted], y[wanted]
        near = self.near(np.minimum(self.points[x], self.points[y]).sum(axis=1), self.sizes[x], self.sizes[y])
        return x[near], y[near]

    def _verified(self, x, y) -> list[tuple[int, int]]:
        """Those pairs that are links by their shingles and connect sets that weren't connected."""
        by = np.argsort(x, kind="stable")
        x, y = x[by], y[by]
        found = []
        cuts = np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1], [True]])) if len(x) else [0]
        for i, j in zip(cuts[:-1], cuts[1:]):
            own, others = int(x[i]), y[i:j]
            others = others[self.label[others] != self.label[own]]
            if not len(others):
                continue
            mine = self.ids[self.begins[own]:self.begins[own] + self.sizes[own]]
            self.mark[mine] = True
            ends = np.cumsum(self.sizes[others])
            first = 0
            while first < len(others):
                last = max(first + 1, np.searchsorted(ends, (ends[first - 1] if first else 0) + _SHINGLES, side="right"))
                some = others[first:last]
                size = self.sizes[some]
                begin = np.cumsum(size) - size
                shared = np.add.reduceat(self.mark[self.ids[np.repeat(self.begins[some] - begin, size) + np.arange(size.sum())]],
                                         begin, dtype=np.int64)
                for other in some[self.near(shared, self.sizes[own], size)].tolist():
                    if self.label[other] != self.label[own]:
                        found.append((own, other))
                        self._join(own, other)
                first = last
            self.mark[mine] = False
        return found

    def _join(self, a: int, b: int) -> None:
        low, high = sorted((self.label[a], self.label[b]))
        # Members of a component lie in one region, whose sets are side by side.
        first, last = np.searchsorted(self.region, self.region[a]), np.searchsorted(self.region, self.region[a], side="right")
        own = self.label[first:last]
        own[own == high] = low


def _region_links(sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) of set keys from (task, side, key, text), where each task's rows fit in memory.

    Of a task with sides 0 and 1, sets of different sides are compared; side 2 is compared with itself.
    """
    def link(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            task = held["task"].to_numpy()
            # The last task's rows may go on in the next batch.
            whole = np.searchsorted(task, task[-1])
            if whole and held["n"].iloc[:whole].sum() >= BLOCK_SHINGLES:
                yield join(held.iloc[:whole])
                held = held.iloc[whole:].reset_index(drop=True)
        if held is not None and len(held):
            yield join(held)

    def join(rows):
        parts = [shingle_sets(part, words) for _, part in slices(rows["text"])]
        h = np.concatenate([h for _, h in parts])
        sets = _Sets(rows["task"].to_numpy(), rows["side"].to_numpy(), rows["n"].to_numpy(), h, percent)
        pairs = sets.links()
        key = rows["key"].to_numpy()
        return pd.DataFrame({"a": key[pairs[:, 0]], "b": key[pairs[:, 1]]})

    return (sets.repartition("task").sortWithinPartitions("task").select("task", "side", "key", "n", "text")
            .mapInPandas(link, "a long, b long"))


def similar_groups(documents: DataFrame, *, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    Documents link if their shared shingles are ``percent`` of all their
    shingles at least.  ``component_id`` is the smallest id that a chain of
    links reaches.
    """
    exchange_rows(documents.sparkSession, TEXT_ROWS)
    documents = documents.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text")

    @F.pandas_udf("n long, key long, bands array<long>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return set_features(texts, words, percent)

    marked = materialize(documents.select("doc_id", features("text").alias("f")).select("doc_id", "f.*"))
    full = marked.where("n > 0")
    one = full.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    bands = (full.join(one, ["key", "doc_id"], "left_semi").select("key", F.explode("bands").alias("band")))
    lowest = bands.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    regions = materialize(components(bands.join(lowest, "band").select(F.col("key").alias("a"), F.col("low").alias("b"))))

    # Rows with one id may differ in text, so a set is found by both its key and an id.
    members = (regions.select(F.col("node").alias("key"), "component").join(one, "key")
               .join(full.groupBy("key").agg(F.max("n").alias("n")), "key"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    pairs = F.expr("""flatten(transform(sequence(0, blocks - 1), i -> if(i = block,
        array(named_struct('low', block, 'high', block, 'side', 2)),
        array(named_struct('low', least(i, block), 'high', greatest(i, block), 'side', if(i < block, 1, 0))))))""")
    dealt = (members.join(blocks, "component").withColumn("block", F.expr("cast(pmod(xxhash64(key), blocks) as int)"))
             .withColumn("pair", F.explode(pairs))
             .select("doc_id", "key", "n", F.xxhash64("component", "pair.low", "pair.high").alias("task"), "pair.side"))
    texts = documents.select("doc_id", "text").join(dealt, "doc_id")
    if documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        matching = texts
    else:
        matching = texts.where(features("text")["key"] == F.col("key")).dropDuplicates(["task", "side", "key"])
    linked = components(_region_links(matching, words, percent))
    grouped = (one.join(linked.withColumnRenamed("node", "key"), "key", "left")
               .select("key", F.col("doc_id").alias("first_id"), F.coalesce("component", "key").alias("component")))
    lowest_id = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(lowest_id, "component").select("key", "component_id")
    component_id = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (marked.select("doc_id", "n", "key").join(found, "key", "left")
            .select(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.nullif(component_id, F.lit(_NO_ID)).alias("component_id")))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of those that share nine tenths of their three-word shingles."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_groups(documents, words=3, percent=90)
