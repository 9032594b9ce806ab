"""Near-duplicate documents by SimHash, linked with a binary trie self-join.

A fingerprint has a bit set where more than half of the text's word shingles
have it set in their hash.  Documents link when their fingerprints differ in
at most ``max_distance`` bits, and linked documents form a group.

The join treats sorted fingerprints as a binary trie.  It walks down pairs of
nodes together, adds up the bits in which they differ, and leaves a pair as
soon as the sum exceeds the distance.  To spread the walk over a cluster, the
64 bits are cut into ``max_distance + 1`` bands: two linked fingerprints agree
in one of them at least.  Each fingerprint is sent once for each band, turned
so that this band comes first, and the walk begins below the shared band.

Results for odd input: null, empty and blank texts have the fingerprint zero
and link like any other.  Equal texts have equal fingerprints.  Rows with
equal or null ids stay.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import TEXT_ROWS, exchange_rows, slices
from halfstar.llm.components import components
from halfstar.session import materialize

SEED = 42
# Node pairs that a task expands at a time.
FRONTIER = 1 << 17
# Pairs of small nodes are compared leaf by leaf.
SMALL = 16


def _shingle_hashes(text: str, words: int) -> list[int]:
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return []
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = (ends - np.fromiter(map(len, parts), np.int64, len(parts)) - 1).tolist()
    ends = (ends - 1)[min(words, len(parts)) - 1:].tolist()
    return list(map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in zip(starts, ends)], repeat(SEED)))


def fingerprints(texts, words: int) -> np.ndarray:
    """The unsigned 64-bit SimHash of each text over shingles of ``words`` words."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for first, part in slices(texts):
        hashes = [_shingle_hashes(t, words) for t in part]
        sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
        full = np.flatnonzero(sizes)
        if not len(full):
            continue
        flat = np.fromiter((h for own in hashes for h in own), np.uint64, int(sizes.sum()))
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.cumsum(sizes[full]) - sizes[full]
        set_bits = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        packed = np.packbits(set_bits * 2 > sizes[full][:, None], axis=1, bitorder="little")
        out[first + full] = packed.view(np.uint64).ravel()
    return out


def fingerprint(text: Column, words: int = 3) -> Column:
    """The SimHash of a text as a signed long with the same bits."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts, words).view(np.int64))

    return simhash(text)


class _Groups:
    """Labels of the places 0 to n - 1, merged by links."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.changes = np.arange(n)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = self.label[self.label]
                if (up == self.label).all():
                    break
                self.label = up
        self.changes = np.concatenate([[0], np.cumsum(self.label[1:] != self.label[:-1])])

    def together(self, lo_a, hi_a, lo_b, hi_b) -> np.ndarray:
        """Whether all places of both ranges are known to be in one group."""
        return ((self.changes[lo_a] == self.changes[hi_a - 1]) & (self.changes[lo_b] == self.changes[hi_b - 1])
                & (self.label[lo_a] == self.label[lo_b]))


def trie_groups(values: np.ndarray, shared_bits: int, max_distance: int) -> np.ndarray:
    """For sorted distinct ``values``: a place linked to each, the same throughout a group.

    Only values with equal leading ``shared_bits`` are compared.  A pair of
    nodes whose leaves already belong together is left out, so a dense cloud
    of near copies doesn't cost all of its pairs.
    """
    n = len(values)
    groups = _Groups(n)
    top = values >> np.uint64(64 - shared_bits)
    lo = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
    hi = np.append(lo[1:], n)
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    stack = [(shared_bits, np.stack([lo, hi, lo, hi, np.zeros(len(lo), np.int64)]))] if len(lo) else []
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            stack.append((depth, pairs[:, FRONTIER:]))
            pairs = pairs[:, :FRONTIER]
        pairs = pairs[:, ~groups.together(*pairs[:4])]
        size_a, size_b = pairs[1] - pairs[0], pairs[3] - pairs[2]
        small = size_a * size_b <= SMALL
        if small.any():
            a0, _, b0, _, _ = pairs[:, small]
            width, count = size_b[small], (size_a * size_b)[small]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            a = np.repeat(a0, count) + step // np.repeat(width, count)
            b = np.repeat(b0, count) + step % np.repeat(width, count)
            near = np.bitwise_count(values[a] ^ values[b]) <= max_distance
            groups.merge(a[near], b[near])
        pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            continue
        bit = np.uint64(1 << (63 - depth))
        above = ~np.uint64((1 << (64 - depth)) - 1)

        def split(lo):
            return np.searchsorted(values, (values[lo] & above) | bit)

        a0, a2, b0, b2, differ = pairs
        a1, b1 = split(a0), split(b0)
        same = a0 == b0
        children = [np.stack([a0, a1, b0, b1, differ]), np.stack([a1, a2, b1, b2, differ]),
                    np.stack([a0, a1, b1, b2, differ + 1]),
                    np.stack([a1, a2, b0, b1, differ + 1])[:, ~same]]
        children = np.concatenate(children[::-1], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_distance)
        stack.append((depth + 1, children[:, alive]))
    return groups.label


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within ``max_distance`` bits.

    ``distinct`` has the column ``fingerprint``, each value once.
    """
    bands = max_distance + 1
    cuts = [64 * i // bands for i in range(bands + 1)]

    def turned(i: int) -> Column:
        f = F.col("fingerprint")
        left = cuts[i]
        value = F.shiftleft(f, left).bitwiseOR(F.shiftrightunsigned(f, 64 - left)) if left else f
        return F.struct(F.lit(i).alias("band"), value.alias("turned"),
                        F.shiftrightunsigned(value, 64 - (cuts[i + 1] - left)).alias("shared"))

    def walk(batches):
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        rows = pd.concat(rows, ignore_index=True)
        for i, own in rows.groupby("band"):
            values = np.sort(own["turned"].to_numpy().view(np.uint64))
            label = trie_groups(values, cuts[i + 1] - cuts[i], max_distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            left = np.uint64(cuts[i])
            back = (values >> left | values << np.uint64(64 - cuts[i])) if cuts[i] else values
            yield pd.DataFrame({"a": back[linked].view(np.int64), "b": back[label[linked]].view(np.int64)})

    return (distinct.select(F.explode(F.array(*map(turned, range(bands)))).alias("t")).select("t.*")
            .repartition("band", "shared").select("band", "turned").mapInPandas(walk, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, *, words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest id that a chain of links reaches.
    """
    exchange_rows(documents.sparkSession, TEXT_ROWS)
    marked = materialize(documents.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    grouped = (distinct.join(linked, distinct["fingerprint"] == linked["node"], "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (marked.join(grouped.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def without_near_duplicates(documents: DataFrame, *, words: int = 3, max_distance: int = 3) -> DataFrame:
    """``documents`` with one row of each group: that of the smallest id, null being the smallest.

    Rows with equal ids are told apart by a checksum of the text.
    """
    row = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"),
                   F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("check"))
    keyed = documents.withColumn("__row", row)
    groups = near_duplicate_groups(keyed.select(F.col("__row").alias("doc_id"), "text"),
                                   words=words, max_distance=max_distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("__row")).distinct()
    copies = Window.partitionBy("__row").orderBy("__row")
    return (keyed.join(kept, "__row").withColumn("__copy", F.row_number().over(copies))
            .where(F.col("__copy") == 1).select(documents.columns))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash in hexadecimal and the group of near copies it belongs to."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(documents).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
