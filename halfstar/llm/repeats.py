"""Removal of passages that occur earlier in the corpus, by distributed prefix doubling.

A byte goes if a string of ``min_bytes`` bytes covers it that also starts
earlier: in a document with a smaller id, or further up in the same one.

Two strings of length 2m are equal if the ranks of their halves are, so ranks
of ever longer strings come from pairs of ranks.  A rank here is a 64-bit hash,
the same for equal strings wherever they lie.  Ranks of up to 32 bytes are
doubled inside the tasks.  Spark then sorts (rank, place) rows at growing lengths:

1. At 32 bytes, for a thinned-out set of places: where some string of
   ``min_bytes`` has its lowest rank, as its copies then have at the same
   offset, and wherever the rank is very low.  Where all strings with their
   lowest rank at a place have the same bytes as those at another, they all
   repeat.  A very low rank that occurs once rules out every string that holds it.
2. At 64 bytes, only for places whose rank repeats among different bytes.  A
   longer string around a place holds the 32 bytes after those of the place, or
   the 32 before, so it can only repeat if one of these two pairs does.
3. At ``min_bytes``, only for strings that are not ruled out by now.  All but
   the first place of each rank repeat.

Results for odd input: a null text counts as empty, and a null id as the
smallest.  Fully equal rows count as one document and get the same result.
Rows with equal ids but different texts are told apart by a checksum of the
text.  Texts shorter than ``min_bytes`` stay as they are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import NUMBER_ROWS, exchange_rows, slices
from halfstar.llm.words import mixed
from halfstar.session import materialize

MIN_BYTES = 100
# Length of the strings that the first sort ranks.
RANKED = 32
# Ranks below this, one in 50, are sorted wherever they are.
VERY_LOW = np.uint64((1 << 64) // 50)
_NO_ID = -(1 << 63)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
# A place is an offset in a document, above it the checksum that tells documents with one id apart.
_OFFSET_BITS = 32
_OFFSET = (1 << _OFFSET_BITS) - 1


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The rank of strings from the ranks of their two halves."""
    return (left ^ (left >> np.uint64(31))) * _PAIR + (right ^ (right >> np.uint64(29)))


class _Ranked:
    """A slice of texts end to end, with the rank of the 32 bytes from every place."""

    def __init__(self, texts, min_bytes: int):
        parts = [t.encode("utf-8", "replace") for t in texts]
        self.min_bytes = min_bytes
        self.sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.begins = np.cumsum(self.sizes) - self.sizes
        data = b"".join(parts) + bytes(min_bytes + RANKED)
        n = len(data) - 7
        eight = np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,))
        sixteen = _paired(mixed(eight[:-8]), eight[8:])
        self.rank = mixed(_paired(sixteen[:-16], sixteen[16:]))

    def whole(self, at: np.ndarray) -> np.ndarray:
        """The rank of the ``min_bytes`` bytes from each place: 32, 64, ... bytes, the last pair overlapping."""
        def of(length, at):
            if length == RANKED:
                return self.rank[at]
            half = RANKED
            while 2 * half < length:
                half *= 2
            return mixed(_paired(of(half, at), of(half, at + length - half)))

        return of(self.min_bytes, at)

    def lowest(self) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a whole string may start, and the place of the lowest rank in that string."""
        starts = np.repeat(self.begins, np.maximum(self.sizes - self.min_bytes + 1, 0))
        own = np.maximum(self.sizes - self.min_bytes + 1, 0)
        starts = starts + np.arange(len(starts)) - np.repeat(np.cumsum(own) - own, own)
        bits = max(24, int(len(self.rank)).bit_length())
        place = np.uint64((1 << bits) - 1)
        low = (self.rank & ~place) | np.arange(len(self.rank), dtype=np.uint64)
        width, wanted = 1, self.min_bytes - RANKED + 1
        while width < wanted:
            step = min(width, wanted - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        return starts, (low[starts] & place).astype(np.int64)

    def very_low(self) -> np.ndarray:
        """Every place of a very low rank in a text that has whole strings."""
        at = np.flatnonzero(self.rank < VERY_LOW)
        at = at[at < self.sizes.sum()]
        doc = self.owner(at)
        inside = (at + RANKED <= self.begins[doc] + self.sizes[doc]) & (self.sizes[doc] >= self.min_bytes)
        return at[inside]

    def owner(self, at: np.ndarray) -> np.ndarray:
        # Empty texts share their start with the next one, which is the last of those found.
        return np.searchsorted(self.begins, at, side="right") - 1


def _by_slice(batches, min_bytes: int):
    for batch in batches:
        for first, part in slices(batch["text"]):
            yield _Ranked(part, min_bytes), batch.iloc[first:first + len(part)]


def _rows(text: _Ranked, batch: pd.DataFrame, at, rank, around, before, after) -> pd.DataFrame:
    """Rows to sort, those that repeat within the slice being told already.

    Such rows are sent anywhere, so a string that very many documents share
    reaches its sorting task once for each slice.
    """
    doc = text.owner(at)
    reach = around & ~np.uint64(0xFFFF) | before.astype(np.uint64) << np.uint64(8) | after.astype(np.uint64)
    rows = pd.DataFrame({
        "rank": rank.view(np.int64), "reach": np.where(after > 0, reach, _NO_REACH).view(np.int64), "__id": batch["__id"].to_numpy()[doc],
        "place": batch["__check"].to_numpy().astype(np.int64)[doc] << _OFFSET_BITS | (at - text.begins[doc]),
    }).sort_values(["rank", "reach", "__id", "place"], ignore_index=True)
    rank, reach = rows["rank"].to_numpy(), rows["reach"].to_numpy()
    again = np.zeros(len(rows), dtype=bool)
    again[1:] = (rank[1:] == rank[:-1]) & (reach[1:] == reach[:-1])
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(rows))))
    doc, place = rows["__id"].to_numpy(), rows["place"].to_numpy()
    again &= (doc != doc[first]) | (place != place[first])
    state = np.zeros(len(rows), dtype=np.int8)
    state[first[again]] = SHARED
    state[again] = np.where(reach[again] == _NO_REACH.view(np.int64), SHARED, REPEATED)
    spread = mixed(doc.astype(np.uint64) * _PAIR + place.astype(np.uint64)).view(np.int64)
    return rows.assign(state=state, rank=np.where(again, spread, rank))


# What is known of a place: its rank occurs elsewhere; also among other bytes; its strings occur earlier.
SHARED, OPEN, REPEATED = 1, 2, 3
# ``reach`` has a hash of the bytes of all strings with their lowest rank at the
# place, and in its low 16 bits how far they reach before and after it.  Places
# with a very low rank but no such string have the smallest reach.
_NO_REACH = np.uint64(1 << 63)
_ROW = "rank long, reach long, __id long, place long, state byte"
_FOUND = ["__id", "place", "reach"]


def _sparse_places(documents: DataFrame, min_bytes: int) -> DataFrame:
    """The rows of the first sort: the places with the lowest rank in some string."""
    def places(batches):
        for text, batch in _by_slice(batches, min_bytes):
            starts, low = text.lowest()
            if not len(low):
                continue
            new = np.concatenate([[True], low[1:] != low[:-1]])
            at, left = low[new], starts[new]
            right = starts[np.concatenate([new[1:], [True]])] + min_bytes
            around = (at - left).astype(np.uint64) << np.uint64(16) | (right - at).astype(np.uint64)
            for step in range(0, 2 * min_bytes - RANKED, RANKED):
                around = mixed(_paired(around, text.rank[np.minimum(left + step, right - RANKED)]))
            more = np.setdiff1d(text.very_low(), at, assume_unique=True)
            none = np.zeros(len(more), np.int64)
            at, around = np.concatenate([at, more]), np.concatenate([around, none.view(np.uint64)])
            before, after = np.concatenate([at[:len(left)] - left, none]), np.concatenate([right - at[:len(left)], none])
            yield _rows(text, batch, at, text.rank[at], around, before, after)

    return documents.mapInPandas(places, _ROW)


def _doubled_places(documents: DataFrame, min_bytes: int) -> DataFrame:
    """The rows of the second sort, from documents with the offsets ``open``.

    Each has the rank of the 64 bytes that start (``after``) or end with the open place's 32.
    """
    def places(batches):
        for text, batch in _by_slice(batches, min_bytes):
            doc = np.repeat(np.arange(len(batch)), batch["open"].map(len))
            at = text.begins[doc] + np.concatenate([*batch["open"], np.zeros(0, np.int64)]).astype(np.int64)
            check = batch["__check"].to_numpy().astype(np.int64)[doc] << _OFFSET_BITS
            for after, start in ((True, at), (False, at - RANKED)):
                inside = (start >= text.begins[doc]) & (start + 2 * RANKED <= text.begins[doc] + text.sizes[doc])
                rank = mixed(_paired(text.rank[start[inside]], text.rank[start[inside] + RANKED]))
                yield pd.DataFrame({"rank": rank.view(np.int64), "__id": batch["__id"].to_numpy()[doc][inside],
                                    "place": (check + at - text.begins[doc])[inside], "after": after})

    return documents.mapInPandas(places, "rank long, __id long, place long, after boolean")


def _twice(rows: DataFrame) -> DataFrame:
    """Rows of the second sort whose rank occurs at another place, too."""
    start = F.struct("__id", F.col("place") - F.when(F.col("after"), 0).otherwise(RANKED))
    ranks = rows.groupBy("rank").agg(F.min(start).alias("first"), F.max(start).alias("last")).where("first < last")
    return rows.join(ranks.select("rank"), "rank", "left_semi")


def _dense_places(documents: DataFrame, min_bytes: int) -> DataFrame:
    """The rows of the third sort, from documents with the offsets ``shared``, ``after`` and ``before``.

    The last two have the places whose 64 bytes from there, or up to their end, repeat.
    """
    def places(batches):
        for text, batch in _by_slice(batches, min_bytes):
            starts, low = text.lowest()
            once = np.zeros(len(text.rank) + 1, dtype=np.int64)
            once[text.very_low() + 1] = 1
            after, before = np.zeros((2, len(text.rank)), dtype=bool)
            for begin, shared, right, left in zip(text.begins, batch["shared"], batch["after"], batch["before"]):
                once[begin + np.asarray(shared, dtype=np.int64) + 1] = 0
                after[begin + np.asarray(right, dtype=np.int64)] = True
                before[begin + np.asarray(left, dtype=np.int64)] = True
            once = np.cumsum(once)
            # A string that holds the 64 bytes on a side of its lowest rank repeats only if they do.
            right, left = starts + min_bytes >= low + 2 * RANKED, starts <= low - RANKED
            wanted = (after[low] | ~right) & (before[low] | ~left)
            at = starts[wanted & (once[starts + min_bytes - RANKED + 1] == once[starts])]
            none = np.zeros(len(at), np.int64)
            yield _rows(text, batch, at, text.whole(at), none.view(np.uint64), none, none + min_bytes)

    return documents.mapInPandas(places, _ROW)


def _reranked(rows: DataFrame) -> DataFrame:
    """Sort (rank, place) rows and compare neighbours: (__id, place, reach, state).

    Places whose rank occurs once are dropped.  Of those with equal rank and
    bytes, all but the first repeat.  The first is open if its rank also occurs
    among other bytes.  A place may come out with several states.  A task sees
    its rows as a stream and keeps two of them.
    """
    def compare(batches):
        last = held = None
        for batch in batches:
            begins = last is None
            if not begins:
                batch = pd.concat([last, batch], ignore_index=True)
            rank, reach = batch["rank"].to_numpy(), batch["reach"].to_numpy()
            doc, place = batch["__id"].to_numpy(), batch["place"].to_numpy()
            state, strings = batch["state"].to_numpy(), reach != _NO_REACH.view(np.int64)
            same_rank = np.concatenate([[False], rank[1:] == rank[:-1]])
            shared = (state == SHARED) | same_rank | np.concatenate([same_rank[1:], [False]])
            # Places without strings come first in a rank, and don't count as other bytes.
            new_rank = ~same_rank | np.concatenate([[False], ~strings[:-1]])
            new = new_rank | np.concatenate([[True], reach[1:] != reach[:-1]])
            new[0] = new_rank[0] = begins
            same_row = np.concatenate([[True], (doc[1:] == doc[:-1]) & (place[1:] == place[:-1])])
            repeated = ((state == REPEATED) | ~(new | same_row)) & strings
            repeated[0] &= begins  # else it came out with the batch before
            leads = np.flatnonzero(new & strings)
            other = np.zeros(len(batch), dtype=bool)
            other[leads[~new_rank[leads]]] = True
            other[leads[:-1][~new_rank[leads[1:]]]] = True
            if len(leads):
                if held is not None and not new_rank[leads[0]]:
                    yield held.assign(state=OPEN)
                held = batch.iloc[leads[-1:]][_FOUND]
            for found, name in ((repeated, REPEATED), (other, OPEN), (shared & ~repeated & ~other, SHARED)):
                yield batch.loc[found, _FOUND].assign(state=name)
            last = batch.iloc[-1:]

    return (rows.repartition("rank").sortWithinPartitions("rank", "reach", "__id", "place")
            .mapInPandas(compare, "__id long, place long, reach long, state byte"))


def _by_document(rows: DataFrame, **lists: Column) -> DataFrame:
    """Per document, a list of each expression's values without nulls."""
    return (rows.groupBy("__id", F.shiftright("place", _OFFSET_BITS).cast("int").alias("__check"))
            .agg(*[F.collect_list(value).alias(name) for name, value in lists.items()]))


def _merged(ranges: np.ndarray) -> np.ndarray:
    """Start and end offsets, in turn, of the union of (start << 16 | length) ranges."""
    ranges = np.sort(np.asarray(ranges, dtype=np.int64))
    start, end = ranges >> 16, np.maximum.accumulate((ranges >> 16) + (ranges & 0xFFFF))
    new = np.concatenate([[True], start[1:] > end[:-1]])
    return np.column_stack([start[new], end[np.concatenate([new[1:], [True]])]]).ravel()


def _with_ranges(documents: DataFrame, min_bytes: int) -> DataFrame:
    """``documents`` with ``__ranges`` for ``_merged``: byte ranges of what occurs earlier; null if none."""
    exchange_rows(documents.sparkSession, NUMBER_ROWS)
    # Without repeated ids the checksum would only add to what is shuffled.
    unique = documents.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty()
    check = F.lit(0) if unique else F.crc32(F.coalesce("text", F.lit("")).cast("binary")).bitwiseAND(0x7FFFFFFF)
    keyed = (documents.withColumn("__id", F.coalesce("doc_id", F.lit(_NO_ID)))
             .withColumn("__check", check.cast("int")))
    found = materialize(_reranked(_sparse_places(keyed.select("__id", "__check", "text"), min_bytes)))
    offset = F.col("place").bitwiseAND(_OFFSET)

    # The joins below need the documents dealt by the same keys with the same
    # columns, so Spark shuffles the texts once.
    still_open = _by_document(found, open=F.when(F.col("state") == OPEN, offset)).where(F.size("open") > 0)
    twice = _twice(materialize(_doubled_places(keyed.join(still_open, ["__id", "__check"]), min_bytes)))
    marks = found.select("__id", "place", F.lit(None).cast("boolean").alias("after")).unionByName(twice.drop("rank"))
    still_open = (_by_document(marks, shared=F.when(F.col("after").isNull(), offset), after=F.when(F.col("after"), offset),
                               before=F.when(~F.col("after"), offset)).where("size(after) + size(before) > 0"))
    again = _reranked(_dense_places(keyed.join(still_open, ["__id", "__check"]), min_bytes))

    before = F.shiftright("reach", 8).bitwiseAND(0xFF)
    length = before + F.col("reach").bitwiseAND(0xFF)
    ranges = _by_document(found.unionByName(again).where(F.col("state") == REPEATED),
                          __ranges=F.shiftleft(offset - before, 16).bitwiseOR(length))

    return keyed.join(ranges, ["__id", "__check"], "left").drop("__id", "__check")


def with_repeated_spans(documents: DataFrame, *, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``documents`` with ``spans``: start and end byte offsets, in turn, of what occurs earlier; null if none.

    ``min_bytes`` lies between 95 and 140.
    """
    @F.pandas_udf("array<long>")
    def merged(ranges: pd.Series) -> pd.Series:
        return ranges.map(_merged, na_action="ignore")

    return _with_ranges(documents, min_bytes).withColumn("spans", merged("__ranges")).drop("__ranges")


def without_spans(data: bytes, spans) -> bytes:
    """``data`` without the bytes between each start and end."""
    if spans is None:
        return data
    cuts = [0, *spans, len(data)]
    return b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def without_repeats(documents: DataFrame, *, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``documents`` without repeated passages, and without documents that are nothing else.

    A character that loses some of its bytes goes as a whole.  ``n_chars``, if
    there is such a column, follows the new text.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else without_spans(t.encode("utf-8", "replace"), _merged(r)).decode("utf-8", "ignore")
                          for t, r in zip(texts, ranges)], dtype=object)

    # Ranges are merged where the text is cut: two exchanges with Python in one task take two workers.
    out = _with_ranges(documents, min_bytes).withColumn("text", cut("text", "__ranges"))
    out = out.where(F.col("__ranges").isNull() | (F.col("text") != ""))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("__ranges").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text").cast(documents.schema["n_chars"].dataType)))
    return out.select(documents.columns)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many bytes lie in passages that occur earlier, and a digest of the rest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, ranges.map(_merged, na_action="ignore")):
            data = (text or "").encode("utf-8", "replace")
            kept = without_spans(data, own)
            rows.append((len(data), len(data) - len(kept), 0 if own is None else len(own) // 2,
                         hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_ranges(documents, MIN_BYTES).select("doc_id", digest("text", "__ranges").alias("d")).select("doc_id", "d.*")
