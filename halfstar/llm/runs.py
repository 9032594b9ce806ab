"""Stretches of a text that repeat with a fixed period, found with an enhanced suffix array.

A run is a stretch of words with smallest period q, at least ``min_exponent``
times as long as q, that can't be extended.  Its last two periods are a square:
two equal strings of q words side by side, with different words after them.
Their suffixes share exactly q words, so they lie in different children of an
LCP interval of depth q.  For each such interval, every suffix p of the smaller
child is tested: is p + q or p - q, by the inverse suffix array, in the other?
A square found is rotated to the left as far as the words allow, which gives
the run; squares of several periods merge into the run of the smallest one.
Intervals are ranges of the LCP array, so no tree is built.

Documents are independent, so nothing is shuffled.  The words of many texts
form one array, with numbers of their own in each text.

Results for odd input: null, empty and blank texts have no runs, and their
collapsed text is empty.  Every row gets a result, also with equal or null ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import TEXT_ROWS, exchange_rows, slices
from halfstar.llm.tokens import Tokens

MIN_EXPONENT = 4
MIN_WORDS = 6
# Suffixes tested at a time.
_BLOCK = 1 << 20


def _ranks(ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``ids``, and the ranks of its strings of 1, 2, 4, ... words.

    ``ids`` ends with a value that is unique.  Only suffixes that are not yet
    told apart are sorted again.
    """
    order = np.argsort(ids, kind="stable")
    new = np.concatenate([[True], ids[order][1:] != ids[order][:-1]])
    head = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    rank = np.empty(len(ids), dtype=np.int32)
    rank[order] = head
    levels, width = [rank], 1
    while True:
        tied = ~(new & np.append(new[1:], True))
        at = np.flatnonzero(tied)
        if not len(at):
            return order, levels
        suffix = order[at]
        after = rank[np.minimum(suffix + width, len(ids) - 1)].astype(np.int64)
        key = rank[suffix].astype(np.int64) << 32 | after
        moved = np.argsort(key, kind="stable")
        suffix, key = suffix[moved], key[moved]
        order[at] = suffix
        new[at] = np.concatenate([[True], key[1:] != key[:-1]])
        rank = rank.copy()
        rank[suffix] = np.maximum.accumulate(np.where(new[at], at, 0))
        levels.append(rank)
        width *= 2


def _common(levels, a, b, step: int) -> np.ndarray:
    """How many words agree from places a and b on (step 1), or before them (step -1)."""
    a, b, n = a.copy(), b.copy(), len(levels[0])
    total = np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        width = 1 << k
        x, y = (a, b) if step > 0 else (a - width, b - width)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        same = inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])
        moved = np.where(same, width, 0)
        a, b, total = a + step * moved, b + step * moved, total + moved
    return total


def _nearest_smaller(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the last one before it with a value not above its own, and the first after it with one below."""
    n = len(lcp)
    left, right = np.full(n, 0), np.full(n, n)
    # Halving tables of range minima; a search from the widest range down.
    tables = [lcp]
    while 2 << (len(tables) - 1) <= n:
        t, w = tables[-1], 1 << (len(tables) - 1)
        tables.append(np.minimum(t[:-w], t[w:]))
    every = np.arange(n)
    at, to = every - 1, every + 1
    for k in range(len(tables) - 1, -1, -1):
        w, t = 1 << k, tables[k]
        start = at - w + 1
        free = (start >= 0) & (t[np.clip(start, 0, len(t) - 1)] > lcp)
        at = np.where(free, start - 1, at)
        free = (to + w <= n) & (t[np.clip(to, 0, len(t) - 1)] >= lcp)
        to = np.where(free, to + w, to)
    left[:], right[:] = np.maximum(at, 0), to
    return left, right


def _squares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start and period of every square that the next word ends, and the ranks."""
    order, levels = _ranks(ids)
    inverse = np.empty(len(order), dtype=np.int64)
    inverse[order] = np.arange(len(order))
    lcp = np.zeros(len(order), dtype=np.int64)
    tied = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    lcp[tied] = _common(levels, order[tied - 1], order[tied], 1)
    # Only ranges with shared words matter; the others keep the value 0.
    left, right = _nearest_smaller(lcp)
    split = np.flatnonzero(lcp)
    depth, left, right = lcp[split], left[split], right[split]
    low_side = split - left <= right - split
    begin, count = np.where(low_side, left, split), np.where(low_side, split - left, right - split)
    other, stop = np.where(low_side, split, left), np.where(low_side, right, split)
    ends = np.cumsum(count)
    starts, periods = [], []
    first = 0
    while first < len(split):
        last = max(first + 1, np.searchsorted(ends, (ends[first - 1] if first else 0) + _BLOCK, side="right"))
        own = slice(first, last)
        which = np.repeat(np.arange(first, last), count[own])
        place = np.arange(len(which)) - np.repeat(ends[own] - count[own] - (ends[first] - count[first]), count[own])
        p, d = order[begin[which] + place], depth[which]
        for pair in (p + d, p - d):
            inside = (pair >= 0) & (pair < len(ids))
            rank = inverse[np.where(inside, pair, 0)]
            found = inside & (rank >= other[which]) & (rank < stop[which])
            starts.append(np.minimum(p, pair)[found])
            periods.append(d[found])
        first = last
    return np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*periods, np.zeros(0, np.int64)]), levels


def find_runs(ids: np.ndarray, *, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``ids``, by start, then period.

    ``min_exponent`` is 2 at least.  ``ids`` ends with a value that is unique.
    """
    start, period, levels = _squares(ids)
    back = _common(levels, start, start + period, -1)
    start, length = start - back, back + 2 * period
    long = length >= np.maximum(min_words, min_exponent * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A stretch with period q also has the periods 2q, 3q, ...
    smallest = np.ones(len(start), dtype=bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    runs = np.column_stack([start, length, period])[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts, **limits) -> list[np.ndarray]:
    """The runs of each text, in word numbers."""
    tokens = Tokens(texts)
    # Numbers of their own for each text's words, with a unique end after each.
    ends = tokens.ends + np.arange(len(tokens.ends))
    place = np.ones(len(tokens.hashes) + len(ends), dtype=bool)
    place[ends] = False
    doc = tokens.doc()
    order = np.lexsort((tokens.hashes, doc))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (tokens.hashes[order][1:] != tokens.hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    ids = np.empty(len(place), dtype=np.int64)
    words = np.empty(len(order), dtype=np.int64)
    words[order] = np.cumsum(new)
    ids[place] = words
    ids[ends] = len(order) + 1 + np.arange(len(ends))
    runs = find_runs(ids, **limits)
    cuts = np.searchsorted(runs[:, 0], ends)
    begins = np.concatenate([[0], ends[:-1] + 1])
    return [runs[a:b] - [first, 0, 0] for a, b, first in zip(np.concatenate([[0], cuts[:-1]]), cuts, begins)]


def _without(text: str, runs: np.ndarray) -> str:
    words = (text or "").encode("utf-8", "replace").split()
    if len(runs):
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [w for w, k in zip(words, kept) if k]
    return b" ".join(words).decode("utf-8", "replace")


def periodic_runs(text: Column, *, min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS) -> Column:
    """A struct of the text's ``runs`` and its ``collapsed`` text.

    Runs are (start, length, period) in words, by start, then period.  The
    collapsed text has the words that no run repeats, joined by spaces.
    """
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for _, part in slices(texts):
            for text, own in zip(part, text_runs(part, min_exponent=min_exponent, min_words=min_words)):
                runs = [{"start": s, "length": n, "period": q} for s, n, q in own.tolist()]
                rows.append((runs, _without(text, own)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return found(text)


def run_summary(documents: DataFrame) -> DataFrame:
    """For every document, its number of runs, the one with most periods, and digests of runs and collapsed text."""
    exchange_rows(documents.sparkSession, TEXT_ROWS)
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Equal quotients of whole numbers are equal doubles, so ties are exact.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return (found.withColumn("best", best).withColumn("period", -F.col("best.period"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
                    "best.length", "period", F.expr("1000 * best.length div period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
