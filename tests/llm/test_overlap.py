"""Groups of documents with nearly the same shingles, against a plain inverted index."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from halfstar.llm import overlap, tokens


def texts():
    """Made-up texts in families of near copies, with null, empty, blank, short and repeated ones."""
    rng = np.random.default_rng(3)
    out = []
    for size in (3, 12, 40, 200, 900):
        base = [f"w{k}" for k in rng.integers(0, 4000, size)]
        for _ in range(25):
            own = list(base)
            for k in rng.integers(0, size, rng.integers(0, 2 + size // 40)):
                own[k] = f"n{rng.integers(0, 9)}"
            out.append(" ".join(own[:size - rng.integers(0, 2 + size // 20)]))
    return [*out, None, "", " \n\t", "one", "ONE", "one two", "one  two", "é x é", out[30], out[30].upper()]


def grouped_by_hand(rows, words, percent):
    sets, holders, group = {}, defaultdict(list), {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(len(w) - words + 1, min(len(w), 1)))}
        group[i] = i
    for i in sorted(sets):
        for j, shared in Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * shared >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group.update({k: low for k, g in group.items() if g == high})
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words, percent, block", [(3, 90, 1 << 20), (5, 80, 1 << 20), (3, 70, 400)])
def test_groups_match_an_inverted_index(spark, monkeypatch, words, percent, block):
    # A small block cuts the families into blocks that are joined pair by pair.
    monkeypatch.setattr(overlap, "BLOCK_SHINGLES", block)
    rows = list(enumerate(texts()))
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, key string, n int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.similar_groups(table, words=words, percent=percent).collect()}
    assert found == grouped_by_hand(rows, words, percent)


def test_rows_with_equal_or_null_ids(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(1, long), (1, long), (1, "another text of its own"), (2, long + " end"), (None, long), (None, "a b c d"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, overlap.similar_groups(table).collect()), key=str)
    assert found == sorted([(1, 56, None), (1, 56, None), (1, 1, 1), (2, 57, None), (None, 56, None), (None, 1, None), (3, 0, 3)], key=str)
    assert overlap.similar_groups(table.limit(0)).count() == 0


def test_shingle_sets_match_slicing():
    cases = texts()
    doc, h = tokens.shingle_sets(cases, 3)
    sizes = np.bincount(doc, minlength=len(cases)).tolist()
    assert sizes == [n for n, _ in grouped_by_hand(enumerate(cases), 3, 100).values()]
    assert set(h[doc == len(cases) - 1]) == set(h[doc == len(cases) - 2])
