"""Periodic runs against a scan of every period."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import runs


def runs_by_hand(words, min_exponent, min_words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            first = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at - first >= q and at - first + q >= max(min_words, min_exponent * q):
                found.setdefault((first, at - first + q), q)
            at += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def texts():
    """Random words of small alphabets, with loops, and null, empty, blank and very long texts."""
    rng = np.random.default_rng(6)
    out = []
    for _ in range(400):
        words = [f"w{k}" for k in rng.integers(0, rng.integers(1, 5), rng.integers(0, 50))]
        loop = words[:rng.integers(1, 7)]
        out.append(" ".join(words + loop * int(rng.integers(0, 8))))
    return [*out, None, "", " \n", "x " * 3000, "a b " * 2000 + "a", " ".join(map(str, range(3000))) + " 7 7 7 7 7 7"]


@pytest.mark.parametrize("min_exponent, min_words", [(4, 6), (2, 2), (3, 10)])
def test_runs_match_a_scan_of_every_period(min_exponent, min_words):
    cases = texts()[:403]
    found = runs.text_runs(cases, min_exponent=min_exponent, min_words=min_words)
    for text, own in zip(cases, found):
        assert list(map(tuple, own.tolist())) == runs_by_hand((text or "").split(), min_exponent, min_words)


def test_runs_of_documents(spark):
    cases = texts()
    rows = [(i, t, "clash") for i, t in enumerate(cases)] + [(None, "b b b b b b b", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = {r.doc_id: r for r in table.select("doc_id", runs.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*").collect()}
    assert len(out) == len(rows)
    assert out[403].runs == [(0, 3000, 1)] and out[403].collapsed == "x"
    assert out[404].runs == [(0, 4001, 2)] and out[404].collapsed == "a b"
    assert out[405].runs == [(3000, 6, 1)] and out[405].collapsed == cases[405][:-10]
    assert out[400].runs == out[401].runs == [] and out[400].collapsed == out[402].collapsed == ""
    summary = {r.doc_id: r for r in runs.run_summary(table).collect()}
    assert summary[404][1:6] == (1, 0, 4001, 2, 2000500) and summary[401][1:6] == (0, None, None, None, None)
    assert runs.run_summary(table.limit(0)).count() == 0
