"""Whole jobs against restatements in plain Python, and the pipeline from end to end."""

import os
import re
from collections import defaultdict

import pytest
import xxhash

import corpus_pipeline
from halfstar.llm import mixing, simhash, urls
from halfstar.session import materialize

from ..conftest import tables
from .test_documents import cut_by_hand

FOLDERS = ["odd", "sf0.001"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def _rows(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(os.path.join(tables(folder), f"{table}.parquet")).select(*columns).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_address_is_judged_by_its_longest_rule(spark, folder):
    found = {r["page_id"]: tuple(r)[1:] for r in urls.page_verdicts(spark, tables(folder)).collect()}
    pages = _rows(spark, folder, "pages", "page_id", "url")
    assert len(found) == len({p for p, _ in pages})
    for page, url in pages:
        _, mark, rest = (url or "").partition("://")
        host = re.split(r"[/?#]", rest, maxsplit=1)[0] if mark else ""
        path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
        host = host.translate(UPPER)
        fits = []
        for rule, verdict in urls.RULES:
            of, _, start = rule.partition("/")
            if (host == of or host.endswith("." + of)) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
        assert found[page] == (host, path, *(max(fits)[1:] if fits else (None, urls.DEFAULT_VERDICT)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicates_match_all_pairs(spark, folder):
    marks = {}
    for doc, text in _rows(spark, folder, "documents", "doc_id", "text"):
        words = WORD.findall((text or "").translate(UPPER))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        marks[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    parent = {v: v for v in marks.values()}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    values = sorted(parent)
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 3:
                parent[root(a)] = root(b)
    first = {}
    for doc in sorted(marks):
        first.setdefault(root(marks[doc]), doc)
    found = simhash.near_duplicates(spark, tables(folder)).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, found)) == [(d, f"{marks[d]:016x}", first[root(marks[d])]) for d in sorted(marks)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_mix_shares_words_by_weight(spark, folder):
    documents = {d: (len(WORD.findall(t or "")), s) for d, t, s in _rows(spark, folder, "documents", "doc_id", "text", "source")}
    sizes = defaultdict(int)
    for size, source in documents.values():
        sizes[source] += size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        target.update({s: 3 * sizes[s] for s in full} if full else {s: level * weight[s] for s in open_})
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    taken = defaultdict(int)
    rows = mixing.source_mix(spark, tables(folder)).collect()
    assert len(rows) == len(documents)
    for r in rows:
        size, source = documents[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size, sizes[source]) and r["target"] == pytest.approx(target[source])
        assert r["taken"] <= 3 * size and (size == 0 or r["taken"] % size == 0)
        taken[source] += r["taken"]
    largest = max(size for size, _ in documents.values())
    assert all(abs(taken[s] - target[s]) <= largest for s in order)


def test_pipeline_with_odd_texts(spark, tmp_path):
    folder = tables("sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    some = documents.where("length(text) > 2000").first()
    # Made-up rows: no text, an empty one, a copy, a very long one, no source.
    odd = [(10_000_001, None, None, None, None), (10_000_002, "", "en", "web", 0), (10_000_003, *some[1:]),
           (10_000_004, " ".join(f"{some['text']} {i}" for i in range(60)), "en", "web", 0), (10_000_005, some["text"][:900], None, None, 0)]
    documents.unionByName(spark.createDataFrame(odd, documents.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        if name == "packing":
            break
        assert docs.columns == documents.columns and not docs.isEmpty()
        given = {r["doc_id"]: r["text"] for r in before.collect()}
        kept = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert kept.keys() <= given.keys()
        if name == "repeated_passages":
            expected = cut_by_hand(given.items())
            assert all((text or "").encode() == expected[doc] for doc, text in kept.items())
        else:
            assert all(text == given[doc] for doc, text in kept.items())
        if name == "near_duplicates":
            assert docs.count() == len(kept) and not {some["doc_id"], 10_000_003} <= kept.keys()
    assert not docs.isEmpty()


def test_pipeline_without_documents(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
