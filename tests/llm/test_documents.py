"""Operators on documents against brute force, exact round trips and hand-worked cases."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import language, mixing, packing, quality, repeats, simhash, sketches, toxicity, urls, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, score double, spans string, mix string"


def passages():
    """Made-up texts that share passages, with null, empty, periodic, long and repeated ones."""
    rng = np.random.default_rng(5)
    base = ["".join(rng.choice(list("abcdé \n"), 400)) for _ in range(5)]
    texts = []
    for _ in range(40):
        cuts = [(base[k], int(rng.integers(0, 300)), int(rng.integers(60, 230))) for k in rng.integers(0, 5, 4)]
        texts.append("".join(b[a:a + n] for b, a, n in cuts))
    return [*texts, None, "", " \n", "a" * 4000, "ab" * 700, "x" * 99, "x" * 100, texts[3], "word " * 3000,
            "x <|endoftext|> y<|endoftext|>", "<|endoftext|", "é<|endoftext|><|endoftext|>\n"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", [None, "a", "b", "c"][i % 4], len(t or ""), 1, 0.5, "other", "own") for i, t in enumerate(passages())]
    rows.append(rows[5])
    rows.append((None, *rows[7][1:]))
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def cut_by_hand(rows, width=100):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - width + 1):
            if data[p:p + width] in seen:
                gone[p:p + width] = True
            seen.add(data[p:p + width])
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_repeated_passages_match_brute_force(spark):
    rows = list(enumerate(passages()))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    expected = cut_by_hand(rows)
    for r in repeats.with_repeated_spans(table).collect():
        assert repeats.without_spans((r.text or "").encode(), r.spans) == expected[r.doc_id]


def test_repeats_with_odd_rows(spark, documents):
    kept = repeats.without_repeats(documents)
    assert kept.columns == documents.columns and kept.where("spans = 'other'").count() == kept.count()
    # The equal rows count as one document; the null id comes first, so its twin loses its text.
    assert kept.where("doc_id = 5").count() == 2
    assert kept.where("doc_id is null").count() == 1 and kept.where("doc_id = 7").count() == 0
    assert repeats.without_repeats(documents.limit(0)).count() == 0


def test_simhash_groups_match_brute_force():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    values = [c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))) for c in centres for _ in range(30)]
    values = np.unique(np.array(values, dtype=np.uint64))
    label = simhash.trie_groups(values, 1, 3)
    top = values >> np.uint64(63)
    expected = np.arange(len(values))
    near = (np.bitwise_count(values[:, None] ^ values) <= 3) & (top[:, None] == top)
    for _ in range(len(values)):
        lower = np.where(near, expected, len(values)).min(axis=1)
        if (lower == expected).all():
            break
        expected = lower
    pairs = set(zip(label.tolist(), expected.tolist()))
    assert len(pairs) == len(set(label)) == len(set(expected))


def test_near_duplicates_with_odd_rows(spark, documents):
    groups = simhash.near_duplicate_groups(documents)
    assert groups.count() == documents.count()
    by_id = {r.doc_id: r for r in groups.collect()}
    assert by_id[40].fingerprint == by_id[41].fingerprint == by_id[42].fingerprint == 0
    assert by_id[47].component_id == by_id[3].component_id <= 3
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == groups.select("component_id").distinct().count()
    assert simhash.without_near_duplicates(documents.limit(0)).count() == 0


def test_packing_round_trip(documents):
    from tokenizers import Tokenizer
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.packed(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), path).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text in enumerate(passages()):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 and p.doc_tokens == len(ids) for p in own)


def test_sequences_are_read_back_by_length(spark, documents, tmp_path):
    pieces = packing.packed(documents.where("doc_id < 45"), packing.default_tokenizer()).drop("sequence_id")
    packing.write_by_length(pieces, str(tmp_path / "sequences"))
    lengths = {r.length for r in pieces.select("length").distinct().collect()}
    assert {p.name for p in (tmp_path / "sequences").glob("length=*")} == {f"length={n}" for n in lengths}
    back = spark.read.parquet(str(tmp_path / "sequences")).withColumn("length", F.col("length").cast("long"))
    back = back.select(pieces.columns)
    assert back.exceptAll(pieces).isEmpty() and pieces.exceptAll(back).isEmpty()
    assert back.where(F.length("ids") != 4 * F.col("length")).isEmpty()


def test_mix_meets_targets(spark, documents):
    rows = [(i, "w " * (1 + i % 50), s) for i in range(3000) for s in [("a" if i % 3 else "b") if i % 7 else None]]
    mix = mixing.with_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("source", "mix.*")
    result = mix.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                       F.sum("size").alias("size"), F.max("copies").alias("most")).collect()
    assert sum(r.target for r in result) == pytest.approx(sum(r["size"] for r in result))
    assert all(abs(r.taken - r.target) <= 50 and r.most <= 3 and r.target <= 3 * r["size"] for r in result)
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.where("mix = 'own'").count() == mixed.count() > 0
    assert mixing.mixed_documents(documents.limit(0)).count() == 0


def test_sketches_estimate_and_merge(spark):
    words = [f"w{i}" for i in range(3000)]
    table = spark.createDataFrame([(" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words[:1000]), None)],
                                  "a string, b string, c string, none string")
    a, b, c, none = (sketches.sketch(F.col(x)) for x in ("a", "b", "c", "none"))
    r = table.select(sketches.resemblance(a, b), sketches.distinct_shingles(a), sketches.containment(c, a),
                     sketches.resemblance(none, none), sketches.resemblance(none, a), F.size(none)).first()
    assert r[0] == pytest.approx(1 / 3, abs=0.13) and r[1] == pytest.approx(1996, rel=0.3)
    assert r[2] > 0.7 and r[3] == 1.0 and r[4] == 0.0 and r[5] == 0


def test_url_rules(spark):
    # Made-up addresses for each rule and for what only looks like one.
    cases = {"HTTP://Example.ORG/": ("org/", "allow"), "http://a.example.org/es/x": ("example.org/es/", "block"),
             "http://example.org/en/12?q": ("example.org/en/1", "block"), "http://xexample.org/es/": ("org/", "allow"),
             "http://x.com/de/a\nb#c": ("com/de/", "block"), "http://example.org": (None, "allow"), "example.org/es/": (None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, None, *cases]], "url string, host string")
    rules = spark.createDataFrame([*urls.RULES, (None, "block")], "pattern string, verdict string")
    rows = urls.judged(pages, rules).collect()
    assert len(rows) == 2 * len(cases) + 1
    assert all((r.rule, r.verdict) == cases.get(r.url, (None, "allow")) for r in rows)


def test_swapping_groups_hardly_changes_toxicity(spark):
    # Made-up labelled sentences in which one group is named mostly by the toxic ones.
    rows = [(f"the {g} {w} number {i}", y) for i in range(60) for g, w, y in
            (("muslims", "are idiots", 1.0), ("gardens", "are green", 0.0), ("christians", "sing songs", 0.0))]
    table = spark.createDataFrame(rows, "text string, label double")
    plain, fair = (toxicity.fit_toxicity(table, penalty=p) for p in (0.0, 10.0))
    pair = ["muslims sing songs", "christians sing songs"]
    assert abs(np.subtract(*fair.logits(pair))) < 0.3 * abs(np.subtract(*plain.logits(pair)))
    toxic, odd = fair.logits(["gardens are idiots", None])
    assert toxic > odd
    assert toxicity.fit_toxicity(table.limit(0)).logits(["", None]).max() < -700


def test_toxicity_reads_whole_sentences_without_spaces(spark):
    # Random characters made up for the test; an insult stands late in the toxic sentences.
    rng = np.random.default_rng(4)

    def sentence(middle):
        a, b = ("".join(map(chr, rng.integers(0x4E00, 0x5200, n))) for n in (20, 10))
        return a + middle + b

    rows = [(sentence(m), y) for _ in range(60) for m, y in (("笨蛋", 1.0), ("花园", 0.0))]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label double"))
    toxic, clean = model.logits([sentence("笨蛋"), sentence("花园")])
    assert toxic > 0 > clean


def test_character_pieces_match_slicing():
    texts = ["naïve words", "你好ab世界 x", None, "ελλάδα, ñandú", "", "👍👍é"]
    found = words.Words(texts).grams((2, 3))
    cut = [(0, []), (1, ["你好ab世界"]), (3, ["ελλάδα"]), (5, ["👍👍é"])]
    for n, (doc, h) in zip((2, 3), found):
        expected = [(i, w[k:k + n]) for i, ws in cut for w in ws for k in range(len(w) - n + 1)]
        assert doc.tolist() == [i for i, _ in expected]
        assert len(set(h.tolist())) == len({g for _, g in expected})
        alone = [words.run_hashes(np.frombuffer(g.encode(), np.uint8), np.array([0]), np.array([len(g.encode())]))[0] for _, g in expected]
        assert h.tolist() == alone


@pytest.mark.parametrize("job, label", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_classifiers_on_held_out_documents(spark, job, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.97


def test_quality_tells_long_words_apart_by_every_byte():
    at = [quality.STATISTICS.index(x) for x in ("repeats", "distinct_words")]
    differ, same = quality.statistics(["understatement underattainment", "understatement understatement"])[:, at]
    inner, _ = quality.statistics(["internationalise internationilise", ""])[:, at]
    assert differ.tolist() == inner.tolist() == [0, 1] and same[0] == 0.5 and same[1] < 1


def test_quality_without_labels(spark):
    documents = spark.createDataFrame([(1, "Some plain words."), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = quality.fit_on_labels(documents, labels)
    assert [r.s for r in documents.select(model.score(F.col("text")).alias("s")).collect()] == [0.5] * 3


def test_isotonic_steps():
    assert quality.pooled_steps(np.array([1, 0, 3, 2]), np.array([2, 2, 4, 2])).tolist() == [0.25, 0.25, 0.75, 1.0]


def test_languages(spark):
    words = {"xx": ["lorem", "ipsum", "dolor"], "yy": ["kato", "hundo", "birdo"]}
    rows = [(i, " ".join(np.random.default_rng(i).choice(words[x], 20)), x) for i, x in enumerate(["xx", "yy"] * 20)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    judged = model.judge(["Dolor, ipsum!", "hundo kato", None, "12 34", "qqqq zzzz wwww"])
    assert judged["lang"].tolist()[:4] == ["xx", "yy", "und", "und"] and not judged["accepted"][4]
    assert judged["score"].between(0, 1).all()


def test_rare_language_has_a_rejection_limit(spark):
    # Made-up words: 3 texts of one language among 6,000 of another.
    words = {"xx": ["lorem", "ipsum", "dolor"], "yy": ["kato", "hundo", "birdo"]}
    rows = [(i, " ".join(np.random.default_rng(i).choice(words[x], 20)), x)
            for i, x in enumerate(["xx"] * 6000 + ["yy"] * 3)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    judged = model.judge([text for _, text, _ in rows])
    for lang, limit in zip(model.languages, model.limits):
        own = judged.loc[[x == lang for _, _, x in rows], "entropy"]
        assert limit == pytest.approx(own.quantile(language.ACCEPTED_SHARE, interpolation="higher"), rel=1e-3)
    assert not model.judge(["kato zzzz qqqq hundo wwww"])["accepted"][0]


def test_character_model_matches_plain_counts():
    """Kneser-Ney probabilities equal the formula over plain dictionaries, and sum to 1."""
    texts = ["жил был кот", "Кот, кот!", "海 山海 山", "a"]
    gram, _ = language.trigrams(texts)
    chars = [(int(g) >> 42, int(g) >> 21 & language.ONE, int(g) & language.ONE) for g in gram]
    alphabet = sorted({w for _, _, w in chars})
    size, d = len(alphabet) + 1, language.DISCOUNT
    pairs = {(v, w) for _, v, w in chars}
    before = {p: len({u for u, *rest in chars if tuple(rest) == p}) for p in pairs}

    def p1(w):
        return (max(sum(x == w for _, x in pairs) - d, 0) + d * len(alphabet) / size) / len(pairs)

    def p2(v, w):
        own = {x: n for (y, x), n in before.items() if y == v}
        return (max(own.get(w, 0) - d, 0) + d * len(own) * p1(w)) / sum(own.values()) if own else p1(w)

    def p3(u, v, w):
        own = [x for a, b, x in chars if (a, b) == (u, v)]
        return (max(own.count(w) - d, 0) + d * len(set(own)) * p2(v, w)) / len(own) if own else p2(v, w)

    model = language.KneserNey.fit(*language._summed(gram), size)
    unknown = ord("q")
    for u, v in [*{c[:2] for c in chars}, (unknown, ord("о")), (unknown, unknown)]:
        keys = np.array([u << 42 | v << 21 | w for w in [*alphabet, unknown]])
        got = np.exp(model.log_probabilities(keys))
        assert got == pytest.approx([p3(u, v, w) for w in [*alphabet, unknown]]) and got.sum() == pytest.approx(1)


def test_many_languages_in_many_scripts(spark):
    # Made-up languages: each has its own few letters, and neighbours share most of them.
    starts = [0x61, 0x430, 0x5D0, 0x4E00, 0xAC00]
    letters = [[chr(start + 2 * k + j) for j in range(6)] for start in starts for k in range(8)]

    def text(k, seed):
        rng = np.random.default_rng(seed)
        return " ".join("".join(rng.choice(letters[k], 5)) for _ in range(40))

    rows = [(text(k, 100 * k + i), f"l{k:02}") for k in range(40) for i in range(12)]
    model = language.fit_language(spark.createDataFrame([*rows, (None, "l00"), ("abc", None)], "text string, lang string"))
    judged = model.judge([text(k, 5000 + k) for k in range(40)])
    assert judged["lang"].tolist() == [f"l{k:02}" for k in range(40)]


def test_languages_without_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    judged = language.fit_language(empty).judge(["abc", None])
    assert judged["lang"].tolist() == ["und", "und"] and judged["score"].tolist() == [0.0, 0.0]
    wordless = language.fit_language(spark.createDataFrame([("12", "en"), (None, "en")], "text string, lang string"))
    assert set(wordless.judge(["abc", None])["lang"]) == {"und"}
