"""Edge cases of the column functions and small operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from halfstar.functions import calendar as cal
from halfstar.functions.text import first_token, release_year, split_fixed, token_count
from halfstar.operators.correlation import correlation, linear_trend
from halfstar.operators.normality import normality_by_group, shapiro_wilk
from halfstar.operators.relational import distinct_count_with_null, filter_group_size
from halfstar.functions.stats import sample_skewness


def test_split_fixed_keeps_remainder_and_pads(spark):
    df = spark.createDataFrame([("1::a::b::c",), ("1::a",)], "v string")
    rows = df.select(*[c.alias(f"f{i}") for i, c in enumerate(split_fixed(F.col("v"), "::", 3))]).collect()
    assert [tuple(r) for r in rows] == [("1", "a", "b::c"), ("1", "a", "")]


def test_catalog_text_reader_keeps_quotes(spark, tmp_path):
    from halfstar.sources.text_files import read_catalog_text, read_rating_text
    # Made-up catalog and rating lines for the test.
    path = tmp_path / "movies.dat"
    path.write_text('1::"Quoted" Title: Part (1989)::A\n2::b\n')
    rows = read_catalog_text(spark, str(path)).orderBy("item_id").collect()
    assert rows[0]["title"] == '"Quoted" Title: Part (1989)' and rows[0]["genres"] == "A"
    assert rows[1]["title"] == "b" and rows[1]["genres"] == ""
    rpath = tmp_path / "ratings.dat"
    rpath.write_text("7::42::4.5::1000000000\n")
    assert tuple(read_rating_text(spark, str(rpath)).first()) == (7, 42, 4.5, 1000000000)


def test_genre_string_functions(spark):
    df = spark.createDataFrame([("A|B|C",), ("",), ("A",)], "g string")
    rows = df.select(token_count("g").alias("n"), first_token("g").alias("f")).collect()
    assert [(r.n, r.f) for r in rows] == [(3, "A"), (1, ""), (1, "A")]


def test_release_year(spark):
    df = spark.createDataFrame([("Heat (1995)",), ("No year",), ("Heat (1995) ",), ("x",)], "t string")
    assert [r[0] for r in df.select(release_year("t")).collect()] == [1995, None, None, None]


def test_calendar_parts_ignore_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    df = spark.createDataFrame([(0,)], "ts long")
    r = df.select(cal.utc_date("ts").alias("d"), cal.utc_hour("ts").alias("h"),
                  cal.utc_weekday("ts").alias("w")).first()
    assert (r.d, r.h, r.w) == (dt.date(1970, 1, 1), 0, 5)


def test_rounded_day_rounds_noon_up(spark):
    df = spark.createDataFrame([(43199,), (43200,), (86399,)], "ts long")
    days = [r[0] for r in df.select(cal.rounded_day("ts")).collect()]
    assert days == [dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1970, 1, 2)]


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(o,) for o in [-1, 0, 70, 71, 140, 5180, 5181]], "o int")
    bins = [r[0] for r in df.select(cal.cut_right_closed(F.col("o"), 70, 74)).collect()]
    assert bins == [None, 1, 1, 2, 2, 74, None]


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([(1,), (None,), (1,)], "x int")
    assert df.agg(distinct_count_with_null("x")).first()[0] == 2


def test_moments(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 4, 5, 5]], "x double")
    r = df.agg(F.stddev_samp("x").alias("sd"), F.median("x").alias("med"), sample_skewness("x").alias("sk")).first()
    assert r.sd == pytest.approx(1.643168, abs=1e-6)
    assert r.med == 4
    assert r.sk == pytest.approx(-0.450800, abs=1e-6)


def test_filter_group_size_thresholds(spark):
    rows = [(g, i) for g, n in [(1, 99), (2, 100), (3, 101)] for i in range(n)]
    df = spark.createDataFrame(rows, "g int, i int")
    keep100 = {r.g for r in filter_group_size(df, ["g"], 100).select("g").distinct().collect()}
    keep101 = {r.g for r in filter_group_size(df, ["g"], 101).select("g").distinct().collect()}
    assert keep100 == {2, 3} and keep101 == {3}


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert correlation(df, "x", "y").first()["r"] is None


def test_linear_trend_known_answer(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 5.0), (4.0, 4.0)], "x double, y double")
    r = linear_trend(df, "x", "y").first()
    assert r.slope == pytest.approx(0.8) and r.intercept == pytest.approx(1.5)
    assert r.r == pytest.approx(0.8) and r.p_value == pytest.approx(0.2, abs=1e-9)


def test_shapiro_wilk_known_answer(spark):
    # Published example of Shapiro and Wilk (1965).
    values = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    w, p = shapiro_wilk(values)
    assert w == pytest.approx(0.788815, abs=1e-6) and p == pytest.approx(0.006704, abs=1e-6)
    df = spark.createDataFrame([("a", float(v)) for v in values] + [("const", 1.0)] * 5, "g string, v double")
    out = {r.g: r for r in normality_by_group(df, "g", "v").collect()}
    assert out["a"].w == pytest.approx(0.788815, abs=1e-6) and out["a"].n == 11
    assert out["const"].w is None and out["const"].p_value is None


def test_shapiro_wilk_small_samples():
    w3, p3 = shapiro_wilk([1.0, 2.0, 4.0])
    assert 0 < w3 <= 1 and 0 <= p3 <= 1
    w, p = shapiro_wilk([2.1, 3.4, 1.9, 5.6, 4.4])
    assert 0 < w <= 1 and 0 < p <= 1 and not math.isnan(p)
