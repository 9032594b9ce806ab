"""Small hand-worked cases: constant columns, stray characters, rewritten files, growing catalogs."""

import math

import pytest
from pyspark.sql import functions as F

from halfstar.functions.stats import t_quantile
from halfstar.operators.correlation import linear_trend, trend_band
from halfstar.operators.histogram import grid_histogram, histogram
from halfstar.plans import effects, exploration, jobs, splits
from halfstar.session import TableStore
from halfstar.sources.deliveries import ingest_rating_lines, parse_catalog_lines
from halfstar.sources.tables import read_ratings
from halfstar.streaming import feed

from .conftest import tables


def test_constant_values_fill_one_bin(spark):
    df = spark.createDataFrame([(1, 3.0)] * 4, "k long, v double")
    assert [tuple(r) for r in histogram(df, "v", 50).collect()] == [(1, 3.0, 3.0, 4)]
    grid = grid_histogram(df.withColumn("w", F.monotonically_increasing_id()), "v", "k", 10)
    assert [tuple(r) for r in grid.collect()] == [(1, 1, 4)]


def test_stray_characters_are_quarantined(spark):
    # Made-up lines, each with one fault that a lenient parser overlooks.
    bad = ["1::2::4::100\r\r", "1::2::4\r::100", "1::2::4.00000000000000000001::100",
           " userId::movieId::rating::timestamp", "1::2\n::4::100", "1::2::05.5::100"]
    lines = spark.createDataFrame(list(enumerate(bad)), "line_no long, value string")
    result = ingest_rating_lines(lines)
    assert result.valid.count() == 0 and result.quarantine.where("reason is not null").count() == len(bad)
    catalog = parse_catalog_lines(spark.createDataFrame([(1, "12\r::a::b")], "line_no long, value string"))
    assert [r.valid for r in catalog.collect()] == [False]


def test_split_does_not_depend_on_files(spark, tmp_path):
    one = tables("sf0.001") + "/ratings.parquet"
    table = spark.read.parquet(one)
    table.repartition(6).write.parquet(str(tmp_path / "six"))
    table.withColumn("part", F.col("user_id") % 3).write.partitionBy("part").parquet(str(tmp_path / "folders"))

    def held(path):
        split = splits.holdout_split(read_ratings(spark, path, with_row_id=True))
        assert split.count() == table.count()
        return sorted(map(tuple, split.where("holdout").select("user_id", "item_id", "rating", "ts").collect()))

    first = held(one)
    assert first and first == held(str(tmp_path / "six")) == held(str(tmp_path / "folders"))


def test_catalog_merges_add_up(spark, tmp_path):
    def delivery(name, line):
        folder = str(tmp_path / name)
        spark.createDataFrame([(1, "Old (1990)", "Drama")], "item_id long, title string, genres string") \
            .write.parquet(f"{folder}/movies.parquet")
        spark.createDataFrame([(1, line)], "line_no long, value string").write.parquet(f"{folder}/catalog_lines.parquet")
        return folder

    store = TableStore(spark, str(tmp_path / "store"))
    jobs.upsert_catalog(spark, delivery("a", "2::First (1991)::Drama"), store)
    merged = jobs.upsert_catalog(spark, delivery("b", "3::Second (1992)::Drama"), store)
    assert sorted(r.item_id for r in merged.collect()) == [1, 2, 3]


def test_copies_that_disagree_land_once(spark, tmp_path):
    landed = str(tmp_path / "landed")
    write = feed._land_batch(landed)
    schema = "event_id long, user_id long, item_id long, rating double, ts long, arrived_at timestamp"
    for batch, ts in enumerate([86400 * 10, 86400 * 50]):
        rows = spark.createDataFrame([(7, 1, 1, 4.0, ts)], "event_id long, user_id long, item_id long, rating double, ts long")
        write(rows.withColumn("arrived_at", F.timestamp_seconds(F.col("ts"))).to(
            spark.createDataFrame([], schema).schema), batch)
    assert spark.read.parquet(landed).count() == 1


def test_effects_of_equal_ratings_are_null(spark):
    frame = spark.createDataFrame([(1, 1, None), (2, 1, None)], "user_id long, item_id long, rating_z double")
    model = effects.fit_additive_effects(frame, effects=[("item", "item_id"), ("user", "user_id")])
    assert all(r.b is None for r in model.to_long().collect())


def test_trend_and_band(spark):
    df = spark.createDataFrame([("h", float(x), 1.0 + 2 * x + e) for x, e in [(0, .1), (1, -.1), (2, -.1), (3, .1)]],
                               "x string, xv double, yv double")
    rows = {r.value: r for r in trend_band(df, "xv", "yv", ["x"]).collect()}
    s = math.sqrt(0.04 / 2)
    half = t_quantile(0.975, 2) * s * math.sqrt(1 / 4 + 1.5 ** 2 / 5)
    assert rows[0.0].fit == pytest.approx(1.0) and rows[0.0].upper - rows[0.0].fit == pytest.approx(half)
    assert t_quantile(0.975, 166) == pytest.approx(1.97436, abs=1e-5)
    two = linear_trend(df.where("xv < 2"), "xv", "yv", ["x"]).first()
    assert two.slope == pytest.approx(1.8) and two.p_value is None


def test_five_star_grid_adds_up(spark):
    ratings, movies = (spark.read.parquet(f"{tables('sf0.01')}/{t}.parquet") for t in ("ratings", "movies"))
    grid = exploration.user_genre_top_grid(ratings, movies).agg(F.sum("n_pairs"), F.sum("n_ratings")).first()
    counts = exploration.user_genre_top_counts(ratings, movies).agg(F.count("*"), F.sum("n")).first()
    assert tuple(grid) == tuple(counts)


def test_boosted_model_scores_every_event(spark):
    d = tables("sf0.01")
    out = jobs.boosted_residual_model(spark, d)
    events = jobs._feed_events(spark, d, jobs.build_model_frame(spark, d))
    rmse = out.agg(*[F.sqrt(F.avg(F.pow(F.col("rating") - F.col(c), 2))) for c in
                     ("additive_prediction", "boosted_prediction")], F.count("boosted_prediction")).first()
    assert rmse[2] == events.count()
    assert rmse[1] <= rmse[0] * 1.01
