"""Raw deliveries: accounting of every line, idempotent merges."""

from pyspark.sql import functions as F

from halfstar.plans import deliveries, jobs
from halfstar.session import TableStore
from halfstar.sources.deliveries import ingest_rating_lines, parse_catalog_lines
from halfstar.sources.tables import Archive

from .conftest import tables


def test_every_rating_line_is_accounted_for(spark):
    lines = Archive(spark, tables("odd")).rating_lines()
    result = ingest_rating_lines(lines)
    assert result.valid.count() + result.quarantine.count() + result.skipped.count() == lines.count()
    assert result.quarantine.where("reason is null").count() == 0


def test_rating_line_rules(spark):
    # Invented delivery lines, one per rule.
    raw = ["userId::movieId::rating::timestamp", "", " \t", "1::2::4::100\r", "1::2::4.0::100",
           " 3 :: 4 :: 0.5 :: 7 ", "1::2::3,5::100", "1::2::NA::100", "1::2::3.3::100", "1::2::6::100",
           "1::2::0::100", "1::2::4::100.5", "x1::2::4::100", "1::2::4", "1::2::4::100::9", "1\t::2::4::100",
           "0::2::4::100", "1::2::-1::100"]
    df = spark.createDataFrame(list(enumerate(raw, 1)), "line_no long, value string")
    res = ingest_rating_lines(df)
    valid = {r.line_no: (r.user_id, r.item_id, r.rating, r.ts) for r in res.valid.collect()}
    assert valid == {4: (1, 2, 4.0, 100), 5: (1, 2, 4.0, 100), 6: (3, 4, 0.5, 7), 16: (1, 2, 4.0, 100)}
    assert res.skipped.count() == 3 and res.quarantine.count() == len(raw) - 3 - 4


def test_catalog_line_rules(spark):
    # Invented catalog lines.
    raw = ["1::a::b::c", "2::a", "", "  7 ::Title (1990)::Drama\r", "x::T::G", "3:: ::G", "0::T::G"]
    df = spark.createDataFrame(list(enumerate(raw, 1)), "line_no long, value string")
    out = {r.line_no: (r.item_id, r.title, r.genres, r.valid) for r in parse_catalog_lines(df).collect()}
    assert out[1] == (1, "a", "b::c", True) and out[2] == (2, "a", "", True)
    assert 3 not in out and out[4] == (7, "Title (1990)", "Drama", True)
    assert out[5][3] is False and out[6][3] is False and out[7][0] is None


def test_upsert_is_idempotent(spark):
    a = Archive(spark, tables("sf0.01"))
    once, _ = deliveries.upsert_catalog(a.movies(), a.catalog_lines())
    twice, _ = deliveries.upsert_catalog(once, a.catalog_lines())
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy("item_id").count().where("count > 1").count() == 0


def test_append_twice_appends_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = jobs.append_rating_delivery(spark, tables("sf0.01"), store).count()
    second = jobs.append_rating_delivery(spark, tables("sf0.01"), store).count()
    assert first > 0 and second == 0
    assert store.read("ratings_appended").count() == first


def test_report_inventory_matches_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "report"))
    inv = {r.name: r.n_rows for r in jobs.render_analysis_tables(spark, tables("sf0.01"), store).collect()}
    assert len(inv) == 27
    assert inv["rating_summary"] == 3 and inv["weekday_hour_correlation_matrix"] == 16
    assert inv["ratings_by_year"] == store.read("ratings_by_year").count()


def test_unseen_holdout_day_has_no_bin(spark):
    from halfstar.plans import features
    ratings = spark.createDataFrame([(1, 10, 4.0, 0), (2, 10, 3.0, 86400 * 200)], "user_id long, item_id long, rating double, ts long")
    movies = spark.createDataFrame([(10, "T (1990)", "A")], "item_id long, title string, genres string")
    dev = features.development_rows(ratings, movies)
    stats = features.fit_feature_stats(dev)
    cal = features.time_bin_calendar(dev, stats)
    hold = spark.createDataFrame([(1, 10, 5.0, 86400 * 100), (1, 10, 2.0, 0)], "user_id long, item_id long, rating double, ts long")
    out = {r.day.toordinal(): r.bin for r in features.holdout_features(hold, movies, cal, stats).collect()}
    assert sorted(out.values(), key=lambda b: b is None) == [1, None]
    assert F is not None
