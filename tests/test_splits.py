"""Laws of the seeded stratified splits and the approximate sample."""

import math

import pytest
from pyspark.sql import functions as F

from halfstar.operators.sampling import bernoulli_sample, exact_stratified_draw, quartile_strata
from halfstar.plans import jobs, splits
from halfstar.sources.tables import Archive

from .conftest import tables


@pytest.fixture(scope="module")
def ratings(spark):
    return Archive(spark, tables("sf0.01")).ratings(with_row_id=True)


def _drawn_ids(df):
    return {r.row_id for r in df.where("drawn").select("row_id").collect()}


def test_exact_quota_per_stratum_and_partition_independence(ratings):
    rated = ratings.where("rating is not null")
    a = exact_stratified_draw(quartile_strata(rated.repartition(7), "rating"), 0.1, 1)
    b = exact_stratified_draw(quartile_strata(rated.repartition(3, "user_id"), "rating"), 0.1, 1)
    assert _drawn_ids(a) == _drawn_ids(b)
    for r in a.groupBy("stratum").agg(F.count("*").alias("n"), F.sum(F.col("drawn").cast("int")).alias("k")).collect():
        assert r.k == math.ceil(r.n / 10)


def test_decimal_quota_is_exact(spark):
    # 30 rows in one stratum: 0.1 * 30 must give exactly 3, not 4.
    df = spark.createDataFrame([(i, 3.0) for i in range(30)], "row_id long, rating double")
    out = exact_stratified_draw(quartile_strata(df, "rating"), 0.1, 1)
    assert out.where("drawn").count() == 3


def test_holdout_split_laws(spark, ratings):
    split = splits.holdout_split(ratings)
    assert split.count() == ratings.count()
    dev, hold = split.where("not holdout"), split.where("holdout")
    assert hold.where("rating is null").count() == 0
    assert hold.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert hold.join(dev.select("item_id").distinct(), "item_id", "left_anti").count() == 0
    strata = quartile_strata(split.where("rating is not null"), "rating")
    for r in strata.groupBy("stratum").agg(F.count("*").alias("n"),
                                           F.sum(F.col("holdout").cast("int")).alias("k")).collect():
        assert r.k <= math.ceil(r.n / 10)


def test_sole_rating_goes_back_or_is_dropped(spark):
    # User 9 has one rating; drawing it would leave the user unseen.
    rows = [(i, 1 + i % 5, 10 + i % 3, float(1 + i % 5), 1000 + i) for i in range(40)] + [(99, 9, 10, 3.0, 5000)]
    df = spark.createDataFrame(rows, "row_id long, user_id long, item_id long, rating double, ts long")
    for seed in range(6):
        split = splits.holdout_split(df, 0.5, seed)
        assert split.where("user_id = 9 and holdout").count() == 0
        frame = df.withColumn("rating_z", F.col("rating")).withColumn("genres", F.lit("A")) \
            .withColumn("bin", F.lit(1)).withColumn("freq_z", F.lit(0.0))
        tt = splits.train_test_split(frame, 0.5, seed)
        status = tt.where("user_id = 9").first().split
        drawn = exact_stratified_draw(quartile_strata(df, "rating"), 0.5, seed).where("row_id = 99").first().drawn
        assert status == ("dropped" if drawn else "train")


def test_train_test_split_laws(spark):
    out = jobs.train_test_split(spark, tables("sf0.01"))
    train, test = out.where("split = 'train'"), out.where("split = 'test'")
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert test.join(train.select("item_id").distinct(), "item_id", "left_anti").count() == 0


def test_bernoulli_sample_bounds_and_rerun(spark):
    out = jobs.approx_stratified_sample(spark, tables("sf0.01"))
    again = jobs.approx_stratified_sample(spark, tables("sf0.01"))
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0
    rated = quartile_strata(Archive(spark, tables("sf0.01")).ratings().where("rating is not null"), "rating")
    sizes = {r.stratum: r["count"] for r in rated.groupBy("stratum").count().collect()}
    for r in out.groupBy("stratum").count().collect():
        n = sizes[r.stratum]
        assert abs(r["count"] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_approx_answers_within_bounds(spark):
    d = tables("sf0.01")
    r = Archive(spark, d).ratings()
    est = jobs.approx_distinct_counts(spark, d).first()
    exact = r.agg(F.count_distinct("user_id").alias("users"), F.count_distinct("item_id").alias("items"),
                  F.count_distinct("ts").alias("timestamps"),
                  F.count_distinct("user_id", "item_id").alias("pairs")).first()
    for k in ["users", "items", "timestamps", "pairs"]:
        assert abs(est[k] - exact[k]) <= 0.05 * exact[k]
    means = sorted(x[1] for x in r.where("rating is not null").groupBy("item_id").agg(F.avg("rating")).collect())
    n = len(means)
    for row in jobs.approx_item_mean_quantiles(spark, d).collect():
        ranks = [i + 1 for i, v in enumerate(means) if abs(v - row.value) <= 1e-9]
        assert ranks and min(abs(k - math.ceil(row.q * n)) for k in ranks) <= 0.01 * n + 1
    counts = {x.item_id: x["count"] for x in r.where("rating is not null").groupBy("item_id").count().collect()}
    top = jobs.approx_top_items(spark, d).collect()
    assert all(abs(t.est - counts[t.item_id]) <= 0.001 * sum(counts.values()) for t in top)


def test_stored_frame_is_not_stored_again(spark, tmp_path):
    rows = [(i, i % 5, i % 4, float(i % 5 + 1)) for i in range(40)] + [(40, 99, 1, 3.0)]
    spark.createDataFrame(rows, "row_id long, user_id long, item_id long, rating double").write.parquet(str(tmp_path / "frame"))
    split = splits.train_test_split(spark.read.parquet(str(tmp_path / "frame")), 0.5)
    assert any("/frame/" in file for file in split.inputFiles())
    found = split.collect()
    train = [r for r in found if r.split == "train"]
    assert len(found) == 41 and {r.split for r in found} <= {"train", "test", "dropped"}
    for r in found:
        seen = r.user_id in {t.user_id for t in train} and r.item_id in {t.item_id for t in train}
        assert r.split == "train" or (r.split == "test") == seen
