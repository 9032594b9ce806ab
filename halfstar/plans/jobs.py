"""Runnable jobs: one function per named query, taking a session and the
folder that holds the ``<table>.parquet`` tables.

Jobs that must persist results (a merged catalog, quarantined lines, the
model frame, fitted models) write them to a fresh ``TableStore`` below the
session's checkpoint folder unless a store is passed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.plans import (backtest, deliveries, effects, erasure, evaluation, exploration, features, history, profiles,
                            recommend, segments, splits)
from halfstar.operators.relational import rated
from halfstar.plans.features import FRAME_COLUMNS
from halfstar.session import TableStore, materialize, user_layout
from halfstar.sources.deliveries import ingest_rating_lines as _ingest
from halfstar.sources.deliveries import parse_catalog_lines as _parse_catalog
from halfstar.sources.tables import Archive, with_copies, with_row_ids
from halfstar.versions import VersionedTables


def _archive(spark: SparkSession, tables_dir: str) -> Archive:
    return Archive(spark, tables_dir)


def _store(spark: SparkSession, store: TableStore | None, label: str) -> TableStore:
    return store if store is not None else TableStore.fresh(spark, label)


# --- loading and deliveries -------------------------------------------------

def load_development_rows(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    a = _archive(spark, tables_dir)
    rows = profiles.load_development_rows(a.ratings(), a.movies())
    return _store(spark, store, "development").write(rows, "development")


def parse_catalog_lines(spark, tables_dir) -> DataFrame:
    return _parse_catalog(_archive(spark, tables_dir).catalog_lines()).drop("id_text")


def ingest_rating_lines(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    result = _ingest(_archive(spark, tables_dir).rating_lines())
    _store(spark, store, "ingest").write(result.quarantine, "rating_lines_quarantine")
    return result.valid


def upsert_catalog(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    """Merge the catalog delivery into the store's catalog, or into ``movies`` the first time."""
    a = _archive(spark, tables_dir)
    tables = VersionedTables(_store(spark, store, "catalog"))
    merged, rejected = deliveries.upsert_catalog(tables.read("movies") or a.movies(), a.catalog_lines())
    tables.commit({"movies": merged, "catalog_lines_quarantine": rejected})
    return tables.read("movies")


def append_rating_delivery(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    """Append new delivered ratings to the store's archive extension.

    The archive is the given ratings table plus every row appended earlier
    to the store, so a rerun appends nothing.
    """
    a = _archive(spark, tables_dir)
    st = _store(spark, store, "append")
    archive = a.ratings()
    if st.exists("ratings_appended"):
        archive = archive.unionByName(st.read("ratings_appended", archive.schema))
    rows, quarantine = deliveries.append_rating_delivery(a.rating_lines(), archive)
    staged = st.write(rows, "append_staging")
    st.write(quarantine, "rating_lines_quarantine")
    st.append(staged, "ratings_appended")
    return staged


def delivery_refresh(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    """Take in both deliveries, refit the effects and publish new top-ten lists.

    The new ratings, the merged catalog, rejected lines, effects and lists
    become current together.  What an earlier run has taken in isn't new.
    """
    a = _archive(spark, tables_dir)
    tables = VersionedTables(_store(spark, store, "refresh"))
    merged, rejected_lines = deliveries.upsert_catalog(tables.read("movies") or a.movies(), a.catalog_lines())
    movies = materialize(merged)
    archive, appended = a.ratings(), tables.read("ratings_appended")
    if appended is not None:
        archive = archive.unionByName(appended)
    rows, rejected_ratings = deliveries.append_rating_delivery(a.rating_lines(), archive)
    new = materialize(rows)
    archive = archive.unionByName(new)
    frame, _ = features.model_frame(features.development_rows(archive, movies))
    frame = materialize(frame)
    model = effects.fit_additive_effects(frame, 5.0, effects=[("item", "item_id"), ("user", "user_id")])
    lists = (recommend.recommend_top_items(model, frame, archive, movies).join(movies.select("item_id", "title"), "item_id")
             .select("user_id", "rank", "item_id", "title", "score"))
    tables.commit({"movies": movies, "catalog_lines_quarantine": rejected_lines, "rating_lines_quarantine": rejected_ratings,
                   "effects": model.to_long(), "lists": lists}, added={"ratings_appended": new})
    return tables.read("lists")


def forget_users(spark, tables_dir, user_ids=(13, 9999999), store: TableStore | None = None) -> DataFrame:
    """Delete all rows of the users and refit the effects without them.

    The tables without these rows, the new effects and the report become current
    together, so a stopped deletion can simply be run again.
    """
    a = _archive(spark, tables_dir)
    tables = VersionedTables(_store(spark, store, "forget"))
    own, lines = erasure.of_users(user_ids), erasure.line_of_users(user_ids)
    affected = {"ratings": (tables.read("ratings") or a.ratings(), own),
                "rating_feed": (tables.read("rating_feed") or a.rating_feed(), own),
                "rating_lines": (tables.read("rating_lines") or a.rating_lines(), lines)}
    left = {name: rows.where(~gone) for name, (rows, gone) in affected.items()}
    frame, _ = features.model_frame(features.development_rows(left["ratings"], a.movies()))
    model = effects.fit_additive_effects(materialize(frame), 5.0)
    tables.commit({**left, "effects_lambda_5": model.to_long(), "removal_report": erasure.removal_report(affected)})
    return tables.read("removal_report")


# --- exploration ---------------------------------------------------------------

def _rm(fn):
    def job(spark, tables_dir):
        a = _archive(spark, tables_dir)
        return fn(a.ratings(), a.movies())
    job.__doc__ = fn.__doc__
    return job


def _r(fn):
    def job(spark, tables_dir):
        return fn(_archive(spark, tables_dir).ratings())
    job.__doc__ = fn.__doc__
    return job


rating_summary = _r(exploration.rating_summary)
item_average_histogram = _r(exploration.item_average_histogram)
user_average_histogram = _r(exploration.user_average_histogram)
group_mean_summary = _r(exploration.group_mean_summary)
genre_descriptors = _rm(exploration.genre_descriptors)
top_genres = _rm(exploration.top_genres)
genre_index = _rm(exploration.genre_index)
genre_family_sizes = _rm(exploration.genre_family_sizes)
user_genre_counts = _rm(exploration.user_genre_counts)
user_genre_top_counts = _rm(exploration.user_genre_top_counts)
user_genre_grid = _rm(exploration.user_genre_grid)
top_ratings_by_token_count = _rm(exploration.top_ratings_by_token_count)
ratings_by_year = _r(exploration.ratings_by_year)
year_rating_grid = _r(exploration.year_rating_grid)
ratings_by_release_year = _rm(exploration.ratings_by_release_year)
titles_by_release_year = _rm(exploration.titles_by_release_year)
release_lag_ratings = _rm(exploration.release_lag_ratings)
ratings_by_month = _r(exploration.ratings_by_month)
genres_by_month = _rm(exploration.genres_by_month)
ratings_by_day_of_month = _r(exploration.ratings_by_day_of_month)
ratings_by_weekday_hour = _r(exploration.ratings_by_weekday_hour)
ratings_by_hour = _r(exploration.ratings_by_hour)
user_daily_activity = _r(exploration.user_daily_activity)
mean_ratings_per_user_day = _r(exploration.mean_ratings_per_user_day)
user_genre_top_grid = _rm(exploration.user_genre_top_grid)
weekday_hour_trend_band = _r(exploration.weekday_hour_trend_band)
user_cohort_activity = _r(exploration.user_cohort_activity)


def holdout_ratings_per_user_day(spark, tables_dir) -> DataFrame:
    """Mean ratings per user and day in the rating delivery."""
    return exploration.mean_ratings_per_user_day(_ingest(_archive(spark, tables_dir).rating_lines()).valid)


year_mean_correlation = _r(exploration.year_mean_correlation)
weekday_hour_correlation_matrix = _r(exploration.weekday_hour_correlation_matrix)
weekday_hour_trend = _r(exploration.weekday_hour_trend)
normality_by_group = _r(exploration.normality_by_group)

# --- profiles and quality ---------------------------------------------------------

user_profile = _r(profiles.user_profile)
item_profile = _rm(profiles.item_profile)
dataset_profile = _rm(profiles.dataset_profile)
orphan_ratings = _rm(profiles.orphan_ratings)
duplicate_rating_report = _r(profiles.duplicate_rating_report)
latest_ratings = _r(profiles.latest_ratings)
rerated_pairs = _r(profiles.rerated_pairs)
user_day_bursts = _r(profiles.user_day_bursts)
half_star_adoption = _r(profiles.half_star_adoption)
approx_distinct_counts = _r(profiles.approx_distinct_counts)
approx_item_mean_quantiles = _r(profiles.approx_item_mean_quantiles)
approx_top_items = _r(profiles.approx_top_items)


def catalog_quality_report(spark, tables_dir) -> DataFrame:
    return profiles.catalog_quality_report(_archive(spark, tables_dir).movies())


def feed_lateness_profile(spark, tables_dir) -> DataFrame:
    return profiles.feed_lateness_profile(_archive(spark, tables_dir).rating_feed())


# --- features and model ---------------------------------------------------------


def _dev(spark, tables_dir) -> DataFrame:
    a = _archive(spark, tables_dir)
    return features.development_rows(a.ratings(), a.movies())


def _frame(spark, tables_dir, store: TableStore, copies: bool = False):
    """Build, write and read back the model frame of the archive, stored by user.

    Only the ratings move, before their movie's genres join them.  Sampling
    needs the ``copies`` of a rating told apart.
    """
    a, dev = _archive(spark, tables_dir), _dev(spark, tables_dir)
    stats = features.fit_feature_stats(dev)
    layout = user_layout(spark, stats.n_rows)
    ratings = rated(a.ratings()).repartition(*layout)
    frame, _ = features.model_frame(features.development_rows(with_copies(ratings) if copies else ratings, a.movies()), stats)
    return store.write(frame, "model_frame", layout=layout), stats, dev


def _write_holdout_split(archive: Archive, store: TableStore, name: str) -> tuple[DataFrame, tuple[int, str]]:
    """Write the archive's ratings, split and stored by user; also returns the layout.

    One table, partitioned by the flag: holdout=false is the development table
    and holdout=true the hold-out table.
    """
    ratings = archive.ratings()
    layout = user_layout(archive.spark, ratings.count())
    rows = with_row_ids(materialize(with_copies(ratings.repartition(*layout)), layout))
    return store.write(splits.holdout_split(rows).drop("row_id"), name, partition_by=["holdout"], layout=layout), layout


def time_bin_calendar(spark, tables_dir) -> DataFrame:
    return features.time_bin_calendar(_dev(spark, tables_dir))


def user_day_frequency(spark, tables_dir) -> DataFrame:
    return features.user_day_frequency(_dev(spark, tables_dir))


def build_model_frame(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    frame, _, _ = _frame(spark, tables_dir, _store(spark, store, "frame"))
    return frame.select(*FRAME_COLUMNS)


def _fit(spark, tables_dir, lam, store=None):
    st = _store(spark, store, "model")
    frame, stats, _ = _frame(spark, tables_dir, st)
    return effects.fit_additive_effects(frame, lam), frame, stats, st


def sequential_effects(spark, tables_dir) -> DataFrame:
    model, *_ = _fit(spark, tables_dir, 0.0)
    return model.to_long()


def fit_regularized_effects(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    model, _, _, st = _fit(spark, tables_dir, 5.0, store)
    return st.write(model.to_long(), "effects_lambda_5")


def raw_vs_shrunk_effects(spark, tables_dir) -> DataFrame:
    st = TableStore.fresh(spark, "model")
    frame, _, _ = _frame(spark, tables_dir, st)
    raw_model, shrunk_model = effects.fit_additive_effects_for(frame, [0.0, 5.0])
    raw = raw_model.to_long().where("effect != 'mean'")
    shrunk = shrunk_model.to_long().where("effect != 'mean'")
    joined = raw.alias("r").join(shrunk.alias("s"), (F.col("r.effect") == F.col("s.effect"))
                                 & F.col("r.key").eqNullSafe(F.col("s.key")), "full")
    return joined.select(F.coalesce("s.effect", "r.effect").alias("effect"),
                         F.coalesce("s.key", "r.key").alias("key"),
                         F.col("r.b").alias("b_raw"), F.col("s.b").alias("b_shrunk"),
                         F.coalesce("s.n", "r.n").alias("n"))


def effect_distributions(spark, tables_dir) -> DataFrame:
    from halfstar.operators.histogram import histogram
    long = sequential_effects(spark, tables_dir).where("effect != 'mean'")
    return histogram(long, "b", 35, by=["effect"], few_groups=True).select("effect", "bin", "lower", "upper", "count")


def rmse_by_model_depth(spark, tables_dir) -> DataFrame:
    st = TableStore.fresh(spark, "model")
    frame, stats, _ = _frame(spark, tables_dir, st)
    m0, m5 = effects.fit_additive_effects_for(frame, [0.0, 5.0])
    return evaluation.training_depth_rmse(m0, m5, frame, stats.rating_sd)


def _holdout_from_lines(spark, tables_dir, calendar, stats, id_cols=("line_no",)) -> DataFrame:
    a = _archive(spark, tables_dir)
    lines = _ingest(a.rating_lines()).valid
    return features.holdout_features(lines, a.movies(), calendar, stats, id_cols=list(id_cols))


def holdout_features(spark, tables_dir) -> DataFrame:
    dev = _dev(spark, tables_dir)
    stats = features.fit_feature_stats(dev)
    return _holdout_from_lines(spark, tables_dir, features.time_bin_calendar(dev, stats), stats).drop("rating")


def validation_rmse(spark, tables_dir) -> DataFrame:
    model, frame, stats, _ = _fit(spark, tables_dir, 5.0)
    calendar = frame.select("day", "bin").distinct()
    return evaluation.validation_rmse(model, _holdout_from_lines(spark, tables_dir, calendar, stats))


def effect_gain_test(spark, tables_dir) -> DataFrame:
    model, frame, stats, _ = _fit(spark, tables_dir, 5.0)
    calendar = frame.select("day", "bin").distinct()
    return evaluation.effect_gains(model, _holdout_from_lines(spark, tables_dir, calendar, stats, ["ts"]), frame)


def user_genre_effects(spark, tables_dir) -> DataFrame:
    model, frame, _, _ = _fit(spark, tables_dir, 5.0)
    return effects.user_genre_effects(model, frame)


def point_in_time_features(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    rows = history.point_in_time_features(_archive(spark, tables_dir).ratings())
    return _store(spark, store, "history").write(rows, "point_in_time_features")


def _sweep_inputs(spark, tables_dir):
    st = TableStore.fresh(spark, "sweep")
    frame, stats, _ = _frame(spark, tables_dir, st)
    test = evaluation.feed_test_rows(_archive(spark, tables_dir).rating_feed(), frame,
                                     stats.rating_mean, stats.rating_sd)
    return frame, test, stats


def lambda_sweep(spark, tables_dir) -> DataFrame:
    frame, test, stats = _sweep_inputs(spark, tables_dir)
    return evaluation.lambda_sweep(frame, test, rating_sd=stats.rating_sd)


def best_lambda(spark, tables_dir) -> DataFrame:
    return evaluation.best_lambda(lambda_sweep(spark, tables_dir))


def per_effect_lambda_tuning(spark, tables_dir) -> DataFrame:
    frame, test, _ = _sweep_inputs(spark, tables_dir)
    return evaluation.per_effect_lambda_tuning(frame, test)


def holdout_split(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    split, _ = _write_holdout_split(_archive(spark, tables_dir), _store(spark, store, "holdout"), "split")
    return split.select("user_id", "item_id", "rating", "ts", "holdout")


def train_test_split(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    st = _store(spark, store, "traintest")
    frame, _, _ = _frame(spark, tables_dir, st, copies=True)
    # Partitioned by split: split=train and split=test are the two sets.
    split = st.write(splits.train_test_split(with_row_ids(frame)).drop("row_id"), "split", partition_by=["split"])
    return split.select("user_id", "item_id", "rating_z", "genres", "bin", "freq_z", "split")


def model_comparison(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    """Hold-out cut, features, train/test split, 11 test models and validation."""
    st = _store(spark, store, "comparison")
    a = _archive(spark, tables_dir)
    cut, layout = _write_holdout_split(a, st, "holdout_split")
    development = cut.where(~F.col("holdout")).drop("holdout")
    holdout = cut.where("holdout").drop("holdout")
    dev = features.development_rows(development, a.movies())
    frame, stats = features.model_frame(dev)
    frame = st.write(frame, "model_frame", layout=layout)
    split = st.write(splits.train_test_split(with_row_ids(frame)).drop("row_id"), "train_test_split", partition_by=["split"],
                     layout=layout)
    train = split.where("split = 'train'")
    test = split.where("split = 'test'")
    m0, m5 = effects.fit_additive_effects_for(train, [0.0, 5.0])
    st.write(m5.to_long(), "effects_lambda_5")
    calendar = frame.select("day", "bin").distinct()
    valid = features.holdout_features(holdout.where(F.col("rating").isNotNull()), a.movies(), calendar, stats)
    ledger = evaluation.comparison_ledger(m0, m5, test, valid)
    return st.write(ledger.select("step", "model", "lam", "data", "rmse", "n_scored", "n_total"), "ledger")


def item_time_bin_effects(spark, tables_dir) -> DataFrame:
    model, frame, _, _ = _fit(spark, tables_dir, 5.0)
    return effects.shrunk_group_effect(effects.residuals(model, frame), ["item_id", "bin"], 5.0)


def user_drift_effect(spark, tables_dir) -> DataFrame:
    model, frame, _, _ = _fit(spark, tables_dir, 5.0)
    r = effects.residuals(model, frame).withColumn("t", F.unix_date("day").cast("double"))
    means = r.groupBy("user_id").agg(F.avg("t").alias("t_mean"), F.count("*").cast("bigint").alias("n"))
    dev = F.signum(F.col("t") - F.col("t_mean")) * F.pow(F.abs(F.col("t") - F.col("t_mean")), 0.4)
    sums = (r.join(means, "user_id").withColumn("dev", dev).groupBy("user_id", "t_mean", "n")
            .agg(F.sum(F.col("r") * F.col("dev")).alias("sxy"), F.sum(F.col("dev") * F.col("dev")).alias("sxx")))
    return sums.select("user_id", "t_mean", F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx")).alias("alpha"), "n")


def half_star_era_effect(spark, tables_dir) -> DataFrame:
    model, frame, _, _ = _fit(spark, tables_dir, 5.0)
    start = frame.where(F.col("rating") != F.floor("rating")).agg(F.min("ts")).first()[0]
    r = effects.residuals(model, frame)
    era = F.lit("whole") if start is None else F.when(F.col("ts") >= F.lit(start), "half").otherwise("whole")
    return (effects.shrunk_group_effect(r.withColumn("era", era), ["era"], 5.0)
            .select("era", F.lit(start).cast("bigint").alias("era_start"), "b", "n"))


def recommend_top_items(spark, tables_dir) -> DataFrame:
    st = TableStore.fresh(spark, "recommend")
    frame, _, _ = _frame(spark, tables_dir, st)
    model = effects.fit_additive_effects(frame, 5.0, effects=[("item", "item_id"), ("user", "user_id")])
    a = _archive(spark, tables_dir)
    return recommend.recommend_top_items(model, frame, a.ratings(), a.movies())


def user_genre_menus(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    """Write each user's start page: the best unrated movies of their three favourite genres."""
    model, frame, _, st = _fit(spark, tables_dir, 5.0, store)
    tastes = effects.user_genre_effects(model, frame)
    scores = effects.fit_additive_effects(frame, 5.0, effects=[("item", "item_id"), ("user", "user_id")])
    a = _archive(spark, tables_dir)
    return st.write(recommend.genre_menus(scores, tastes, a.ratings(), a.movies()), "menus")


def taste_segments(spark, tables_dir, k: int = 8, seed: int = 1, store: TableStore | None = None) -> DataFrame:
    """Group users by the genres they rate; the segments' sizes and centres go to the table ``segments``."""
    a, st = _archive(spark, tables_dir), _store(spark, store, "segments")
    members, centres = segments.taste_segments(a.ratings(), a.movies(), k=k, seed=seed)
    st.write(centres, "segments")
    return members


def recommendation_backtest(spark, tables_dir) -> DataFrame:
    """Check the top-ten lists against the five-star ratings of the feed."""
    st = TableStore.fresh(spark, "recommend")
    frame, _, _ = _frame(spark, tables_dir, st)
    model = effects.fit_additive_effects(frame, 5.0, effects=[("item", "item_id"), ("user", "user_id")])
    a = _archive(spark, tables_dir)
    lists = st.write(recommend.recommend_top_items(model, frame, a.ratings(), a.movies()), "lists")
    candidates = model.tables["item"].join(a.movies().select("item_id"), "item_id", "left_semi")
    return backtest.recommendation_backtest(lists, candidates, a.ratings(), a.rating_feed())


def similar_items(spark, tables_dir) -> DataFrame:
    # All steps up to the stored distances are by user, so the ratings move once.
    ratings = _archive(spark, tables_dir).ratings().repartition("user_id")
    return recommend.similar_items(profiles.latest_ratings(ratings))


yearly_backtest = _r(backtest.yearly_backtest)


def approx_stratified_sample(spark, tables_dir) -> DataFrame:
    """Seeded Bernoulli 10% sample of rated rows, per rating-quartile stratum."""
    from halfstar.operators.relational import rated
    from halfstar.operators.sampling import bernoulli_sample, quartile_strata
    r = rated(_archive(spark, tables_dir).ratings(with_row_id=True))
    return bernoulli_sample(quartile_strata(r, "rating"), 0.1, seed=1).select(
        "user_id", "item_id", "rating", "ts", "stratum")


# Results of the descriptive report, in report order.
REPORT_TABLES = [
    "rating_summary", "item_average_histogram", "user_average_histogram", "group_mean_summary",
    "genre_descriptors", "top_genres", "genre_index", "genre_family_sizes", "user_genre_counts",
    "user_genre_top_counts", "user_genre_grid", "top_ratings_by_token_count", "ratings_by_year",
    "year_rating_grid", "ratings_by_release_year", "titles_by_release_year", "ratings_by_month",
    "genres_by_month", "ratings_by_day_of_month", "ratings_by_weekday_hour", "ratings_by_hour",
    "user_daily_activity", "mean_ratings_per_user_day", "year_mean_correlation",
    "weekday_hour_correlation_matrix", "weekday_hour_trend", "normality_by_group",
]


def render_analysis_tables(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    """Compute every exploratory result, write each as a table, return an inventory."""
    st = _store(spark, store, "report")
    counts = []
    for name in REPORT_TABLES:
        written = st.write(globals()[name](spark, tables_dir), name)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "name string, n_rows bigint")


def backfit_effects(spark, tables_dir) -> DataFrame:
    """The exact minimiser of the squared error with penalty 5 on all effects."""
    frame, _, _ = _frame(spark, tables_dir, TableStore.fresh(spark, "backfit"))
    return effects.joint_effects(frame, 5.0).to_long()


def _feed_events(spark, tables_dir, frame) -> DataFrame:
    """Rated feed events (first delivery each) whose user and movie are in the frame."""
    from halfstar.plans.profiles import first_deliveries
    ev = first_deliveries(_archive(spark, tables_dir).rating_feed()).select(
        "event_id", "e.user_id", "e.item_id", "e.rating", "e.ts").where(F.col("rating").isNotNull())
    return (ev.join(frame.select("item_id").distinct(), "item_id", "left_semi")
            .join(frame.select("user_id").distinct(), "user_id", "left_semi"))


def factor_model_ratings(spark, tables_dir) -> DataFrame:
    """Additive item and user effects plus a low-rank factor model, scored on the feed."""
    from halfstar.plans import learners
    st = TableStore.fresh(spark, "factors")
    frame, stats, _ = _frame(spark, tables_dir, st)
    baseline = effects.fit_additive_effects(frame, 5.0, effects=learners.ITEM_USER)
    test = _feed_events(spark, tables_dir, frame)
    return learners.factor_model_predictions(frame, test, baseline, stats.rating_mean, stats.rating_sd)


def boosted_residual_model(spark, tables_dir) -> DataFrame:
    """Boosted trees on the five-effect residual, trained on the archive, scored on the feed."""
    from halfstar.plans import learners
    st = TableStore.fresh(spark, "boosted")
    frame, stats, _ = _frame(spark, tables_dir, st)
    model = effects.fit_additive_effects(frame, 5.0)
    a = _archive(spark, tables_dir)
    test = features.delivery_features(_feed_events(spark, tables_dir, frame), a.movies(), stats,
                                      id_cols=["event_id"])
    scored = learners.boosted_residual_model(frame, test, model, a.movies())
    def stars(col):
        return F.lit(float(stats.rating_mean)) + F.lit(float(stats.rating_sd)) * F.col(col)
    return scored.select("event_id", "user_id", "item_id", "rating",
                         stars("base").alias("additive_prediction"), stars("boosted").alias("boosted_prediction"))


# 2009-03-01 00:00 UTC: feed ratings before it teach the blend, later ones are predicted.
BLEND_FROM = 1_235_865_600


def blended_predictions(spark, tables_dir, store: TableStore | None = None) -> DataFrame:
    """Predict the later feed ratings by a blend of three models that the earlier ones weigh.

    The models are the item and user effects, a factor model and boosted trees,
    all fitted on the archive.  The store gets the weights and every
    prediction's RMSE.
    """
    from halfstar.plans import learners
    st = _store(spark, store, "blend")
    frame, stats, _ = _frame(spark, tables_dir, st)
    movies = _archive(spark, tables_dir).movies()
    model = effects.fit_additive_effects(frame, 5.0)
    events = materialize(_feed_events(spark, tables_dir, frame))
    pair = effects.fit_additive_effects(frame, 5.0, effects=learners.ITEM_USER)

    def stars(z):
        return F.lit(float(stats.rating_mean)) + F.lit(float(stats.rating_sd)) * F.col(z)

    additive = pair.predict(events, out="z").select("event_id", "ts", "rating", stars("z").alias("additive"))
    factor = learners.factor_model_predictions(frame, events, pair, stats.rating_mean, stats.rating_sd)
    boosted = learners.boosted_residual_model(
        frame, features.delivery_features(events, movies, stats, id_cols=["event_id"]), model, movies)
    rows = materialize(additive.join(factor.withColumnRenamed("prediction", "factor"), "event_id")
                       .join(boosted.select("event_id", stars("boosted").alias("boosted")), "event_id"))
    weights = learners.blend_weights(rows.where(F.col("ts") < BLEND_FROM), "additive", ["factor", "boosted"])
    st.write(spark.createDataFrame(list(weights.items()), "term string, weight double"), "blend_weights")
    found = st.write(rows.where(F.col("ts") >= BLEND_FROM).withColumn("blend", learners.blended("additive", weights))
                     .select("event_id", "rating", "additive", "factor", "boosted", "blend"), "blended_predictions")
    st.write(found.agg(*[effects.rmse_all("rating", c).alias(c) for c in ("additive", "factor", "boosted", "blend")]), "blend_rmse")
    return found


def item_time_drift_report(spark, tables_dir) -> DataFrame:
    """Mean rating per movie and 70-day bin, with its gap to the movie's overall mean.

    The data behind a per-movie time effect: how far each movie's ratings in
    one period sit from its ratings overall.
    """
    from halfstar.operators.relational import computed_lookup
    dev = _dev(spark, tables_dir)
    first = dev.agg(F.min("day")).first()[0]
    per_bin = (dev.withColumn("bin", features.bin_of_day("day", first)).groupBy("item_id", "bin")
               .agg(F.count("*").cast("bigint").alias("n"), F.avg("rating").alias("mean")))
    overall = dev.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    return (per_bin.join(computed_lookup(overall), "item_id")
            .select("item_id", "bin", "n", "mean", (F.col("mean") - F.col("item_mean")).alias("drift")))


def feed_catalog_gaps(spark, tables_dir) -> DataFrame:
    a = _archive(spark, tables_dir)
    return profiles.feed_catalog_gaps(a.rating_feed(), a.movies())


def user_recommendation_coverage(spark, tables_dir) -> DataFrame:
    """How much of the catalog the top-ten lists reach: one row of counts and the share."""
    recs = recommend_top_items(spark, tables_dir)
    catalog = _archive(spark, tables_dir).movies().select("item_id").distinct().count()
    return recs.agg(F.count_distinct("user_id").cast("bigint").alias("n_users"),
                    F.count_distinct("item_id").cast("bigint").alias("n_recommended")).select(
        "n_users", F.lit(catalog).cast("bigint").alias("n_catalog"), "n_recommended",
        F.try_divide(F.col("n_recommended").cast("double"), F.lit(float(catalog))).alias("coverage"))
