"""Profiles and data-quality reports of the archive, catalog and feed.

Per-key statistics are plain aggregates (partial aggregation absorbs a hot
user or movie).  Where one key needs several distinct counts, each distinct
count is its own two-level aggregate, and the per-key results are joined on
the key, instead of one aggregate with several DISTINCT expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions import calendar as cal
from halfstar.functions.text import release_year
from halfstar.operators.relational import broadcast_if_bounded, rated

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def load_development_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with its movie's title and genres (null when unknown)."""
    catalog = broadcast_if_bounded(movies.select("item_id", "title", "genres"))
    return ratings.join(catalog, "item_id", "left").select(*RATING_COLUMNS, "title", "genres")


def user_profile(ratings: DataFrame) -> DataFrame:
    """Volume, mean, breadth, time range, active days and busiest day per user."""
    base = ratings.groupBy("user_id").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.count("rating").cast("bigint").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    items = (ratings.select("user_id", "item_id").distinct().groupBy("user_id")
             .agg(F.count("*").cast("bigint").alias("n_items")))
    days = (ratings.groupBy("user_id", cal.rounded_day("ts").alias("day")).count()
            .groupBy("user_id").agg(F.count("*").cast("bigint").alias("active_days"),
                                    F.max("count").cast("bigint").alias("max_daily")))
    return (base.join(items, "user_id").join(days, "user_id")
            .select("user_id", "n_rows", "n_rated", "mean_rating", "n_items", "first_ts", "last_ts",
                    "active_days", "max_daily"))


def item_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog attributes with rating volume, mean, median, raters and first time."""
    stats = ratings.groupBy("item_id").agg(
        F.count("rating").cast("bigint").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.median("rating").cast("double").alias("median_rating"),
        F.min("ts").alias("first_ts"))
    raters = (ratings.where(F.col("rating").isNotNull()).select("item_id", "user_id").distinct()
              .groupBy("item_id").agg(F.count("*").cast("bigint").alias("n_users")))
    catalog = movies.select("item_id", "title", "genres", F.lit(True).alias("in_catalog"))
    joined = catalog.join(stats.join(raters, "item_id", "left"), "item_id", "full")
    return joined.select(
        "item_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "title", "genres",
        release_year("title").alias("release_year"),
        F.coalesce("n_rated", F.lit(0)).cast("bigint").alias("n_rated"),
        "mean_rating", "median_rating",
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"), "first_ts")


def dataset_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One-row profile: sizes, distinct keys, nulls, time range and repeats."""
    base = ratings.agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("rating").isNull(), 1)).cast("bigint").alias("n_null_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))

    def n_distinct(col: str, alias: str) -> DataFrame:
        return ratings.select(col).distinct().agg(F.count("*").cast("bigint").alias(alias))

    items = ratings.select("item_id").distinct()
    genres = (items.join(broadcast_if_bounded(movies.select("item_id", "genres")), "item_id", "left")
              .select("genres").distinct()
              .agg((F.count("genres") + F.max(F.col("genres").isNull().cast("int")))
                   .cast("bigint").alias("n_genres")))
    distinct_rows = ratings.select(*RATING_COLUMNS).distinct().agg(F.count("*").alias("n_distinct"))
    out = (base.crossJoin(n_distinct("user_id", "n_users")).crossJoin(n_distinct("item_id", "n_items"))
           .crossJoin(genres).crossJoin(n_distinct("ts", "n_timestamps")).crossJoin(distinct_rows))
    return out.select("n_rows", "n_null_rating", "n_users", "n_items",
                      F.coalesce("n_genres", F.lit(0)).cast("bigint").alias("n_genres"),
                      "n_timestamps", "first_ts", "last_ts",
                      (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_repeated"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movies missing from the catalog, with volume and time range."""
    per_item = ratings.groupBy("item_id").agg(
        F.count("*").cast("bigint").alias("n_rows"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    orphans = per_item.join(broadcast_if_bounded(movies.select("item_id")), "item_id", "left_anti")
    users = (ratings.join(orphans.select("item_id"), "item_id", "left_semi")
             .select("item_id", "user_id").distinct().groupBy("item_id")
             .agg(F.count("*").cast("bigint").alias("n_users")))
    return orphans.join(users, "item_id", "left").select(
        "item_id", "n_rows", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        "first_ts", "last_ts")


# Catalog defects reported by catalog_quality_report, in report order.
CATALOG_ISSUES = ["title_without_year", "title_edge_space", "title_shared", "no_genres", "long_title"]
LONG_TITLE_CHARS = 200


def catalog_quality_report(movies: DataFrame) -> DataFrame:
    """Counts of catalog defects, one row per issue even when none occurs."""
    shared = (movies.groupBy("title").agg(F.count_distinct("item_id").alias("k"))
              .where(F.col("k") >= 2).select("title", F.lit(True).alias("shared")))
    flagged = movies.join(shared, "title", "left").select(
        "item_id",
        F.struct(
            (~F.col("title").rlike(" \\([0-9]{4}\\)\\z")).alias("title_without_year"),
            (F.col("title").startswith(" ") | F.col("title").endswith(" ")).alias("title_edge_space"),
            F.coalesce("shared", F.lit(False)).alias("title_shared"),
            ((F.col("genres") == "") | (F.col("genres") == "(genre unknown)")).alias("no_genres"),
            (F.char_length("title") > LONG_TITLE_CHARS).alias("long_title"),
        ).alias("f"))
    counts = flagged.agg(*[
        F.struct(F.count(F.when(F.col(f"f.{i}"), 1)).cast("bigint").alias("n"),
                 F.min(F.when(F.col(f"f.{i}"), F.col("item_id"))).alias("first")).alias(i)
        for i in CATALOG_ISSUES])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("issue"), F.col(f"{i}.n").alias("n_movies"),
                 F.col(f"{i}.first").alias("first_item_id")) for i in CATALOG_ISSUES])))


def duplicate_rating_report(ratings: DataFrame) -> DataFrame:
    """Rows occurring more than once, with their number of copies."""
    return (ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").cast("bigint").alias("copies"))
            .where(F.col("copies") >= 2))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Latest rated row per (user, movie); ties on ts go to the larger rating."""
    latest = rated(ratings).groupBy("user_id", "item_id").agg(
        F.max(F.struct("ts", "rating")).alias("last"), F.count("*").cast("bigint").alias("n_rows"))
    return latest.select("user_id", "item_id", F.col("last.rating").alias("rating"),
                         F.col("last.ts").alias("ts"), "n_rows")


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs rated at two or more distinct times, with first and last rating."""
    pairs = rated(ratings).groupBy("user_id", "item_id").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.min(F.struct("ts", "rating")).alias("first"), F.max(F.struct("ts", "rating")).alias("last"))
    return (pairs.where(F.col("first.ts") < F.col("last.ts"))
            .select("user_id", "item_id", "n_rows", F.col("first.ts").alias("first_ts"),
                    F.col("last.ts").alias("last_ts"), F.col("first.rating").alias("first_rating"),
                    F.col("last.rating").alias("last_rating")))


def user_day_bursts(ratings: DataFrame, min_count: int = 50) -> DataFrame:
    """User-days with at least ``min_count`` rated rows."""
    return (rated(ratings).groupBy("user_id", cal.rounded_day("ts").alias("day"))
            .agg(F.count("*").cast("bigint").alias("n"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"), F.avg("rating").alias("mean_rating"))
            .where(F.col("n") >= min_count))


def half_star_adoption(ratings: DataFrame) -> DataFrame:
    """Monthly share of ratings that are not whole stars."""
    half = (F.col("rating") != F.floor("rating")).cast("int")
    return (rated(ratings).groupBy(cal.utc_month_start("ts").alias("month"))
            .agg(F.count("*").cast("bigint").alias("n"), F.sum(half).cast("bigint").alias("n_half"))
            .withColumn("share", F.col("n_half") / F.col("n")))


# Lateness buckets of feed_lateness_profile: name and upper bound in seconds
# (inclusive); the last bucket is open.
LATENESS_BUCKETS = [("le_1m", 60), ("1m_1h", 3600), ("1h_1d", 86400), ("1d_7d", 604800), ("gt_7d", None)]


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per event: its first delivery and its number of deliveries.

    The first delivery is the one with the smallest ``arrived_at``; should
    copies of one event disagree, the smallest ``ts`` among the earliest
    deliveries is taken.
    """
    return feed.groupBy("event_id").agg(
        F.min(F.struct("arrived_at", "ts", "user_id", "item_id", "rating")).alias("e"),
        F.count("*").alias("deliveries"))


def feed_lateness_profile(feed: DataFrame) -> DataFrame:
    """Events and redelivered copies per lateness bucket."""
    events = first_deliveries(feed)
    lag = (F.unix_micros(F.col("e.arrived_at")) - F.col("e.ts") * F.lit(1_000_000)) / F.lit(1_000_000.0)
    bucket = None
    for name, bound in LATENESS_BUCKETS:
        if bound is None:
            bucket = bucket.otherwise(F.lit(name))
        elif bucket is None:
            bucket = F.when(lag <= bound, F.lit(name))
        else:
            bucket = bucket.when(lag <= bound, F.lit(name))
    counted = (events.groupBy(bucket.alias("bucket"))
               .agg(F.count("*").alias("n_events"), F.sum(F.col("deliveries") - 1).alias("n_copies")))
    spark = feed.sparkSession
    names = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(LATENESS_BUCKETS)], "bucket string, pos int")
    return (F.broadcast(names).join(counted, "bucket", "left").orderBy("pos")
            .select("bucket", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
                    F.coalesce("n_copies", F.lit(0)).cast("bigint").alias("n_copies")))


# --- approximate answers in one pass ------------------------------------------

def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, items, timestamps and pairs."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"),
        F.approx_count_distinct("item_id", rsd).cast("bigint").alias("items"),
        F.approx_count_distinct("ts", rsd).cast("bigint").alias("timestamps"),
        F.approx_count_distinct(F.struct("user_id", "item_id"), rsd).cast("bigint").alias("pairs"))


def approx_item_mean_quantiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles of per-movie mean ratings from a quantile sketch."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    means = rated(ratings).groupBy("item_id").agg(F.avg("rating").alias("mean"))
    est = means.agg(F.percentile_approx("mean", qs, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("v").alias("value"))))


def approx_top_items(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-rated movies with their counts.

    Counts come from one partially aggregated pass, so they are exact, which
    satisfies any error bound; the hot movie is pre-aggregated on every task.
    """
    counts = rated(ratings).groupBy("item_id").agg(F.count("*").alias("est"))
    order = [F.desc("est"), F.asc("item_id")]
    return (counts.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "item_id", F.col("est").cast("bigint").alias("est")))


def feed_catalog_gaps(feed: DataFrame, movies: DataFrame) -> DataFrame:
    """Feed movies missing from the catalog: events, rated events, first arrival and time range.

    Counts first deliveries only, so redelivered copies do not inflate the volume.
    """
    events = first_deliveries(feed).select("event_id", F.col("e.item_id").alias("item_id"),
                                           F.col("e.rating").alias("rating"), F.col("e.ts").alias("ts"),
                                           F.col("e.arrived_at").alias("arrived_at"))
    missing = events.join(broadcast_if_bounded(movies.select("item_id")), "item_id", "left_anti")
    return missing.groupBy("item_id").agg(
        F.count("*").cast("bigint").alias("n_events"), F.count("rating").cast("bigint").alias("n_rated"),
        F.min("arrived_at").alias("first_arrival"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
