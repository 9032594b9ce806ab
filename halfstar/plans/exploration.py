"""Exploratory profile of the rating archive.

Each function takes the ``ratings`` fact table (user_id, item_id, rating, ts)
and, where needed, the ``movies`` catalog (item_id, title, genres), and
returns a small result table.  Unless stated, only rated rows count, and
repeated rows count each time.

Facts are pre-aggregated to the grain of the catalog (per item, or per item
and calendar part) before they meet the catalog, so the join that attaches
titles and genres works on aggregated rows, and the catalog side is
broadcast only after its size is checked.  A genre is the whole ``|``-joined
string of a movie; it is never split into separate genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions import calendar as cal
from halfstar.functions.stats import sample_skewness
from halfstar.functions.text import first_token, release_year, token_count
from halfstar.operators.correlation import correlation_matrix, linear_trend, pearson, trend_band
from halfstar.operators.histogram import grid_histogram, histogram
from halfstar.operators.normality import normality_by_group as sw_by_group
from halfstar.operators.median import exact_median
from halfstar.operators.relational import broadcast_if_bounded, computed_lookup, rated
from halfstar.session import materialize

HEAVY_USER_MIN_RATINGS = 101
HISTOGRAM_USER_MIN_RATINGS = 100


def _mean(col: str = "rating"):
    return F.avg(col)


# --- rating distribution ---------------------------------------------------

def rating_summary(ratings: DataFrame) -> DataFrame:
    """Mean, median and sample skewness of the ratings as (measure, value)."""
    r = rated(ratings)
    stats = r.agg(F.avg("rating").alias("mean"), F.median("rating").alias("median"),
                  sample_skewness("rating").alias("skewness"))
    return stats.select(F.inline(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
          for m in ("mean", "median", "skewness")])))


def item_means(ratings: DataFrame) -> DataFrame:
    return rated(ratings).groupBy("item_id").agg(F.count("*").alias("n"), _mean().alias("mean"))


def user_means(ratings: DataFrame, min_ratings: int = HISTOGRAM_USER_MIN_RATINGS) -> DataFrame:
    return (rated(ratings).groupBy("user_id").agg(F.count("*").alias("n"), _mean().alias("mean"))
            .where(F.col("n") >= min_ratings))


def item_average_histogram(ratings: DataFrame, bins: int = 50) -> DataFrame:
    """50-bin histogram of per-movie mean ratings."""
    return histogram(item_means(ratings), "mean", bins)


def user_average_histogram(ratings: DataFrame, bins: int = 50,
                           min_ratings: int = HISTOGRAM_USER_MIN_RATINGS) -> DataFrame:
    """50-bin histogram of per-user mean ratings for users with enough ratings."""
    return histogram(user_means(ratings, min_ratings), "mean", bins)


def group_mean_summary(ratings: DataFrame, min_ratings: int = HISTOGRAM_USER_MIN_RATINGS) -> DataFrame:
    """Unweighted mean and median of per-item and per-heavy-user means."""
    def summarise(means: DataFrame, label: str) -> DataFrame:
        means = materialize(means)
        return means.agg(F.lit(label).alias("population"),
                         F.count("*").cast("bigint").alias("n_groups"),
                         F.avg("mean").alias("mean_of_means"),
                         F.lit(exact_median(means, "mean")).cast("double").alias("median_of_means"))
    return summarise(item_means(ratings), "item").unionByName(
        summarise(user_means(ratings, min_ratings), "user"))


# --- genres ------------------------------------------------------------------

def rated_item_counts(ratings: DataFrame) -> DataFrame:
    """Rated rows per item: the aggregate every catalog join starts from."""
    return rated(ratings).groupBy("item_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))


def rated_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct genre strings of rated movies found in the catalog."""
    items = rated(ratings).select("item_id").distinct()
    return (broadcast_if_bounded(movies.select("item_id", "genres"))
            .join(items, "item_id", "left_semi").select("genres").distinct())


def genre_descriptors(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return rated_genres(ratings, movies).select("genres", token_count("genres").alias("token_count"))


def top_genres(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-rated genre strings; ties by the string, byte order."""
    per_item = rated_item_counts(ratings)
    per_genre = (per_item.join(broadcast_if_bounded(movies.select("item_id", "genres")), "item_id")
                 .groupBy("genres").agg(F.sum("n").alias("n_ratings")))
    order = [F.desc("n_ratings"), F.asc("genres")]
    top = per_genre.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "genres", F.col("n_ratings").cast("bigint").alias("n_ratings"),
                      token_count("genres").alias("token_count"))


def genre_index(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Number rated genre strings by (first token, token count, string).

    The window runs over the distinct genre strings only, a table bounded by
    the catalog, never over rating rows.
    """
    g = genre_descriptors(ratings, movies).withColumn("first_token", first_token("genres"))
    order = Window.orderBy("first_token", "token_count", "genres")
    return g.select("genres", "token_count", "first_token",
                    F.row_number().over(order).cast("int").alias("genre_index"),
                    F.dense_rank().over(Window.orderBy("first_token")).cast("int").alias("first_id"))


def genre_family_sizes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return (genre_index(ratings, movies).groupBy("first_id", "first_token")
            .agg(F.count("*").cast("bigint").alias("n_genres")))


def item_genre_index(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """item_id -> (genres, genre_index) for catalog movies with a rated genre."""
    return (movies.select("item_id", "genres")
            .join(F.broadcast(genre_index(ratings, movies).select("genres", "genre_index")), "genres"))


def _heavy_users(ratings: DataFrame, min_ratings: int) -> DataFrame:
    return (rated(ratings).groupBy("user_id").count()
            .where(F.col("count") >= min_ratings).select("user_id"))


def _user_genre(ratings: DataFrame, movies: DataFrame, min_ratings: int, only_rating=None) -> DataFrame:
    r = rated(ratings)
    if only_rating is not None:
        r = r.where(F.col("rating") == F.lit(float(only_rating)))
    lookup = computed_lookup(item_genre_index(ratings, movies))
    per_pair = (r.join(lookup, "item_id")
                .groupBy("user_id", "genre_index", "genres").agg(F.count("*").cast("bigint").alias("n")))
    return per_pair.join(_heavy_users(ratings, min_ratings), "user_id", "left_semi")


def user_genre_counts(ratings: DataFrame, movies: DataFrame,
                      min_ratings: int = HEAVY_USER_MIN_RATINGS) -> DataFrame:
    """Ratings per heavy user and genre index."""
    return _user_genre(ratings, movies, min_ratings)


def user_genre_top_counts(ratings: DataFrame, movies: DataFrame,
                          min_ratings: int = HEAVY_USER_MIN_RATINGS, rating: float = 5.0) -> DataFrame:
    """Five-star ratings per heavy user and genre index.

    The user threshold counts all rated rows, before the five-star filter.
    """
    return _user_genre(ratings, movies, min_ratings, only_rating=rating)


def user_genre_grid(ratings: DataFrame, movies: DataFrame, bins: int = 120,
                    min_ratings: int = HEAVY_USER_MIN_RATINGS) -> DataFrame:
    """120 x 120 histogram of heavy users' rows over user id and genre index.

    Built from the per-(user, genre) counts, weighting each pair by its count,
    which gives the same cells as binning every rating row.
    """
    counts = user_genre_counts(ratings, movies, min_ratings)
    return grid_histogram(counts, "user_id", "genre_index", bins, weight="n",
                          names=("user_cell", "genre_cell"))


def user_genre_top_grid(ratings: DataFrame, movies: DataFrame, bins: int = 120,
                        min_ratings: int = HEAVY_USER_MIN_RATINGS) -> DataFrame:
    """120 x 120 histogram of heavy users' five-star ratings over user id and genre index."""
    counts = user_genre_top_counts(ratings, movies, min_ratings)
    return grid_histogram(counts, "user_id", "genre_index", bins, weight="n", rows="n_pairs",
                          names=("user_cell", "genre_cell")).select(
        "user_cell", "genre_cell", "n_pairs", F.col("n").alias("n_ratings"))


def top_ratings_by_token_count(ratings: DataFrame, movies: DataFrame, rating: float = 5.0) -> DataFrame:
    per_item = (rated(ratings).where(F.col("rating") == F.lit(float(rating)))
                .groupBy("item_id").agg(F.count("*").alias("n")))
    return (per_item.join(broadcast_if_bounded(movies.select("item_id", "genres")), "item_id")
            .groupBy(token_count("genres").alias("token_count"))
            .agg(F.sum("n").cast("bigint").alias("n")))


# --- time ----------------------------------------------------------------------

def _count_mean_by(ratings: DataFrame, **parts) -> DataFrame:
    r = rated(ratings)
    return (r.groupBy(*[expr.alias(name) for name, expr in parts.items()])
            .agg(F.count("*").cast("bigint").alias("n"), F.avg("rating").alias("mean")))


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    return _count_mean_by(ratings, year=cal.utc_year("ts"))


def year_rating_grid(ratings: DataFrame) -> DataFrame:
    return (rated(ratings).groupBy(cal.utc_year("ts").alias("year"), "rating")
            .agg(F.count("*").cast("bigint").alias("n")))


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    return _count_mean_by(ratings, month=cal.utc_month("ts"))


def ratings_by_day_of_month(ratings: DataFrame) -> DataFrame:
    return _count_mean_by(ratings, day_of_month=cal.utc_day_of_month("ts"))


def ratings_by_weekday_hour(ratings: DataFrame) -> DataFrame:
    return _count_mean_by(ratings, weekday=cal.utc_weekday("ts"), hour=cal.utc_hour("ts"))


def ratings_by_hour(ratings: DataFrame) -> DataFrame:
    return (rated(ratings).groupBy(cal.utc_hour("ts").alias("hour"))
            .agg(F.count("*").cast("bigint").alias("n")))


def _release_years(movies: DataFrame) -> DataFrame:
    return movies.select("item_id", "title", release_year("title").alias("release_year"))


def ratings_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    per_item = rated_item_counts(ratings)
    years = broadcast_if_bounded(_release_years(movies).select("item_id", "release_year"))
    return (per_item.join(years, "item_id", "left").groupBy("release_year")
            .agg(F.sum("n").cast("bigint").alias("n"), (F.sum("s") / F.sum("n")).alias("mean")))


def titles_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct rated titles per release year; shared titles count once."""
    items = rated(ratings).select("item_id").distinct()
    return (broadcast_if_bounded(_release_years(movies)).join(items, "item_id", "left_semi")
            .groupBy("release_year").agg(F.count_distinct("title").cast("bigint").alias("n_titles")))


def release_lag_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and mean by years between release and rating."""
    per_item_year = (rated(ratings).groupBy("item_id", cal.utc_year("ts").alias("year"))
                     .agg(F.count("*").alias("n"), F.sum("rating").alias("s")))
    years = broadcast_if_bounded(_release_years(movies).where(F.col("release_year").isNotNull())
                                 .select("item_id", "release_year"))
    return (per_item_year.join(years, "item_id")
            .groupBy((F.col("year") - F.col("release_year")).cast("int").alias("lag"))
            .agg(F.sum("n").cast("bigint").alias("n"), (F.sum("s") / F.sum("n")).alias("mean")))


def genres_by_month(ratings: DataFrame, movies: DataFrame, min_mean: float = 3.0) -> DataFrame:
    """Count and mean per month and genre index, keeping means >= ``min_mean``."""
    per_item_month = (rated(ratings).groupBy("item_id", cal.utc_month("ts").alias("month"))
                      .agg(F.count("*").alias("n"), F.sum("rating").alias("s")))
    lookup = computed_lookup(item_genre_index(ratings, movies))
    grouped = (per_item_month.join(lookup, "item_id")
               .groupBy("month", "genre_index", "genres")
               .agg(F.sum("n").cast("bigint").alias("n"), (F.sum("s") / F.sum("n")).alias("mean")))
    return grouped.where(F.col("mean") >= F.lit(float(min_mean)))


def user_daily_activity(ratings: DataFrame, user_id: int = 13) -> DataFrame:
    """Rated rows per rounded day for one user."""
    return (rated(ratings).where(F.col("user_id") == F.lit(int(user_id)))
            .groupBy("user_id", cal.rounded_day("ts").alias("day"))
            .agg(F.count("*").cast("bigint").alias("n")))


def mean_ratings_per_user_day(ratings: DataFrame) -> DataFrame:
    per_day = rated(ratings).groupBy("user_id", cal.rounded_day("ts").alias("day")).count()
    return per_day.agg(F.count("*").cast("bigint").alias("n_user_days"),
                       F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_rows"),
                       F.try_divide(F.sum("count").cast("double"), F.count("*").cast("double"))
                       .alias("mean_per_user_day"))


def user_cohort_activity(ratings: DataFrame) -> DataFrame:
    """How many users of each first-rating year return in every later year, and how they rate."""
    per_year = rated(ratings).groupBy("user_id", cal.utc_year("ts").alias("year")).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"))
    first = per_year.groupBy("user_id").agg(F.min("year").alias("cohort"))
    active = (per_year.join(first, "user_id").groupBy("cohort", "year")
              .agg(F.count("*").alias("n_active"), F.sum("n").alias("n_ratings"), F.sum("total").alias("total")))
    last = per_year.agg(F.max("year").alias("last"))
    # One row for each cohort and year: small tables from here on.
    every = (active.where(F.col("year") == F.col("cohort")).select("cohort", F.col("n_active").alias("n_users"))
             .crossJoin(F.broadcast(last))
             .select("cohort", "n_users", F.explode(F.sequence("cohort", "last")).alias("year")))
    known = F.coalesce("n_active", F.lit(0))
    return every.join(active, ["cohort", "year"], "left").select(
        "cohort", "year", F.col("n_users").cast("bigint"), known.cast("bigint").alias("n_active"),
        (known / F.col("n_users")).alias("share_active"),
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        F.try_divide("total", "n_ratings").alias("mean_rating"))


# --- statistics over roll-ups ------------------------------------------------

def year_mean_correlation(ratings: DataFrame) -> DataFrame:
    years = ratings_by_year(ratings).withColumn("year_d", F.col("year").cast("double"))
    return years.agg(F.count("*").cast("bigint").alias("n_years"),
                     F.when(F.count("*") >= 2, pearson("year_d", "mean")).alias("r"))


def weekday_hour_correlation_matrix(ratings: DataFrame) -> DataFrame:
    cells = ratings_by_weekday_hour(ratings).select(
        F.col("weekday").cast("double").alias("weekday"), F.col("hour").cast("double").alias("hour"),
        F.col("mean"), F.col("n").cast("double").alias("count"))
    return correlation_matrix(cells, {"weekday": "weekday", "hour": "hour", "mean": "mean", "count": "count"})


def _trend_cells(ratings: DataFrame) -> DataFrame:
    """The weekday-hour cell means twice: against the weekday and against the hour."""
    cells = ratings_by_weekday_hour(ratings).select(
        F.col("weekday").cast("double").alias("weekday"), F.col("hour").cast("double").alias("hour"), "mean")
    return cells.select(F.inline(F.array(
        F.struct(F.lit("weekday").alias("x"), F.col("weekday").alias("xv"), F.col("mean").alias("yv")),
        F.struct(F.lit("hour").alias("x"), F.col("hour").alias("xv"), F.col("mean").alias("yv")))))


def weekday_hour_trend(ratings: DataFrame) -> DataFrame:
    """Linear trends of the mean rating over weekdays and over hours."""
    return linear_trend(_trend_cells(ratings), "xv", "yv", by=["x"])


def weekday_hour_trend_band(ratings: DataFrame) -> DataFrame:
    """The trend lines at every weekday and hour, with their 95% confidence bands."""
    return trend_band(_trend_cells(ratings), "xv", "yv", by=["x"]).withColumn("value", F.col("value").cast("int"))


def normality_by_group(ratings: DataFrame) -> DataFrame:
    """Shapiro-Wilk test of yearly and weekday-hour counts and means."""
    years = ratings_by_year(ratings)
    cells = ratings_by_weekday_hour(ratings)
    series = (years.select(F.lit("year_count").alias("series"), F.col("n").cast("double").alias("v"))
              .unionByName(years.select(F.lit("year_mean").alias("series"), F.col("mean").alias("v")))
              .unionByName(cells.select(F.lit("weekday_hour_count").alias("series"),
                                        F.col("n").cast("double").alias("v")))
              .unionByName(cells.select(F.lit("weekday_hour_mean").alias("series"), F.col("mean").alias("v"))))
    return sw_by_group(series, "series", "v")
