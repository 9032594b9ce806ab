"""Model features: 70-day time bins, daily rating frequency and z-scores.

The development rows D are the rated rows of the archive with their movie's
genres.  Their statistics (rating mean and sd, first day, and the mean and
sd of the log daily count over user-days) are fitted once as a handful of
scalars and then applied, unchanged, to any other delivery, such as a
hold-out set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions import calendar as cal
from halfstar.operators.relational import broadcast_if_bounded, rated

BIN_WIDTH_DAYS = 70
N_BINS = 74


@dataclass(frozen=True)
class FeatureStats:
    """Scalars fitted on the development rows."""

    rating_mean: float
    rating_sd: float | None
    first_day: object  # datetime.date
    log_count_mean: float | None
    log_count_sd: float | None
    n_rows: int


def development_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated rows with the movie's genres (null for movies not in the catalog)."""
    genres = broadcast_if_bounded(movies.select("item_id", "genres"))
    return rated(ratings).join(genres, "item_id", "left").withColumn("day", cal.rounded_day("ts"))


def user_day_counts(dev: DataFrame) -> DataFrame:
    return (dev.groupBy("user_id", "day").agg(F.count("*").alias("daily_count"))
            .withColumn("log_count", F.log(F.col("daily_count").cast("double"))))


def fit_feature_stats(dev: DataFrame, days: DataFrame | None = None) -> FeatureStats:
    days = days if days is not None else user_day_counts(dev)
    r = dev.agg(F.avg("rating").alias("m"), F.stddev_samp("rating").alias("s"),
                F.min("day").alias("f"), F.count("*").alias("n")).first()
    q = days.agg(F.avg("log_count").alias("m"), F.stddev_samp("log_count").alias("s")).first()
    return FeatureStats(r["m"], r["s"], r["f"], q["m"], q["s"], r["n"])


def _zscore(col, mean, sd):
    if mean is None or sd is None or sd == 0:
        return F.lit(None).cast("double")
    return (F.col(col) - F.lit(float(mean))) / F.lit(float(sd))


def bin_of_day(day_col: str, first_day) -> F.Column:
    offset = F.datediff(F.col(day_col), F.lit(first_day))
    return cal.cut_right_closed(offset, BIN_WIDTH_DAYS, N_BINS)


def time_bin_calendar(dev: DataFrame, stats: FeatureStats | None = None) -> DataFrame:
    """Each observed rounded day with its epoch and its 70-day bin."""
    days = dev.select("day").distinct()
    first = stats.first_day if stats is not None else dev.agg(F.min("day")).first()[0]
    return days.select("day", cal.day_epoch("day").alias("day_epoch"), bin_of_day("day", first).alias("bin"))


def user_day_frequency(dev: DataFrame, stats: FeatureStats | None = None) -> DataFrame:
    """Ratings per user-day, the log, and the log standardised over user-days."""
    days = user_day_counts(dev)
    stats = stats or fit_feature_stats(dev, days)
    return days.select("user_id", "day", F.col("daily_count").cast("bigint").alias("daily_count"), "log_count",
                       _zscore("log_count", stats.log_count_mean, stats.log_count_sd).alias("freq_z"))


FRAME_COLUMNS = ["user_id", "item_id", "ts", "rating", "rating_z", "genres", "day", "bin",
                 "daily_count", "freq_z"]


def model_frame(dev: DataFrame, stats: FeatureStats | None = None) -> tuple[DataFrame, FeatureStats]:
    """Feature frame: one row per development row.

    Every development day is in the calendar, so the bin is computed from the
    first day directly instead of by a lookup.  Ratings are counted where
    their user's rows are, so rows that are dealt out by user stay in place.
    """
    stats = stats or fit_feature_stats(dev)
    extra = [c for c in dev.columns if c in ("row_id", "copy")]
    # A rating without a user has no daily count.
    own_day = F.when(F.col("user_id").isNotNull() & F.col("day").isNotNull(),
                     F.count("*").over(Window.partitionBy("user_id", "day")))
    frame = (dev.withColumn("daily_count", own_day)
             .withColumn("log_count", F.log(F.col("daily_count").cast("double")))
             .withColumn("freq_z", _zscore("log_count", stats.log_count_mean, stats.log_count_sd))
             .withColumn("rating_z", _zscore("rating", stats.rating_mean, stats.rating_sd))
             .withColumn("bin", bin_of_day("day", stats.first_day)))
    return frame.select(*FRAME_COLUMNS, *extra), stats


HOLDOUT_COLUMNS = ["user_id", "item_id", "rating", "rating_z", "genres", "day", "bin", "daily_count", "freq_z"]


def holdout_features(holdout: DataFrame, movies: DataFrame, calendar: DataFrame, stats: FeatureStats,
                     id_cols: list[str] | None = None) -> DataFrame:
    """Features of a hold-out delivery scored against development data.

    The bin is looked up in the development calendar, so a day never seen
    in development has no bin even inside the range.  Daily counts are taken
    within the hold-out itself and scaled with the development statistics;
    the rating is scaled by the hold-out's own mean and sd.
    """
    id_cols = list(id_cols or [])
    h = holdout.withColumn("day", cal.rounded_day("ts"))
    own = h.agg(F.avg("rating").alias("a"), F.stddev_samp("rating").alias("b")).first()
    counts = h.groupBy("user_id", "day").agg(F.count("*").cast("bigint").alias("daily_count"))
    log = F.log(F.col("daily_count").cast("double"))
    if stats.log_count_mean is None or not stats.log_count_sd:
        freq_z = F.lit(None).cast("double")
    else:
        freq_z = (log - F.lit(stats.log_count_mean)) / F.lit(stats.log_count_sd)
    genres = broadcast_if_bounded(movies.select("item_id", "genres"))
    cal_bins = broadcast_if_bounded(calendar.select("day", "bin"))
    out = (h.join(counts, ["user_id", "day"], "left").join(cal_bins, "day", "left")
           .join(genres, "item_id", "left")
           .withColumn("freq_z", freq_z)
           .withColumn("rating_z", _zscore("rating", own["a"], own["b"])))
    return out.select(*id_cols, *HOLDOUT_COLUMNS)


def delivery_features(events: DataFrame, movies: DataFrame, stats: FeatureStats,
                      id_cols: list[str] | None = None) -> DataFrame:
    """Features of new ratings (such as the live feed) for scoring.

    Unlike ``holdout_features`` the bin is computed from the development
    first day, so days after the archive fall into the bin they would have
    had; the rating is scaled with the development mean and sd.
    """
    id_cols = list(id_cols or [])
    h = events.withColumn("day", cal.rounded_day("ts"))
    counts = h.groupBy("user_id", "day").agg(F.count("*").cast("bigint").alias("daily_count"))
    log = F.log(F.col("daily_count").cast("double"))
    freq_z = (F.lit(None).cast("double") if stats.log_count_mean is None or not stats.log_count_sd
              else (log - F.lit(stats.log_count_mean)) / F.lit(stats.log_count_sd))
    genres = broadcast_if_bounded(movies.select("item_id", "genres"))
    return (h.join(counts, ["user_id", "day"], "left").join(genres, "item_id", "left")
            .withColumn("bin", bin_of_day("day", stats.first_day))
            .withColumn("freq_z", freq_z)
            .withColumn("rating_z", _zscore("rating", stats.rating_mean, stats.rating_sd))
            .select(*id_cols, *HOLDOUT_COLUMNS))
