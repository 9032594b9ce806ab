"""Backtests: how well earlier ratings foretell later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions import calendar as cal
from halfstar.operators.relational import broadcast_if_bounded, rated
from halfstar.session import materialize


def yearly_backtest(ratings: DataFrame, lam: float = 5.0) -> DataFrame:
    """For every year, the errors of the effects fitted on all earlier ratings.

    Stars are predicted by the mean, plus the movie's effect, plus the user's.
    Instead of a refit per year, each pass over the ratings serves all years.
    A movie's sums of all years before another one are running sums over its
    own years.  A user's effect in year Y needs the effects that the movies
    have in Y, so movies carry an array with one effect per year, and users
    sum up one column per year.
    """
    rows = rated(ratings).select("user_id", "item_id", "rating", cal.utc_year("ts").alias("year"))
    per_item = materialize(rows.groupBy("item_id", "year").agg(F.sum("rating").alias("s"), F.count("*").alias("n")))
    totals = {r["year"]: r for r in per_item.groupBy("year").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).collect()}
    years = sorted(totals)[1:]
    result = "year int, n_train long, n_test long, n_known long, rmse_mean double, rmse_item double, rmse_item_user double, rmse_known double"
    if not years:
        return ratings.sparkSession.createDataFrame([], result)
    n_train = {y: sum(t["n"] for k, t in totals.items() if k < y) for y in years}
    mean = {y: sum(t["s"] for k, t in totals.items() if k < y) / n_train[y] for y in years}

    def before(year, column):
        return F.sum(F.when(F.col("year") < year, F.col(column)))

    # Null where the movie or user has no earlier rating.
    items = broadcast_if_bounded(materialize(per_item.groupBy("item_id").agg(F.array(*[
        (before(y, "s") - F.lit(mean[y]) * before(y, "n")) / (before(y, "n") + F.lit(lam)) for y in years]).alias("b_item"))))
    pairs = rows.groupBy("user_id", "item_id", "year").agg(F.sum("rating").alias("s"), F.count("*").alias("n")).join(items, "item_id")
    users = pairs.groupBy("user_id").agg(F.array(*[
        F.sum(F.when(F.col("year") < y, F.col("s") - F.col("n") * (F.lit(mean[y]) + F.col("b_item")[k])))
        / (before(y, "n") + F.lit(lam)) for k, y in enumerate(years)]).alias("b_user"))

    place = F.array_position(F.array(*map(F.lit, years)), F.col("year")).cast("int")
    scored = (rows.where(F.col("year") > min(totals)).join(items, "item_id").join(users, "user_id")
              .select("year", "rating", F.element_at(F.array(*[F.lit(mean[y]) for y in years]), place).alias("mean"),
                      F.element_at("b_item", place).alias("b_item"), F.element_at("b_user", place).alias("b_user")))
    item, user = (F.coalesce(b, F.lit(0.0)) for b in ("b_item", "b_user"))
    known = F.col("b_item").isNotNull() & F.col("b_user").isNotNull()

    def rmse(prediction, where=F.lit(True)):
        return F.sqrt(F.avg(F.when(where, F.pow(F.col("rating") - prediction, 2))))

    trained = F.element_at(F.array(*[F.lit(n_train[y]) for y in years]),
                           F.array_position(F.array(*map(F.lit, years)), F.col("year")).cast("int"))
    return scored.groupBy("year").agg(
        F.count("*").alias("n_test"), F.count(F.when(known, 1)).alias("n_known"), rmse(F.col("mean")).alias("rmse_mean"),
        rmse(F.col("mean") + item).alias("rmse_item"), rmse(F.col("mean") + item + user).alias("rmse_item_user"),
        rmse(F.col("mean") + item + user, known).alias("rmse_known")).select(
        F.col("year").cast("int").alias("year"), trained.cast("long").alias("n_train"), "n_test", "n_known",
        "rmse_mean", "rmse_item", "rmse_item_user", "rmse_known")


def recommendation_backtest(lists: DataFrame, candidates: DataFrame, ratings: DataFrame, feed: DataFrame,
                            longest: int = 10) -> DataFrame:
    """For every list length k, how many of the users' later five-star movies were among the first k.

    ``lists`` has user_id, rank and item_id, ``candidates`` the item_id of all
    movies that a list could have.  A like is a candidate that the user rates
    with five stars in ``feed`` and hadn't rated before.
    """
    likes = (feed.where("rating = 5").select("user_id", "item_id").distinct()
             .join(broadcast_if_bounded(candidates.select("item_id").distinct()), "item_id", "left_semi")
             .join(ratings.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti"))
    listed = lists.groupBy("user_id").agg(F.count("*").alias("n_listed"))
    users = (likes.join(lists.select("user_id", "item_id", "rank"), ["user_id", "item_id"], "left")
             .groupBy("user_id").agg(F.count("*").alias("n_likes"), F.sort_array(F.collect_list("rank")).alias("hits"))
             .join(listed, "user_id"))
    lengths = F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("k")
    per_user = users.select(lengths, "n_likes", "hits", "n_listed").select(
        "k", "n_likes", F.size(F.filter("hits", lambda r: r <= F.col("k"))).alias("n_hits"),
        F.least("k", "n_listed").alias("n_shown"))
    sums = per_user.groupBy("k").agg(
        F.count("*").alias("n_users"), F.sum("n_likes").alias("n_likes"), F.sum("n_hits").alias("n_hits"),
        F.sum("n_shown").alias("n_shown"), F.count(F.when(F.col("n_hits") > 0, 1)).alias("n_hit_users"))
    every = lists.sparkSession.range(1, longest + 1).select(F.col("id").cast("int").alias("k"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_users", "n_likes", "n_hits")]
    return every.join(sums, "k", "left").select(
        "k", *counts, (F.col("n_hits") / F.col("n_shown")).alias("precision"),
        (F.col("n_hits") / F.col("n_likes")).alias("recall"), (F.col("n_hit_users") / F.col("n_users")).alias("hit_rate"))
