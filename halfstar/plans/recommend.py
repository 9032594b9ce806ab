"""Top-N recommendations from the shrunk item and user effects.

With score = mu + b_i + b_u, a user's ranking of movies is the global
ranking by b_i (ties by item id), minus the movies the user has rated.  So
no user-by-movie pairs are formed.  Number the ranked movies g = 1..M and,
per user, sort the ranks of rated movies g_(1) < g_(2) < ...; the k-th
unrated movie has rank k + #{j : g_(j) - j < k}.  Only a user's rated
movies with g_(j) - j < N matter, and a user has at most M distinct movies,
so each per-user window is bounded by the catalog, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.text import NO_GENRE, genre_words
from halfstar.operators.products import column_products
from halfstar.operators.relational import broadcast_if_bounded, computed_lookup
from halfstar.plans.effects import AdditiveEffects
from halfstar.session import materialize, user_layout


def recommend_top_items(model: AdditiveEffects, frame: DataFrame, ratings: DataFrame, movies: DataFrame,
                        n: int = 10) -> DataFrame:
    items = model.tables["item"].select("item_id", F.col("b").alias("b_i"))
    candidates = items.join(movies.select("item_id"), "item_id", "left_semi")
    ranked = candidates.select("item_id", "b_i", F.row_number().over(
        Window.orderBy(F.desc("b_i"), F.asc("item_id"))).alias("g"))
    ranked = computed_lookup(ranked)
    total = candidates.count()
    rated_ranks = (ratings.select("user_id", "item_id").distinct().join(ranked, "item_id")
                   .select("user_id", "g"))
    ordered = rated_ranks.withColumn(
        "d", F.col("g") - F.row_number().over(Window.partitionBy("user_id").orderBy("g")))
    n_rated = ordered.groupBy("user_id").agg(F.count("*").alias("n_rated"))
    # At most n (d, count) pairs per user: how many rated movies precede each gap.
    gaps = (ordered.where(F.col("d") < n).groupBy("user_id", "d").agg(F.count("*").alias("c"))
            .groupBy("user_id").agg(F.collect_list(F.struct("d", "c")).alias("ds")))
    users = (frame.select("user_id").distinct().join(n_rated, "user_id", "left").join(gaps, "user_id", "left")
             .withColumn("k_max", F.least(F.lit(n), F.lit(total) - F.coalesce("n_rated", F.lit(0)))))
    slots = (users.where(F.col("k_max") >= 1)
             .select("user_id", F.coalesce("ds", F.array().cast("array<struct<d:bigint,c:bigint>>")).alias("ds"),
                     F.explode(F.sequence(F.lit(1), F.col("k_max").cast("int"))).alias("k")))
    before = F.aggregate(F.filter("ds", lambda e: e["d"] < F.col("k")), F.lit(0).cast("bigint"),
                         lambda acc, e: acc + e["c"])
    picks = slots.select("user_id", F.col("k").cast("int").alias("rank"), (F.col("k") + before).alias("g"))
    user_b = model.tables["user"].select("user_id", F.col("b").alias("b_u"))
    return (picks.join(ranked, "g").join(user_b, "user_id", "left")
            .select("user_id", "rank", "item_id",
                    (F.lit(float(model.mu)) + F.col("b_i") + F.col("b_u")).alias("score")))


def genre_menus(model: AdditiveEffects, tastes: DataFrame, ratings: DataFrame, movies: DataFrame,
                menus: int = 3, n: int = 10) -> DataFrame:
    """The best unrated movies of each user's favourite genres.

    ``model`` has item and user effects; ``tastes`` has each user's effect ``b``
    per genre word.  A genre of which a user has rated every movie gives no menu,
    and the next best takes its place.  Each genre has one ranking for all users,
    so a user's movies follow from the ranks of those already rated: an array
    that the catalog bounds.
    """
    def rounded(column):
        # Sums in another order differ in their last digits, which must not decide a tie.
        return F.desc(F.round(column, 9))

    listed = movies.select("item_id", F.explode(genre_words("genres")).alias("genre")).where(F.col("genre") != NO_GENRE)
    place = F.row_number().over(Window.partitionBy("genre").orderBy(rounded("b"), "item_id"))
    ranked = materialize(listed.distinct().join(model.tables["item"].select("item_id", "b"), "item_id")
                         .withColumn("place", place))
    layout = user_layout(ratings.sparkSession, model.n)
    sizes = ranked.groupBy("genre").agg(F.count("*").alias("size"))
    # Per user and genre: how many movies they have rated, and how many unrated ones stand before each of these.
    # The k-th unrated one comes after those with fewer than k.
    before = F.filter(F.transform(F.array_sort(F.collect_list("place")), lambda place, i: place - i - 1), lambda unrated: unrated < n)
    rated = (ratings.repartition(*layout).select("user_id", "item_id").distinct()
             .join(broadcast_if_bounded(ranked.select("item_id", "genre", "place")), "item_id")
             .groupBy("user_id", "genre").agg(F.count("*").alias("n_rated"), before.alias("before"))
             .groupBy("user_id").agg(F.collect_list(F.struct("genre", "n_rated", "before")).alias("rated")))
    # A user's genres meet in one row, which is joined by user alone, as both sides are laid out.
    liked = (tastes.join(broadcast_if_bounded(sizes), "genre").groupBy("user_id")
             .agg(F.collect_list(F.struct(F.col("b").isNull().alias("unknown"), (-F.round("b", 9)).alias("order"), "genre", "size")).alias("liked")))

    def with_rated(taste):
        own = F.get(F.filter("rated", lambda r: r["genre"] == taste["genre"]), 0)
        return F.struct(taste["genre"].alias("genre"), (taste["size"] - F.coalesce(own["n_rated"], F.lit(0))).alias("left"),
                        F.coalesce(own["before"], F.array().cast("array<int>")).alias("before"))

    open_genres = F.filter(F.transform(F.array_sort("liked"), with_rated), lambda genre: genre["left"] > 0)
    chosen = (liked.join(rated, "user_id", "left").select("user_id", F.posexplode(F.slice(open_genres, 1, menus)).alias("at", "of"))
              .select("user_id", (F.col("at") + 1).alias("menu"), "of.*"))
    slots = chosen.select("user_id", "menu", "genre", "before",
                          F.explode(F.sequence(F.lit(1), F.least(F.lit(n), F.col("left")).cast("int"))).alias("k"))
    picks = slots.withColumn("place", F.col("k") + F.size(F.filter("before", lambda unrated: unrated < F.col("k"))))
    user_effects = model.tables["user"].select("user_id", F.col("b").alias("b_user"))
    score = F.lit(model.mu).cast("double") + F.col("b") + F.col("b_user")
    rank = F.row_number().over(Window.partitionBy("user_id", "menu").orderBy(rounded("score"), "item_id"))
    return (picks.join(broadcast_if_bounded(ranked), ["genre", "place"]).join(user_effects, "user_id")
            .withColumn("score", score).select("user_id", "menu", "genre", rank.alias("rank"), "item_id", "score"))


def similar_items(latest: DataFrame, n: int = 10) -> DataFrame:
    """For every movie, the ``n`` that the same users rated most alike.

    ``latest`` has one rating per user and movie.  Two movies' similarity is the
    cosine of their ratings' distances from each user's mean, where a movie has
    0 for users who haven't rated it.  Movies that all their users rated with
    their own mean have none.
    """
    mean = F.avg("rating").over(Window.partitionBy("user_id"))
    apart = materialize(latest.select("user_id", "item_id", (F.col("rating") - mean).alias("d")))
    lengths = materialize(apart.groupBy("item_id").agg(F.sqrt(F.sum(F.col("d") * F.col("d"))).alias("length")).where("length > 0"))
    pairs = column_products(apart.join(broadcast_if_bounded(lengths), "item_id", "left_semi"), "user_id", "item_id", "d",
                            nearest=n)
    for side in ("low", "high"):
        pairs = pairs.join(broadcast_if_bounded(lengths.select(F.col("item_id").alias(side), F.col("length").alias(f"{side}_length"))), side)
    cosine = F.col("product") / (F.col("low_length") * F.col("high_length"))
    pairs = pairs.select("low", "high", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)).alias("similarity"), "n")
    both = F.explode(F.array(F.struct(F.col("low").alias("item_id"), F.col("high").alias("similar_id")),
                             F.struct(F.col("high").alias("item_id"), F.col("low").alias("similar_id"))))
    # Sums in another order differ in their last digits, which must not decide a tie.
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc(F.round("similarity", 12)), "similar_id"))
    return (pairs.select(both.alias("of"), "similarity", "n").select("of.*", "similarity", "n")
            .withColumn("rank", rank).where(F.col("rank") <= n)
            .select("item_id", "rank", "similar_id", "similarity", F.col("n").alias("n_common")))
