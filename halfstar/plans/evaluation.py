"""Scoring, penalty tuning and the end-to-end model comparison.

Penalty sweeps never refit per penalty.  For the item + user model,
b_i(lam) = S_i / (n_i + lam) with S_i and n_i independent of lam, and a
user's effect needs sum over the user's rows of b_i(lam), so one pass over
the training rows computes that sum for every penalty at once (one
aggregate column per penalty), and one pass over the test rows scores every
penalty.  The number of scans does not grow with the grid.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.relational import computed_lookup
from halfstar.plans.effects import DEPTH_NAMES, AdditiveEffects, depth_rmse, rmse_scored
from halfstar.plans.profiles import first_deliveries
from halfstar.session import materialize


def lambda_grid(start: float = 0.0, stop: float = 10.0, step: float = 0.25) -> list[float]:
    n = int(round((stop - start) / step)) + 1
    return [round(start + i * step, 10) for i in range(n)]


def feed_test_rows(feed: DataFrame, train: DataFrame, rating_mean: float, rating_sd: float) -> DataFrame:
    """Rated feed events (first delivery of each) whose user and movie are in train."""
    events = first_deliveries(feed).select("event_id", F.col("e.user_id").alias("user_id"),
                                           F.col("e.item_id").alias("item_id"),
                                           F.col("e.rating").alias("rating"))
    events = events.where(F.col("rating").isNotNull())
    users = train.select("user_id").distinct()
    items = computed_lookup(train.select("item_id").distinct())
    return (events.join(items, "item_id", "left_semi").join(users, "user_id", "left_semi")
            .withColumn("y", (F.col("rating") - F.lit(float(rating_mean))) / F.lit(float(rating_sd))))


def _item_user_sums(train: DataFrame, y: str, item_lams: list[float]):
    mu = train.agg(F.avg(y)).first()[0]
    items = train.groupBy("item_id").agg(F.sum(F.col(y) - F.lit(mu)).alias("s_i"),
                                         F.count("*").alias("n_i"))
    items = computed_lookup(items)
    per_row = train.select("user_id", "item_id", (F.col(y) - F.lit(mu)).alias("r")).join(items, "item_id")
    users = per_row.groupBy("user_id").agg(
        F.sum("r").alias("a_u"), F.count("*").alias("n_u"),
        *[F.sum(F.col("s_i") / (F.col("n_i") + F.lit(lam))).alias(f"bi_sum_{k}")
          for k, lam in enumerate(item_lams)])
    return mu, items, users


def _scored(test: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    return test.join(items, "item_id").join(users, "user_id")


def lambda_sweep(train: DataFrame, test: DataFrame, lams: list[float] | None = None,
                 y: str = "rating_z", rating_sd: float = 1.0) -> DataFrame:
    """(lam, rmse, rmse_stars) of the shrunk item + user model per penalty."""
    lams = lams or lambda_grid()
    mu, items, users = _item_user_sums(train, y, lams)
    scored = _scored(test, items, users)
    errs = []
    for k, lam in enumerate(lams):
        b_i = F.col("s_i") / (F.col("n_i") + F.lit(lam))
        b_u = (F.col("a_u") - F.col(f"bi_sum_{k}")) / (F.col("n_u") + F.lit(lam))
        e = F.col("y") - (F.lit(mu) + b_i + b_u)
        errs.append(F.sqrt(F.avg(e * e)).alias(f"rmse_{k}"))
    row = scored.agg(*errs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(float(lam)).alias("lam"), F.col(f"rmse_{k}").alias("rmse"),
                 (F.col(f"rmse_{k}") * F.lit(float(rating_sd))).alias("rmse_stars"))
        for k, lam in enumerate(lams)])))


def best_lambda(sweep: DataFrame) -> DataFrame:
    """The penalty with the smallest RMSE; ties go to the smaller penalty."""
    return sweep.where(F.col("rmse").isNotNull()).orderBy("rmse", "lam").limit(1).select("lam", "rmse")


def per_effect_lambda_tuning(train: DataFrame, test: DataFrame, item_lams: list[float] | None = None,
                             user_lams: list[float] | None = None, y: str = "rating_z") -> DataFrame:
    """RMSE for every (item penalty, user penalty) pair, with the best marked."""
    item_lams = item_lams or [float(v) for v in range(11)]
    user_lams = user_lams or [float(v) for v in range(11)]
    mu, items, users = _item_user_sums(train, y, item_lams)
    scored = _scored(test, items, users)
    errs, cells = [], []
    for i, li in enumerate(item_lams):
        b_i = F.col("s_i") / (F.col("n_i") + F.lit(li))
        for j, lu in enumerate(user_lams):
            b_u = (F.col("a_u") - F.col(f"bi_sum_{i}")) / (F.col("n_u") + F.lit(lu))
            e = F.col("y") - (F.lit(mu) + b_i + b_u)
            errs.append(F.sqrt(F.avg(e * e)).alias(f"r_{i}_{j}"))
            cells.append(F.struct(F.lit(li).alias("lam_item"), F.lit(lu).alias("lam_user"),
                                  F.col(f"r_{i}_{j}").alias("rmse")))
    grid = scored.agg(*errs).select(F.inline(F.array(*cells)))
    best = grid.where(F.col("rmse").isNotNull()).orderBy("rmse", "lam_item", "lam_user").limit(1) \
        .select("lam_item", "lam_user", F.lit(True).alias("best"))
    return (grid.join(F.broadcast(best), ["lam_item", "lam_user"], "left")
            .select("lam_item", "lam_user", "rmse", F.coalesce("best", F.lit(False)).alias("best")))


def training_depth_rmse(model0: AdditiveEffects, model5: AdditiveEffects, frame: DataFrame,
                        rating_sd: float) -> DataFrame:
    """Training RMSE by depth for two fits, in z and star units."""
    out = None
    for model in (model0, model5):
        part = depth_rmse(model, frame, list(range(6))).select(
            F.lit(float(model.lam)).alias("lam"), "depth",
            F.element_at(F.array(*[F.lit(n) for n in DEPTH_NAMES]), F.col("depth") + 1).alias("model"),
            "rmse", (F.col("rmse") * F.lit(float(rating_sd) if rating_sd else None)).alias("rmse_stars"))
        out = part if out is None else out.unionByName(part)
    return out


def validation_rmse(model: AdditiveEffects, features: DataFrame) -> DataFrame:
    """RMSE over hold-out rows that get a prediction, with coverage counts."""
    scored = model.predict(features)
    return scored.agg(F.when(F.count("prediction") > 0, rmse_scored("rating_z", "prediction")).alias("rmse"),
                      F.count("prediction").cast("bigint").alias("n_scored"),
                      F.count("*").cast("bigint").alias("n_total"))


def effect_gains(model: AdditiveEffects, features: DataFrame, fitted: DataFrame) -> DataFrame:
    """How much each effect lowers the squared error on new ratings, with a 95% confidence interval.

    ``fitted`` holds the ratings that the model was fitted on; hold-out rows
    equal to one of them don't count, nor do rows without a prediction.  A
    user's ratings aren't independent, so the standard error comes from sums per
    user.
    """
    new = features.join(fitted.select("user_id", "item_id", "rating", "ts"), ["user_id", "item_id", "rating", "ts"], "left_anti")
    scored = model.predict(new).where(F.col("prediction").isNotNull())
    depths = range(len(model.effects) + 1)
    errors = [F.col("rating_z") - model.prediction(d) for d in depths]
    users = materialize(scored.groupBy("user_id").agg(
        F.count("*").alias("n"), *[F.sum(e * e).alias(f"q{d}") for d, e in enumerate(errors)]))
    total = users.agg(F.count("*").alias("users"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                      *[F.sum(f"q{d}").alias(f"q{d}") for d in depths]).first()
    steps = []
    for d, (name, _) in enumerate(model.effects, 1):
        known = total["n"] > 0 and total[f"q{d}"] is not None
        gain = (total[f"q{d - 1}"] - total[f"q{d}"]) / total["n"] if known else None
        apart = F.col(f"q{d - 1}") - F.col(f"q{d}") - F.col("n") * F.lit(gain).cast("double")
        spread = F.sqrt(F.sum(apart * apart) * (total["users"] / (total["users"] - 1))) / total["n"] if total["users"] > 1 else F.lit(None)
        steps.append(F.struct(
            F.lit(d).alias("step"), F.lit(name).alias("effect"), F.lit(total["n"]).cast("bigint").alias("n"),
            F.lit(total["users"]).cast("bigint").alias("n_users"),
            *[F.lit(math.sqrt(total[f"q{k}"] / total["n"]) if known else None).cast("double").alias(c)
              for k, c in ((d - 1, "rmse_before"), (d, "rmse_after"))],
            F.lit(gain).cast("double").alias("gain"), spread.cast("double").alias("se")))
    return (users.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
            .withColumn("low", F.col("gain") - 1.96 * F.col("se")).withColumn("high", F.col("gain") + 1.96 * F.col("se")))


def comparison_ledger(model0: AdditiveEffects, model5: AdditiveEffects, test: DataFrame,
                      validation: DataFrame) -> DataFrame:
    """The 12-step RMSE ledger of the end-to-end comparison."""
    names = F.array(*[F.lit(n) for n in DEPTH_NAMES])
    unshrunk = depth_rmse(model0, test, list(range(6))).select(
        (F.col("depth") + 1).cast("int").alias("step"), F.element_at(names, F.col("depth") + 1).alias("model"),
        F.lit(float(model0.lam)).alias("lam"), F.lit("test").alias("data"), "rmse", "n_scored", "n_total")
    shrunk = depth_rmse(model5, test, list(range(1, 6))).select(
        (F.col("depth") + 6).cast("int").alias("step"), F.element_at(names, F.col("depth") + 1).alias("model"),
        F.lit(float(model5.lam)).alias("lam"), F.lit("test").alias("data"), "rmse", "n_scored", "n_total")
    val = validation_rmse(model5, validation).select(
        F.lit(12).alias("step"), F.lit("validation").alias("model"), F.lit(float(model5.lam)).alias("lam"),
        F.lit("validation").alias("data"), "rmse", "n_scored", "n_total")
    return unshrunk.unionByName(shrunk).unionByName(val)
