"""Additive-effects rating model.

``rating_z ~ mu + b_item + b_bin + b_user + b_frequency + b_genre``.  The
effects are fitted once, in that order, each on the residual the earlier
ones leave: for key value v, b = sum(residual) / (n_v + lambda).  With
lambda = 0 each effect is the mean residual; a positive lambda shrinks
effects with little support towards zero.  Null keys (an unknown bin or
genre) form a group of their own.

Scale.  Every effect is one aggregate.  Each fitted table is checkpointed
before the next step, so the plan of step k references k-1 small stored
tables instead of re-deriving them, and grows linearly.  Lookups of bounded
tables (items, bins, daily counts, genres) are broadcast after a size
check.  The user table grows with the data.  It goes to the rows, which the
model frame stores by user, so a fit doesn't move the ratings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.text import genre_words
from halfstar.operators.products import column_products
from halfstar.operators.relational import BROADCAST_MAX_ROWS, join_stored, null_safe_join
from halfstar.session import materialize

# Effect names and their key columns, in fitting order.
EFFECTS = [("item", "item_id"), ("bin", "bin"), ("user", "user_id"), ("frequency", "daily_count"),
           ("genre", "genres")]
# Model names by depth: the mean alone, then one more effect per step.
DEPTH_NAMES = ["mean", "+item", "+bin", "+user", "+frequency", "+genre"]
# Conjugate-gradient iterations without the error bound halving before the
# joint fit stops.
STALL_ITERATIONS = 25
# Time bins and daily counts that the joint fit puts into a dense system.
MAX_DENSE_KEYS = 6_000
# Effects whose key space does not grow with added users.
BOUNDED_EFFECTS = {"item", "bin", "frequency", "genre"}


def _joined(df: DataFrame, lookup: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` with the values of an effect's lookup table; rows stored by user stay where they are."""
    return null_safe_join(df, lookup, [key], "left") if name in BOUNDED_EFFECTS else join_stored(df, lookup, key)


@dataclass
class AdditiveEffects:
    """A fitted model: the global mean and one lookup table per effect."""

    mu: float
    n: int
    lam: float
    y: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    effects: list[tuple[str, str]] = field(default_factory=lambda: list(EFFECTS))
    broadcastable: dict[str, bool] = field(default_factory=dict)

    def key_of(self, name: str) -> str:
        return dict(self.effects)[name]

    def lookup(self, name: str) -> DataFrame:
        """The effect table as (key, b_<name>), broadcast when its size allows.

        The size check runs once per table; tables keyed by user always join
        by shuffle.
        """
        key = self.key_of(name)
        t = self.tables[name].select(key, F.col("b").alias(f"b_{name}"))
        return F.broadcast(t) if self.fits_broadcast(name) else t

    def fits_broadcast(self, name: str) -> bool:
        """Whether the effect table is bounded and small enough to broadcast."""
        if name not in BOUNDED_EFFECTS:
            return False
        if name not in self.broadcastable:
            rows = self.tables[name].limit(BROADCAST_MAX_ROWS + 1).count()
            self.broadcastable[name] = rows <= BROADCAST_MAX_ROWS
        return self.broadcastable[name]

    def with_effects(self, df: DataFrame, depth: int | None = None) -> DataFrame:
        """Attach the first ``depth`` effects as ``b_<name>`` columns (null if missing)."""
        depth = len(self.effects) if depth is None else depth
        out = df
        for name, key in self.effects[:depth]:
            out = _joined(out, self.lookup(name), name, key)
        return out

    def prediction(self, depth: int | None = None) -> Column:
        depth = len(self.effects) if depth is None else depth
        pred = F.lit(self.mu).cast("double")
        for name, _ in self.effects[:depth]:
            pred = pred + F.col(f"b_{name}")
        return pred

    def predict(self, df: DataFrame, depth: int | None = None, out: str = "prediction") -> DataFrame:
        """mu plus the first ``depth`` effects; null when any lookup misses."""
        return self.with_effects(df, depth).withColumn(out, self.prediction(depth))

    def predict_known(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """mu plus all effects, where a key that the fit has not seen counts as effect 0."""
        total = F.lit(self.mu).cast("double")
        for name, _ in self.effects:
            total = total + F.coalesce(F.col(f"b_{name}"), F.lit(0.0))
        return self.with_effects(df).withColumn(out, total)

    def to_long(self) -> DataFrame:
        """(effect, key, b, n): a 'mean' row, then one row per effect and key."""
        spark = next(iter(self.tables.values())).sparkSession
        out = spark.createDataFrame([("mean", None, self.mu, int(self.n))],
                                    "effect string, key string, b double, n bigint")
        for name, key in self.effects:
            out = out.unionByName(self.tables[name].select(
                F.lit(name).alias("effect"), F.col(key).cast("string").alias("key"),
                F.col("b").cast("double").alias("b"), F.col("n").cast("bigint").alias("n")))
        return out


def fit_additive_effects(frame: DataFrame, lam: float = 5.0, y: str = "rating_z",
                         effects: list[tuple[str, str]] | None = None) -> AdditiveEffects:
    """Fit the effects in order on ``frame``; see the module docstring."""
    return fit_additive_effects_for(frame, [lam], y, effects)[0]


def fit_additive_effects_for(frame: DataFrame, lams: list[float], y: str = "rating_z",
                             effects: list[tuple[str, str]] | None = None) -> list[AdditiveEffects]:
    """Fit one model per penalty in ``lams``, sharing every pass over ``frame``.

    Each step aggregates the residual of every penalty in one ``groupBy``
    and joins one lookup carrying every penalty's effect.
    """
    effects = list(effects or EFFECTS)
    stats = frame.agg(F.avg(y).alias("mu"), F.count("*").alias("n")).first()
    mu, n = stats["mu"], stats["n"]
    models = [AdditiveEffects(mu=mu, n=n, lam=lam, y=y, effects=effects) for lam in lams]
    keys = sorted({k for _, k in effects})
    current = frame.select(*keys, *[(F.col(y) - F.lit(mu).cast("double")).alias(f"__r{i}") for i in range(len(lams))])
    for name, key in effects:
        table = materialize(current.groupBy(key).agg(
            F.count("*").alias("n"), *[F.sum(f"__r{i}").alias(f"__s{i}") for i in range(len(lams))]))
        for i, (model, lam) in enumerate(zip(models, lams)):
            model.tables[name] = table.select(
                key, (F.col(f"__s{i}") / (F.col("n") + F.lit(float(lam)))).alias("b"), "n")
        lookup = table.select(key, *[(F.col(f"__s{i}") / (F.col("n") + F.lit(float(lam)))).alias(f"__b{i}")
                                     for i, lam in enumerate(lams)])
        if models[0].fits_broadcast(name):
            lookup = F.broadcast(lookup)
        for model in models[1:]:
            model.broadcastable[name] = models[0].fits_broadcast(name)
        current = _joined(current, lookup, name, key)
        for i in range(len(lams)):
            current = current.withColumn(f"__r{i}", F.col(f"__r{i}") - F.col(f"__b{i}")).drop(f"__b{i}")
    return models


def rmse_all(label: str, pred: str) -> Column:
    """RMSE, null when any prediction is missing."""
    err = F.col(label) - F.col(pred)
    return F.when(F.count(F.col(pred)) == F.count("*"), F.sqrt(F.avg(err * err)))


def rmse_scored(label: str, pred: str) -> Column:
    """RMSE over rows that have a prediction."""
    err = F.col(label) - F.col(pred)
    return F.sqrt(F.avg(err * err))


def depth_rmse(model: AdditiveEffects, df: DataFrame, depths: list[int], label: str | None = None,
               require_all: bool = True) -> DataFrame:
    """(depth, rmse, n_scored, n_total) of cumulative predictions, in one pass."""
    label = label or model.y
    scored = model.with_effects(df, max(depths))
    cols = [model.prediction(d).alias(f"p{d}") for d in depths]
    scored = scored.select(label, *cols)
    metric = rmse_all if require_all else rmse_scored
    aggs = []
    for d in depths:
        aggs += [metric(label, f"p{d}").alias(f"rmse{d}"), F.count(f"p{d}").alias(f"scored{d}")]
    row = scored.agg(F.count("*").alias("total"), *aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(d).cast("int").alias("depth"), F.col(f"rmse{d}").alias("rmse"),
                 F.col(f"scored{d}").cast("bigint").alias("n_scored"),
                 F.col("total").cast("bigint").alias("n_total")) for d in depths])))


def residuals(model: AdditiveEffects, frame: DataFrame) -> DataFrame:
    """``frame`` with ``r`` = y minus the full prediction."""
    return model.predict(frame).withColumn("r", F.col(model.y) - F.col("prediction"))


def shrunk_group_effect(df: DataFrame, keys: list[str], lam: float, value: str = "r") -> DataFrame:
    """sum(value) / (n + lam) and n per group; null keys group together."""
    return df.groupBy(*keys).agg((F.sum(value) / (F.count("*") + F.lit(float(lam)))).alias("b"),
                                 F.count("*").cast("bigint").alias("n"))


def user_genre_effects(model: AdditiveEffects, frame: DataFrame, lam: float = 5.0) -> DataFrame:
    """(user_id, genre, b, n): what the effects leave of a user's ratings, per genre word.

    A rating counts fully for each distinct word of its movie.
    """
    rows = residuals(model, frame).select("user_id", "r", F.explode(genre_words("genres")).alias("genre"))
    return shrunk_group_effect(rows, ["user_id", "genre"], lam)


def backfit_effects(frame: DataFrame, lam: float = 5.0, y: str = "rating_z",
                    effects: list[tuple[str, str]] | None = None, tol: float = 1e-7,
                    max_iter: int = 1000, progress=None) -> tuple[AdditiveEffects, int]:
    """Jointly penalised effects: the minimiser of squared error + lam * sum(b^2).

    With mu fixed at the mean of y, the effects solve the normal equations
    A b = X'(y - mu), A = X'X + lam I, where X has one indicator column per
    effect key.  They are solved by preconditioned conjugate gradients.  The
    preconditioner has two levels: the diagonal n_v + lam, plus an exact
    solve over one constant per effect (shifting all item effects up and all
    user effects down barely changes the fit, so those directions would
    otherwise converge slowly); on that coarse space A is N 11' + lam K, a
    matrix of the size of the number of effects.

    One iteration is one pass over the training rows, first grouped by their
    combination of keys (a count and a sum per combination), followed by
    work on the small (effect, key) vector table, stored every iteration.
    Every eigenvalue of A is at least lam, so |b - b*| <= |r| / lam, and the
    iteration stops when that bound is below ``tol``.  It raises an
    ArithmeticError if ``max_iter`` iterations don't get there, or if rounding
    keeps the bound from halving for ``STALL_ITERATIONS`` iterations.
    ``progress``, if given, is called with the iteration and the error bound.
    Returns the model and the number of iterations.
    """
    import numpy as np

    effects = list(effects or EFFECTS)
    names = [n for n, _ in effects]
    stats = frame.agg(F.avg(y).alias("mu"), F.count("*").alias("n")).first()
    mu, total = stats["mu"], stats["n"]
    lam_c = F.lit(float(lam))
    keyed = frame.select(*[F.col(k).cast("string").alias(f"k_{n}") for n, k in effects],
                         (F.col(y) - F.lit(mu).cast("double")).alias("__y"))
    groups = materialize(keyed.groupBy(*[f"k_{n}" for n in names])
                         .agg(F.count("*").alias("c"), F.sum("__y").alias("sy")))
    keys_of_row = F.array(*[F.struct(F.lit(n).alias("effect"), F.col(f"k_{n}").alias("key")) for n in names])

    def per_key(rows: DataFrame, amount) -> DataFrame:
        """Sum a per-combination amount onto each (effect, key) it contains."""
        return (rows.select(F.explode(keys_of_row).alias("e"), amount.alias("v"))
                .groupBy("e.effect", "e.key").agg(F.sum("v").alias("v")))

    # One aggregate for the right-hand side and the counts, so null keys
    # (an unknown bin or genre) keep their own group.
    vec = (groups.select(F.explode(keys_of_row).alias("e"), "sy", "c")
           .groupBy("e.effect", "e.key").agg(F.sum("sy").alias("r"), F.sum("c").alias("n")))
    vec = materialize(vec.select("effect", "key", F.col("n").cast("bigint").alias("n"),
                                 F.lit(0.0).alias("b"), "r"))
    sizes = {r["effect"]: r["count"] for r in vec.groupBy("effect").count().collect()}
    coarse = float(total) * np.ones((len(names), len(names))) + lam * np.diag([sizes.get(n, 0) for n in names])

    def precondition(v: DataFrame) -> DataFrame:
        """z = r / (n + lam) + c[effect], c the coarse solve of the group sums of r."""
        sums = {r["effect"]: r["s"] for r in v.groupBy("effect").agg(F.sum("r").alias("s")).collect()}
        c = np.linalg.solve(coarse, np.array([sums.get(n, 0.0) for n in names]))
        shift = F.lit(0.0)
        for n, cn in zip(names, c):
            shift = F.when(F.col("effect") == n, F.lit(float(cn))).otherwise(shift)
        return v.withColumn("z", F.col("r") / (F.col("n") + lam_c) + shift)

    vec = materialize(precondition(vec).withColumn("p", F.col("z")))
    rz = vec.agg(F.sum(F.col("r") * F.col("z"))).first()[0]
    bound, best_bound, best_at = math.inf, math.inf, 0
    iterations = 0
    for iterations in range(1, max_iter + 1):
        rows = groups
        for n in names:
            lk = vec.where(F.col("effect") == n).select(F.col("key").alias(f"k_{n}"), F.col("p").alias(f"p_{n}"))
            if n in BOUNDED_EFFECTS and sizes.get(n, 0) <= BROADCAST_MAX_ROWS:
                lk = F.broadcast(lk)
            rows = null_safe_join(rows, lk, [f"k_{n}"], "left")
        s_row = sum((F.col(f"p_{n}") for n in names), F.lit(0.0))
        xtxp = per_key(rows, s_row * F.col("c")).withColumnRenamed("v", "xtxp")
        vec2 = materialize(null_safe_join(vec, xtxp, ["effect", "key"], "left")
                           .withColumn("ap", F.coalesce("xtxp", F.lit(0.0)) + lam_c * F.col("p")).drop("xtxp"))
        pap = vec2.agg(F.sum(F.col("p") * F.col("ap"))).first()[0]
        alpha = rz / pap if pap else 0.0
        moved = vec2.select("effect", "key", "n", (F.col("b") + F.lit(alpha) * F.col("p")).alias("b"),
                            (F.col("r") - F.lit(alpha) * F.col("ap")).alias("r"), "p")
        step = materialize(precondition(moved))
        agg = step.agg(F.sum(F.col("r") * F.col("z")).alias("rz"), F.sum(F.col("r") * F.col("r")).alias("rr")).first()
        beta = agg["rz"] / rz if rz else 0.0
        rz = agg["rz"]
        vec = step.select("effect", "key", "n", "b", "r", "z", (F.col("z") + F.lit(beta) * F.col("p")).alias("p"))
        bound = math.sqrt(agg["rr"] or 0.0) / lam if lam > 0 else math.inf
        if progress is not None:
            progress(iterations, bound)
        # No eigenvalue of A is below lam, so |b - b*| <= |r| / lam.
        if bound <= tol:
            break
        # Rounding puts a floor under the residual; stop once it no longer falls.
        if bound < best_bound / 2:
            best_bound, best_at = bound, iterations
        elif iterations - best_at >= STALL_ITERATIONS:
            break
    if not bound <= tol:
        raise ArithmeticError(f"effects are only known to within {bound:.3g} after {iterations} iterations, not {tol:.3g}")
    model = AdditiveEffects(mu=mu, n=total, lam=lam, y=y, effects=effects)
    schema_types = dict((f.name, f.dataType) for f in frame.schema.fields)
    for n, k in effects:
        model.tables[n] = vec.where(F.col("effect") == n).select(
            F.col("key").cast(schema_types[k]).alias(k), "b", F.col("n").cast("bigint").alias("n"))
    return model, iterations


def joint_effects(frame: DataFrame, lam: float = 5.0, y: str = "rating_z", tol: float = 1e-8, max_iter: int = 300,
                  max_keys: int = BROADCAST_MAX_ROWS, max_dense: int = MAX_DENSE_KEYS) -> AdditiveEffects:
    """The effects that ``backfit_effects`` describes, in far fewer iterations.

    Given all other effects, a user's effect is (sum of residuals) / (n + lam).
    Putting this into the normal equations removes the users, whose number
    grows with the data.  One unknown is left for each movie, time bin, daily
    count and genre string.  Conjugate gradients find them: Spark sums up what
    a step changes, over one row per user and one per pair of keys that share
    ratings, and only the unknowns themselves are held in one place.

    Two things would make these steps slow, and the preconditioner solves both.
    A movie's effect can move to its genre string at little cost, so these two
    are solved together, taking each movie's most common string.  Bins and daily
    counts hang together through the users, so the ``max_dense`` most common of
    them form a dense system.

    ``lam`` is positive.  With more than ``max_keys`` unknowns, ``backfit_effects``
    takes over.  An ArithmeticError says that ``max_iter`` steps didn't bring the
    effects within ``tol``.
    """
    import numpy as np
    import pyarrow as pa

    others = [(n, k) for n, k in EFFECTS if n != "user"]
    spark = frame.sparkSession
    stats = frame.agg(F.avg(y).alias("mu"), F.count("*").alias("n")).first()
    mu, total = stats["mu"], stats["n"]
    rows = frame.select("user_id", *[F.col(k).cast("string").alias(n) for n, k in others],
                        (F.col(y) - F.lit(mu).cast("double")).alias("r"))
    keys = rows.select(F.explode(F.array(*[F.struct(F.lit(n).alias("effect"), F.col(n).alias("key")) for n, _ in others])).alias("e"), "r")
    keys = materialize(keys.groupBy("e.effect", "e.key").agg(F.count("*").alias("n"), F.sum("r").alias("s")))
    if keys.count() > max_keys:
        return backfit_effects(frame, lam, y)[0]
    # Bins and daily counts come first, the most common ones leading, then genre strings, then movies.
    keys = keys.orderBy(F.when(F.col("effect").isin("genre", "item"), F.col("effect")), F.desc("n"), "effect", "key").toArrow()
    size = keys.num_rows
    counts, sums = (keys[c].to_numpy().astype(float) for c in ("n", "s"))
    sizes = {c["values"]: c["counts"] for c in keys["effect"].value_counts().to_pylist()}
    first_item = size - sizes.get("item", 0)
    first_genre = first_item - sizes.get("genre", 0)
    keys = keys.append_column("i", pa.array(np.arange(size, dtype=np.int32)))
    places = spark.createDataFrame(keys.select(["effect", "key", "i"]))
    for n, _ in others:
        own = places.where(F.col("effect") == n).select(F.col("key").alias(n), F.col("i").alias(f"i_{n}"))
        rows = null_safe_join(rows, F.broadcast(own), [n], "left")
    at = [F.col(f"i_{n}") for n, _ in others]

    pairs = F.array(*[F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
                      for j, a in enumerate(at) for b in at[j + 1:]])
    together = materialize(rows.select(F.explode(pairs).alias("p")).groupBy("p.low", "p.high")
                           .agg(F.count("*").cast("double").alias("v")))
    # Every row has one key of each effect, so it is counted once for each.
    users = materialize(rows.repartition("user_id").select("user_id", F.explode(F.array(*at)).alias("i"), "r")
                        .groupBy("user_id", "i").agg(F.count("*").cast("double").alias("c"), F.sum("r").alias("s"))
                        .groupBy("user_id").agg(F.collect_list(F.struct("i", "c")).alias("keys"), F.sum("c").alias("n"), F.sum("s").alias("s"))
                        .select("user_id", F.col("keys.i").alias("at"), F.col("keys.c").alias("c"),
                                (F.col("n") / len(others)).alias("n"), (F.col("s") / len(others)).alias("s")))

    def effects_of(batch, b, share):
        """The users' effects if the others are ``b`` and the users' sums are ``share`` of theirs; and each entry's user."""
        place, c = batch["at"].flatten().to_numpy(), batch["c"].flatten().to_numpy()
        user = np.repeat(np.arange(batch.num_rows), np.diff(batch["at"].offsets.to_numpy()))
        sums = share * batch["s"].to_numpy(zero_copy_only=False) - np.bincount(user, c * b[place], batch.num_rows)
        return sums / (batch["n"].to_numpy() + lam), user, place, c

    def summed(found):
        kept = np.flatnonzero(found)
        return pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(found[kept])], ["i", "v"])

    def left_by(b, share):
        """``share`` of the keys' sums, less what the effects ``b`` and the users' effects explain of them."""
        def of_users(batches):
            found = np.zeros(size)
            for batch in batches:
                by_user, user, place, c = effects_of(batch, b, share)
                found += np.bincount(place, c * by_user[user], size)
            yield summed(found)

        def of_pairs(batches):
            found = np.zeros(size)
            for batch in batches:
                low, high, v = (batch[c].to_numpy() for c in ("low", "high", "v"))
                found += np.bincount(low, v * b[high], size) + np.bincount(high, v * b[low], size)
            yield summed(found)

        parts = users.drop("user_id").mapInArrow(of_users, "i int, v double")
        if b.any():
            parts = parts.unionByName(together.mapInArrow(of_pairs, "i int, v double"))
        parts = parts.groupBy("i").agg(F.sum("v").alias("v")).toArrow()
        left = share * sums - (counts + lam) * b
        left[parts["i"].to_numpy()] -= parts["v"].to_numpy()
        return left

    # The dense system of bins and daily counts.
    dense = min(max_dense, first_genre)
    shares = (users.select("user_id", "n", F.explode(F.arrays_zip("at", "c")).alias("k")).where(F.col("k.at") < dense)
              .select("user_id", F.col("k.at").alias("i"), (F.col("k.c") / F.sqrt(F.col("n") + F.lit(float(lam)))).alias("share")))
    shares = materialize(shares)
    less = column_products(shares, "user_id", "i", "share").select("low", "high", (-F.col("product")).alias("v"))
    squares = shares.groupBy("i").agg((-F.sum(F.col("share") * F.col("share"))).alias("v")).select(F.col("i").alias("low"), F.col("i").alias("high"), "v")
    cells = (together.where(F.col("high") < dense).unionByName(less).unionByName(squares)
             .groupBy("low", "high").agg(F.sum("v").alias("v")).toArrow())
    low, high, value = (cells[c].to_numpy() for c in ("low", "high", "v"))
    system = np.zeros((dense, dense))
    system[low, high] = system[high, low] = value
    system[np.diag_indices(dense)] += counts[:dense] + lam
    # Each movie's most common genre string, and what its movies leave of a string's own equation.
    common = (together.where((F.col("high") >= first_item) & F.col("low").between(first_genre, first_item - 1))
              .groupBy("high").agg(F.max(F.struct("v", "low")).alias("m")).select("high", "m.low", "m.v").toArrow())
    item, genre, both = (common[c].to_numpy() for c in ("high", "low", "v"))
    own = counts + lam
    own -= np.bincount(genre, both * both / own[item], size)

    def precondition(r):
        z = (r - np.bincount(genre, both * r[item] / own[item], size)) / own
        z[item] = (r[item] - both * z[genre]) / own[item]
        z[:dense] = np.linalg.solve(system, r[:dense])
        return z

    r = left_by(np.zeros(size), 1.0)
    # Ratings without a z-score have no effects.
    b = np.where(np.isnan(r), np.nan, 0.0)
    p = z = precondition(r)
    iterations = 0
    # No eigenvalue of the system is below lam, so |b - b*| <= |r| / lam.
    while np.linalg.norm(r) > tol * lam:
        if iterations == max_iter:
            raise ArithmeticError(f"effects are only known to within {np.linalg.norm(r) / lam:.3g} after {iterations} iterations, not {tol:.3g}")
        change, before = -left_by(p, 0.0), r @ z
        step = before / (p @ change)
        b, r = b + step * p, r - step * change
        z = precondition(r)
        p = z + (r @ z) / before * p
        iterations += 1

    def user_effects(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["user_id"], pa.array(effects_of(batch, b, 1.0)[0], from_pandas=True), batch["n"]], ["user_id", "b", "n"])

    model = AdditiveEffects(mu=mu, n=total, lam=lam, y=y)
    types = {f.name: f.dataType for f in frame.schema.fields}
    found = materialize(spark.createDataFrame(keys.select(["effect", "key", "n"]).append_column("b", pa.array(b))))
    for n, k in others:
        model.tables[n] = found.where(F.col("effect") == n).select(F.col("key").cast(types[k]).alias(k), "b", "n")
    by_user = users.mapInArrow(user_effects, f"user_id {types['user_id'].simpleString()}, b double, n double")
    model.tables["user"] = materialize(by_user.withColumn("n", F.col("n").cast("bigint")))
    return model
