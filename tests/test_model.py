"""The additive-effects model on a small hand-checked case."""

import pytest
from pyspark.sql import functions as F

from halfstar.plans.effects import fit_additive_effects, rmse_all, rmse_scored

TRAIN = [
    (1, 10, 5.0, 1, 1, "A|B"), (1, 20, 3.0, 1, 2, "A"), (1, 30, 4.0, 1, 2, "A"), (2, 10, 4.0, 1, 1, "A|B"),
    (2, 20, 2.0, 2, 1, "A"), (3, 10, 3.0, 2, 2, "A|B"), (3, 30, 1.0, 2, 2, "A"), (3, 20, 2.0, 2, 1, "A"),
]
SCHEMA = "user_id long, item_id long, rating double, bin int, daily_count long, genres string"

EXPECTED = {
    0.0: {"item": {10: 1, 20: -0.666667, 30: -0.5}, "bin": {1: 0.791667, 2: -0.791667},
          "user": {1: 0.263889, 2: -0.166667, 3: -0.152778}, "frequency": {1: 0.138889, 2: -0.138889},
          "genre": {"A": 0.175, "A|B": -0.291667}, "rmse": 0.396174, "pred": 1.855556},
    5.0: {"item": {10: 0.375, 20: -0.25, 30: -0.142857}, "bin": {1: 0.404762, 2: -0.414683},
          "user": {1: 0.225446, 2: -0.016440, 3: -0.217262}, "frequency": {1: 0.088282, 2: -0.092868},
          "genre": {"A": -0.142765, "A|B": 0.175590}, "rmse": 0.524327, "pred": 2.371537},
}


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, SCHEMA)


@pytest.mark.parametrize("lam", [0.0, 5.0])
def test_effects_match_hand_computation(spark, train, lam):
    model = fit_additive_effects(train, lam, y="rating")
    assert model.mu == pytest.approx(3.0)
    want = EXPECTED[lam]
    for name, key in model.effects:
        got = {r[key]: r["b"] for r in model.tables[name].collect()}
        assert got == pytest.approx(want[name], abs=1e-6), name
    rmse = model.predict(train).agg(rmse_all("rating", "prediction")).first()[0]
    assert rmse == pytest.approx(want["rmse"], abs=1e-6)
    probe = spark.createDataFrame([(2, 30, 3.0, 2, 1, "A"), (4, 30, 3.0, 2, 1, "A")], SCHEMA)
    scored = model.predict(probe)
    preds = {r.user_id: r.prediction for r in scored.collect()}
    assert preds[2] == pytest.approx(want["pred"], abs=1e-6) and preds[4] is None
    assert scored.agg(rmse_all("rating", "prediction")).first()[0] is None
    if lam == 5.0:
        r = scored.agg(rmse_scored("rating", "prediction").alias("r"), F.count("prediction").alias("k")).first()
        assert r.r == pytest.approx(0.628463, abs=1e-6) and r.k == 1


def test_long_form_has_mean_row(train):
    long = fit_additive_effects(train, 5.0, y="rating").to_long()
    mean = long.where("effect = 'mean'").first()
    assert mean.key is None and mean.n == 8 and mean.b == pytest.approx(3.0)
    assert long.count() == 1 + 3 + 2 + 3 + 2 + 2


def test_null_keys_form_their_own_group(spark):
    rows = [(1, 10, 4.0, None, 1, None), (2, 10, 2.0, 1, 1, "A"), (1, 20, 3.0, None, 1, None)]
    model = fit_additive_effects(spark.createDataFrame(rows, SCHEMA), 0.0, y="rating")
    genres = {r.genres: r.n for r in model.tables["genre"].collect()}
    assert genres == {None: 2, "A": 1}
    assert model.predict(spark.createDataFrame(rows, SCHEMA)).where("prediction is null").count() == 0



@pytest.mark.parametrize("fit", ["joint_effects", "backfit_effects"])
def test_joint_fit_matches_dense_solve(spark, fit):
    """The joint fit equals a dense solve of the normal equations on the smallest archive."""
    import numpy as np

    from halfstar.plans import effects, features
    from halfstar.plans.effects import EFFECTS
    from halfstar.session import materialize
    from halfstar.sources.tables import Archive

    from .conftest import tables

    a = Archive(spark, tables("sf0.001"))
    frame = materialize(features.model_frame(features.development_rows(a.ratings(), a.movies()))[0])
    keys = [k for _, k in EFFECTS]
    pdf = frame.select(*keys, "rating_z").toPandas()
    columns = [(name, key, v) for name, key in EFFECTS
               for v in sorted(pdf[key].dropna().unique().tolist()) + ([None] if pdf[key].isna().any() else [])]
    x = np.zeros((len(pdf), len(columns)))
    for j, (_, key, v) in enumerate(columns):
        x[:, j] = pdf[key].isna().to_numpy() if v is None else (pdf[key] == v).to_numpy()
    y = pdf["rating_z"].to_numpy() - pdf["rating_z"].mean()
    exact = np.linalg.solve(x.T @ x + 5 * np.eye(len(columns)), x.T @ y)
    model = effects.joint_effects(frame, 5.0) if fit == "joint_effects" else effects.backfit_effects(frame, 5.0)[0]
    got = {(name, r[key]): r["b"] for name, key in EFFECTS for r in model.tables[name].collect()}
    assert max(abs(got[(name, v)] - b) for (name, _, v), b in zip(columns, exact)) < 1e-6


def test_joint_fit_of_a_large_catalog(spark):
    """With 7,000 movies and a small penalty every effect explains all that the others leave: sum(residual) = lam * b."""
    import numpy as np

    from halfstar.plans import effects

    # Made-up ratings: users keep to some bins, and one of them has daily counts of their own.
    frame = spark.range(70_000).selectExpr(
        "if(id % 10 = 0, 0, id % 211) as user_id", "pmod(hash(id), 7000) as item_id", "cast(id % 211 % 9 as int) as bin",
        "if(id % 10 = 0, 50 + id % 97, id % 5) as daily_count", "cast(pmod(hash(id), 7000) % 83 as string) as genres",
        "cast(pmod(hash(id, 1), 10) + id % 211 % 3 as double) as rating_z")
    lam = 0.02
    model = effects.joint_effects(frame, lam)
    rows = frame.toPandas()
    left = rows["rating_z"] - rows["rating_z"].mean()
    found = {name: model.tables[name].toPandas().set_index(key)["b"] for name, key in effects.EFFECTS}
    for name, key in effects.EFFECTS:
        left = left - rows[key].map(found[name])
    apart = [left.groupby(rows[key]).sum() - lam * found[name] for name, key in effects.EFFECTS]
    assert len(found["item"]) > 6_900 and np.sqrt(sum((a * a).sum() for a in apart)) / lam < 1e-6


def test_backfit_reports_an_unfinished_fit(spark):
    from halfstar.plans.effects import backfit_effects
    rows = [(i % 3, i % 4, float(i * i % 7)) for i in range(10)]
    frame = spark.createDataFrame(rows, "item_id long, user_id long, rating_z double")
    pair = [("item", "item_id"), ("user", "user_id")]
    with pytest.raises(ArithmeticError, match="after 1 iterations"):
        backfit_effects(frame, 5.0, effects=pair, max_iter=1)
    _, iterations = backfit_effects(frame, 5.0, effects=pair)
    assert iterations > 1
