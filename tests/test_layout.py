"""Tables stored by user: later steps bring small tables to the ratings instead of moving them."""

import pytest
from pyspark.sql import functions as F

from halfstar import session
from halfstar.operators.relational import join_stored
from halfstar.plans import effects, jobs, recommend
from halfstar.session import TableStore, materialize
from halfstar.sources.tables import Archive

from .conftest import tables


@pytest.fixture
def large(spark, monkeypatch):
    """Small tables are treated like large ones."""
    monkeypatch.setattr(session, "BUCKET_ROWS", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _moves(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(user_id" in line]


def test_splits_are_stored_by_user(large, capsys):
    split = jobs.holdout_split(large, tables("sf0.01"))
    assert not _moves(split.where("not holdout").groupBy("user_id").count(), capsys)


def test_user_effects_go_to_the_ratings(large, capsys):
    frame, _, _ = jobs._frame(large, tables("sf0.01"), TableStore.fresh(large))
    model = effects.fit_additive_effects(frame, 5.0)
    assert len(_moves(model.predict(frame), capsys)) == 1
    assert model.predict(frame).where("prediction is null").count() == 0


def test_menus_move_the_ratings_once(large, capsys):
    d = tables("sf0.01")
    frame, _, _ = jobs._frame(large, d, TableStore.fresh(large))
    model = effects.fit_additive_effects(frame, 5.0)
    tastes = materialize(effects.user_genre_effects(model, frame), session.user_layout(large, model.n))
    a = Archive(large, d)
    menus = recommend.genre_menus(model, tastes, a.ratings(), a.movies())
    # The ratings and the users' effects.
    assert len(_moves(menus, capsys)) == 2


def test_null_matches_null_in_a_stored_table(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k long, v string")
    right = spark.createDataFrame([(1, 0.5), (None, 2.0)], "k long, b double")
    assert {tuple(r) for r in join_stored(left, right, "k").collect()} == {(1, "a", 0.5), (None, "b", 2.0), (3, "c", None)}
    known = join_stored(left, right.where(F.col("k").isNotNull()), "k")
    assert {tuple(r) for r in known.collect()} == {(1, "a", 0.5), (None, "b", None), (3, "c", None)}
