"""Features without look-ahead, deletion of users and gains of effects on small hand-worked cases."""

import pytest

from halfstar.plans import erasure, evaluation, jobs
from halfstar.plans.effects import fit_additive_effects
from halfstar.session import TableStore
from halfstar.versions import VersionedTables

from .conftest import tables

RATINGS = "user_id long, item_id long, rating double, ts long"


def test_raw_lines_of_users(spark):
    # Made-up lines, some of them corrupted.
    lines = ["13::1::4::5", " \t0013::x", "130::1::4::5", "13", "x13::1", "", None, "0::1", "13abc", "1 3::2"]
    rows = spark.createDataFrame([(x,) for x in lines], "value string")
    assert [r.value for r in rows.where(erasure.line_of_users([13])).collect()] == [lines[i] for i in (0, 1, 3, 8)]
    assert [r.value for r in rows.where(erasure.line_of_users([0])).collect()] == ["0::1"]


def test_stopped_deletion_is_completed(spark, tmp_path, monkeypatch):
    folder, store = tables("sf0.001"), TableStore(spark, str(tmp_path / "store"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTables, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.forget_users(spark, folder, [9999999], store)
    assert VersionedTables(store).read("ratings") is None
    first = {r.table_name: r for r in jobs.forget_users(spark, folder, [9999999], store).collect()}
    again = {r.table_name: r for r in jobs.forget_users(spark, folder, [9999999], store).collect()}
    assert first["ratings"].n_removed > 0
    for name in ("ratings", "rating_feed", "rating_lines"):
        size = spark.read.parquet(f"{folder}/{name}.parquet").count()
        assert first[name].n_removed + first[name].n_left == size
        assert (again[name].n_removed, again[name].n_left) == (0, first[name].n_left)
    assert VersionedTables(store).read("effects_lambda_5").where("effect = 'user' and key = '9999999'").isEmpty()


def test_gain_of_an_effect(spark):
    schema = "user_id long, item_id long, rating double, ts long, rating_z double"
    fitted = spark.createDataFrame([(1, 1, 5.0, 1, 1.0), (2, 2, 1.0, 1, -1.0)], schema)
    model = fit_additive_effects(fitted, 0.0, effects=[("item", "item_id")])
    # The first row was fitted on, and the last one's movie is unknown.
    new = spark.createDataFrame([(1, 1, 5.0, 1, 1.0), (1, 1, 5.0, 2, 1.0), (3, 2, 3.0, 3, 0.0), (3, 9, 3.0, 3, 0.0)], schema)
    gain = evaluation.effect_gains(model, new, fitted).first()
    # Squared errors fall from 1 to 0 for user 1 and rise from 0 to 1 for user 3.
    assert (gain.step, gain.effect, gain.n, gain.n_users, gain.gain) == (1, "item", 2, 2, 0.0)
    assert gain.rmse_before == gain.rmse_after == pytest.approx(0.5 ** 0.5)
    assert gain.se == pytest.approx(1.0) and gain.high == pytest.approx(1.96)
    alone = evaluation.effect_gains(model, new.where("user_id = 1"), fitted).first()
    assert (alone.n, alone.gain, alone.se) == (1, 1.0, None)
    none = evaluation.effect_gains(model, new.limit(0), fitted).first()
    assert (none.n, none.n_users, none.rmse_after, none.gain, none.low) == (0, 0, None, None, None)
