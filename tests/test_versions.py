"""Stored tables survive a stop at any point."""

import pytest

from halfstar.plans import jobs
from halfstar.session import TableStore
from halfstar.versions import VersionedTables

from .conftest import tables


def _write_catalog(spark, folder, lines):
    spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, value string").write.mode("overwrite").parquet(f"{folder}/catalog_lines.parquet")


def _stop(*_):
    raise KeyboardInterrupt


def test_stopped_merge_keeps_earlier_deliveries(spark, tmp_path, monkeypatch):
    folder, store = str(tmp_path / "tables"), TableStore(spark, str(tmp_path / "store"))
    # Made-up catalog and deliveries.
    spark.createDataFrame([(1, "One (1990)", "A")], "item_id long, title string, genres string").write.parquet(f"{folder}/movies.parquet")
    _write_catalog(spark, folder, ["2::Two (1991)::B", "x::bad::B"])
    jobs.upsert_catalog(spark, folder, store)
    _write_catalog(spark, folder, ["3::Three (1992)::C", "1::Uno (1990)::A"])
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTables, "_switch", _stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.upsert_catalog(spark, folder, store)
    assert sorted(r.title for r in VersionedTables(store).read("movies").collect()) == ["One (1990)", "Two (1991)"]
    merged = jobs.upsert_catalog(spark, folder, store)
    assert sorted(r.title for r in merged.collect()) == ["Three (1992)", "Two (1991)", "Uno (1990)"]


def test_refresh_takes_in_deliveries_once(spark, tmp_path, monkeypatch):
    folder, store = tables("sf0.001"), TableStore(spark, str(tmp_path / "store"))
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTables, "_switch", _stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.delivery_refresh(spark, folder, store)
    kept = VersionedTables(store)
    assert kept.read("lists") is None and kept.read("ratings_appended") is None
    first = jobs.delivery_refresh(spark, folder, store)
    appended = kept.read("ratings_appended").count()
    second = jobs.delivery_refresh(spark, folder, store)
    assert appended > 0 and kept.read("ratings_appended").count() == appended
    rows = [{(r.user_id, r["rank"]): (r.item_id, r.title, round(r.score, 9)) for r in lists.collect()} for lists in (first, second)]
    assert rows[0] == rows[1] and rows[0]
    archive = spark.read.parquet(f"{folder}/ratings.parquet").select("user_id", "item_id").unionByName(
        kept.read("ratings_appended").select("user_id", "item_id"))
    assert first.join(archive, ["user_id", "item_id"], "left_semi").isEmpty()
    assert first.join(kept.read("movies"), ["item_id", "title"], "left_anti").isEmpty()
    assert kept.read("rating_lines_quarantine").where("reason is null").isEmpty()


def test_steps_and_added_parts(spark, tmp_path):
    versions = VersionedTables(TableStore(spark, str(tmp_path / "store")))
    assert versions.read("a") is None and not versions.has_step("one")
    versions.commit({"a": spark.range(2)}, step="one")
    versions.commit({}, added={"a": spark.range(2, 5), "b": spark.range(1)}, step="two")
    assert sorted(r.id for r in versions.read("a").collect()) == [0, 1, 2, 3, 4]
    assert versions.has_step("one") and versions.has_step("two") and not versions.has_step("three")
