"""The blend of three models predicts about as well as the best of them, without looking at what it predicts."""

import os

import pytest
from pyspark.sql import functions as F

from halfstar.plans import jobs
from halfstar.session import TableStore

from .conftest import tables


def test_blend_is_as_good_as_the_best_and_blind_to_later_ratings(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    found = {r.event_id: r for r in jobs.blended_predictions(spark, tables("sf0.01"), store).collect()}
    rmse = store.read("blend_rmse").first()
    assert len(found) > 1000 and rmse["blend"] <= 1.01 * min(rmse["additive"], rmse["factor"], rmse["boosted"])
    assert all(None not in r for r in found.values())

    changed = tmp_path / "changed"
    changed.mkdir()
    for name in ("ratings", "movies"):
        os.symlink(f"{tables('sf0.01')}/{name}.parquet", changed / f"{name}.parquet")
    feed = spark.read.parquet(f"{tables('sf0.01')}/rating_feed.parquet")
    later = F.when((F.col("ts") >= jobs.BLEND_FROM) & F.col("rating").isNotNull(), 5.5 - F.col("rating")).otherwise(F.col("rating"))
    feed.withColumn("rating", later).write.parquet(str(changed / "rating_feed.parquet"))
    again = {r.event_id: r for r in jobs.blended_predictions(spark, str(changed)).collect()}
    assert set(again) == set(found)
    assert all(again[i][k] == pytest.approx(r[k], abs=1e-6) for i, r in found.items() for k in ("additive", "factor", "boosted", "blend"))
