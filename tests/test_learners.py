"""Held-out checks of the learned models and the end-to-end comparison ledger."""

import math

from pyspark.sql import functions as F

from halfstar.plans import jobs
from halfstar.streaming import feed

from .conftest import tables


def test_factor_model_is_no_worse_than_additive_on_feed(spark):
    d = tables("sf0.01")
    preds = jobs.factor_model_ratings(spark, d)
    frame = jobs.build_model_frame(spark, d)
    events = jobs._feed_events(spark, d, frame)
    scored = preds.join(events, "event_id")
    assert scored.count() == events.count() == preds.count()
    rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
    baseline = jobs.lambda_sweep(spark, d).where("lam = 5.0").first().rmse_stars
    assert rmse <= baseline * 1.01
    again = jobs.factor_model_ratings(spark, d)
    assert preds.exceptAll(again).count() == 0


def test_boosted_model_scores_feed_events(spark):
    out = jobs.boosted_residual_model(spark, tables("sf0.01"))
    rows = out.collect()
    assert rows and all(math.isfinite(r.boosted_prediction) and math.isfinite(r.additive_prediction) for r in rows)
    assert len({r.event_id for r in rows}) == len(rows)


def test_model_comparison_ledger(spark):
    ledger = {r.step: r for r in jobs.model_comparison(spark, tables("sf0.01")).collect()}
    assert sorted(ledger) == list(range(1, 13))
    names = ["mean", "+item", "+bin", "+user", "+frequency", "+genre"]
    assert [ledger[s].model for s in range(1, 7)] == names
    assert [ledger[s].model for s in range(7, 12)] == names[1:]
    assert all(ledger[s].lam == 0.0 for s in range(1, 7)) and all(ledger[s].lam == 5.0 for s in range(7, 13))
    assert ledger[12].data == "validation" and ledger[12].n_scored <= ledger[12].n_total
    totals = {ledger[s].n_total for s in range(1, 12)}
    assert len(totals) == 1
    for s in range(1, 12):
        if ledger[s].n_scored == ledger[s].n_total:
            assert ledger[s].rmse is not None
        else:
            assert ledger[s].rmse is None
    assert ledger[2].rmse < ledger[1].rmse


def test_stream_effect_scoring_one_row_per_event(spark):
    out = feed.stream_effect_scoring(spark, tables("odd"))
    events = spark.read.parquet(tables("odd") + "/rating_feed.parquet").select("event_id").distinct().count()
    assert out.count() == events == out.select("event_id").distinct().count()
