"""The feed streams survive a stop and restart without loss or duplicates."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from halfstar.session import TableStore
from halfstar.sources.tables import FEED_SCHEMA, read_parquet_stream
from halfstar.streaming import feed

from .conftest import tables


def _split_feed(src: str, out_dir, parts: int):
    """Write the feed as several files in arrival order, like a live delivery."""
    table = pq.read_table(src).sort_by("arrived_at")
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = out_dir / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_landing_after_restart_equals_one_pass(spark, tmp_path):
    src = tables("odd") + "/rating_feed.parquet"
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split_feed(src, staged, 4)
    store = TableStore(spark, str(tmp_path / "restart"))
    paths = feed.FeedPaths(store)
    for group in (files[:2], files[2:]):
        for f in group:
            (incoming / f.name).write_bytes(f.read_bytes())
        stream = read_parquet_stream(spark, str(incoming), FEED_SCHEMA, max_files_per_trigger=1)
        feed.land_feed(stream, paths)
        hourly = feed.hourly_state(feed.landed_stream(spark, paths))
        feed.run_keyed_state(hourly, paths, "hourly")
    landed = feed.landed_events(spark, paths)
    one_pass = feed.stream_ingest_feed(spark, tables("odd"))
    assert landed.count() == landed.select("event_id").distinct().count()
    assert landed.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(landed).count() == 0
    restarted = feed.current_rows(spark, paths.output("hourly"), ["window_start"], feed.HOURLY_SCHEMA)
    fresh = feed.hourly_state(one_pass)
    assert restarted.exceptAll(fresh).count() == 0 and fresh.exceptAll(restarted).count() == 0


def _write_feed(spark, folder, rows):
    schema = "event_id long, user_id long, item_id long, rating double, ts long, arrived_at timestamp"
    out = spark.createDataFrame([(*r[:5], dt.datetime.fromtimestamp(r[5], dt.timezone.utc)) for r in rows], schema)
    out.coalesce(1).write.mode("append").parquet(f"{folder}/rating_feed.parquet")


@pytest.mark.parametrize("name", ["stream_ingest_feed", "stream_latest_rating", "stream_hourly_counts",
                                  "stream_item_running_stats", "stream_user_day_counts", "incremental_effect_refresh"])
def test_order_of_copies_does_not_matter(spark, tmp_path, name):
    # Made-up ratings and events; the earlier copy of event 1 is on time, the later one a day late.
    day = 86_400
    early = [(1, 7, 10, 4.0, 100, 200), (2, 7, 11, 3.0, 300, 400), (3, 8, 10, None, 500, 600), (5, 9, 12, 2.5, 900, 950)]
    late = [(1, 7, 10, 4.0, 100, 200 + 2 * day), (2, 7, 11, 3.0, 300, 500), (3, 8, 10, None, 500, 600), (4, 8, 10, 1.0, 800, 900)]
    ratings = spark.createDataFrame([(7, 10, 5.0, 1), (8, 11, 2.0, 2), (8, 11, 2.0, 2)], "user_id long, item_id long, rating double, ts long")
    movies = spark.createDataFrame([(10, "A (1990)", "X"), (11, "B (1991)", "Y")], "item_id long, title string, genres string")
    results = []
    for label, batches in {"early first": [early, late], "late first": [late, early], "at once": [late + early]}.items():
        folder = str(tmp_path / label.replace(" ", "-"))
        ratings.write.parquet(f"{folder}/ratings.parquet")
        movies.write.parquet(f"{folder}/movies.parquet")
        store = TableStore(spark, f"{folder}/store")
        for rows in batches:
            _write_feed(spark, folder, rows)
            found = getattr(feed, name)(spark, folder, store).collect()
        results.append(sorted(map(str, found)))
    assert results[0] == results[1] == results[2] != []
