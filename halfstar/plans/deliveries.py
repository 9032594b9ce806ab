"""Merging deliveries into the catalog and the archive.

Both merges are idempotent: applying the same delivery again leaves the
catalog unchanged and appends no rating row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.relational import broadcast_if_bounded
from halfstar.sources.deliveries import catalog_line_reason, ingest_rating_lines, parse_catalog_lines

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def catalog_updates(catalog_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest valid line per movie, and the invalid non-blank lines."""
    parsed = parse_catalog_lines(catalog_lines)
    latest = (parsed.where("valid").groupBy("item_id")
              .agg(F.max_by(F.struct("title", "genres"), "line_no").alias("u"))
              .select("item_id", F.col("u.title").alias("title"), F.col("u.genres").alias("genres")))
    rejected = (parsed.where(~F.col("valid"))
                .join(catalog_lines.select("line_no", "value"), "line_no")
                .select("line_no", "value", catalog_line_reason().alias("reason")))
    return latest, rejected


def upsert_catalog(movies: DataFrame, catalog_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged catalog (changed movies replaced, new ones added) and rejects."""
    updates, rejected = catalog_updates(catalog_lines)
    updates = broadcast_if_bounded(updates)
    kept = movies.join(updates.select("item_id"), "item_id", "left_anti")
    merged = kept.select("item_id", "title", "genres").unionByName(updates)
    return merged, rejected


def new_ratings(delivery_rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Distinct delivered ratings not yet present in the archive."""
    distinct = delivery_rows.select(*RATING_COLUMNS).distinct()
    return distinct.join(archive.select(*RATING_COLUMNS).where(F.col("rating").isNotNull()),
                         RATING_COLUMNS, "left_anti")


def append_rating_delivery(rating_lines: DataFrame, archive: DataFrame):
    """Rows to append from a raw delivery, and its quarantined lines."""
    ingested = ingest_rating_lines(rating_lines)
    return new_ratings(ingested.valid, archive), ingested.quarantine
