"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.session import materialize

# Largest number of rows a lookup table may have to be broadcast to every
# task.  Beyond it the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only when it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a
    large table; a table above the bound is returned unhinted and joins by
    shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def computed_lookup(df: DataFrame) -> DataFrame:
    """A lookup table that an aggregate makes, stored so that the size check and the join don't each compute it."""
    return broadcast_if_bounded(materialize(df))


def rated(ratings: DataFrame) -> DataFrame:
    """Rows with a rating; repeats stay."""
    return ratings.where(F.col("rating").isNotNull())


def null_safe_join(left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null matches null; the right key columns are dropped."""
    keys = list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def join_stored(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join of the stored table ``right`` on ``key``, where null matches null.

    Spark doesn't recognise rows stored by ``key`` in a null-safe comparison and
    would move them all.  Here it compares plainly, and the row for null, if
    there is one, is looked up beforehand.
    """
    values = [c for c in right.columns if c != key]
    null_row = right.where(F.col(key).isNull()).first()
    joined = left.join(right, key, "left")
    if null_row is not None:
        joined = joined.withColumns({c: F.when(F.col(key).isNull(), F.lit(null_row[c])).otherwise(F.col(c)) for c in values})
    return joined.select(*left.columns, *values)


def filter_group_size(df: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    """Rows of groups with at least ``min_rows`` rows.

    Counts come from an aggregate joined back with a semi join, so a hot key
    is pre-aggregated instead of being collected into one window task.
    """
    big = df.groupBy(*keys).count().where(F.col("count") >= min_rows).select(*keys)
    return df.join(big, keys, "left_semi")


def distinct_count_with_null(col: str) -> Column:
    """Distinct values of ``col`` where null counts as one more value."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))
