"""Exact medians of more values than one task can sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values that are sorted in one place at the end.
SORTED_VALUES = 100_000
CELLS = 1_000


def value_at(values: DataFrame, column: str, rank: int, sorted_values: int = SORTED_VALUES) -> float:
    """The ``rank``-th smallest non-null value, counted from 0.

    A histogram over the value range tells in which cell the rank lies, and the
    search goes on there, until few values are left or all are equal.  Every
    pass is an aggregate with one row per cell.
    """
    rest = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    while True:
        n, low, high = rest.agg(F.count("*"), F.min("v"), F.max("v")).first()
        if not 0 <= rank < n:
            raise IndexError(f"there is no value at rank {rank} of {n}")
        if low == high:
            return low
        if n <= sorted_values:
            return rest.orderBy("v").offset(rank).first()[0]
        # Rounding could put both ends of a narrow range into one cell; the last cell has the largest value alone.
        cell = F.when(F.col("v") == high, CELLS).otherwise(
            F.least(F.lit(CELLS - 1), F.floor((F.col("v") - low) / F.lit(high - low) * CELLS)))
        counts = rest.groupBy(cell.alias("cell")).count().orderBy("cell").collect()
        for own in counts:
            if rank < own["count"]:
                break
            rank -= own["count"]
        rest = rest.where(cell == own["cell"])


def exact_median(values: DataFrame, column: str, **options) -> float | None:
    """The median, the mean of the middle two for an even count; null without values."""
    n = values.where(F.col(column).isNotNull()).count()
    if not n:
        return None
    middle = value_at(values, column, n // 2, **options)
    return middle if n % 2 else (value_at(values, column, n // 2 - 1, **options) + middle) / 2
