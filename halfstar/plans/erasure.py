"""Deletion of users who ask to be forgotten."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def of_users(user_ids: Iterable[int]) -> Column:
    """Whether a row of ratings or of the feed belongs to one of the users."""
    return F.coalesce(F.col("user_id").isin([int(u) for u in user_ids]), F.lit(False))


def line_of_users(user_ids: Iterable[int]) -> Column:
    """Whether a raw line, valid or not, begins with the id of one of the users.

    Blanks before the id and its leading zeros don't matter.
    """
    digits = F.regexp_extract("value", r"^[ \t]*([0-9]+)", 1)
    return F.coalesce(F.regexp_replace(digits, "^0+(?=.)", "").isin([str(int(u)) for u in user_ids]), F.lit(False))


def removal_report(tables: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """(table_name, n_removed, n_left) for tables and the condition on the rows that go."""
    out = None
    for name, (rows, gone) in tables.items():
        part = rows.agg(F.count_if(gone).alias("n_removed"), F.count_if(~gone).alias("n_left")).select(
            F.lit(name).alias("table_name"), "n_removed", "n_left")
        out = part if out is None else out.unionByName(part)
    return out
