"""Readers for ``::``-separated text files and small generated grids.

Raw archive files are headerless lines such as ``7::42::4.5::1000000000``
(ratings) and ``42::Long Road, The (1994)::Comedy|Drama`` (catalog).  The
catalog is split literally with ``read.text``: a CSV reader would treat a
title that starts with a quote as a quoted field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.text import split_fixed


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user::item::rating::epoch`` lines into typed ratings.

    Fields that do not parse become null, as a lenient loader would do.
    """
    parts = F.split(F.col("value"), "::")
    return spark.read.text(path).select(
        F.get(parts, 0).try_cast("bigint").alias("user_id"),
        F.get(parts, 1).try_cast("bigint").alias("item_id"),
        F.get(parts, 2).try_cast("double").alias("rating"),
        F.get(parts, 3).try_cast("bigint").alias("ts"),
    )


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``item::title::genres`` lines as at most three fields.

    The third field keeps any further ``::``; short lines are padded with
    empty strings.
    """
    fields = split_fixed(F.col("value"), "::", 3)
    return spark.read.text(path).select(
        F.trim(fields[0]).try_cast("bigint").alias("item_id"),
        fields[1].alias("title"),
        fields[2].alias("genres"),
    )
