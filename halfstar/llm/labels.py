"""Labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(divisor: int, id_col: str = "doc_id"):
    """crc32 of the id's decimal text, modulo ``divisor``: a split that never moves a row."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents, drawn by a hash of the id.

    The chosen ids fit ``max_rows``, so they are broadcast and no text is
    shuffled.  Rows without a label or an id are left out.
    """
    chosen = (labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(target).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "label"))
