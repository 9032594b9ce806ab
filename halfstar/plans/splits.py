"""Reproducible stratified splits of the archive and of the model frame.

Rows are stratified by rating quartile and exactly ceil(p * n) rows are
drawn per stratum of n rows, by a seeded hash of each row's stable identity
(see ``halfstar.operators.sampling``).  The draw does not depend on how the
data is partitioned, and a rerun with the same seed draws the same rows.

Rows that only one user or movie has must not be tested on.  The users and
movies without an undrawn row are few, so they are looked up for every row
instead of moving the rows to them.  The caller stores the rows once, before
the draw, and they are flagged whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.relational import computed_lookup
from halfstar.operators.sampling import exact_stratified_draw, quartile_strata


def _draw(stored: DataFrame, fraction: float, seed: int) -> DataFrame:
    """``stored`` rows with ``drawn``, and ``covered``: whether undrawn rows have their user and their item."""
    drawn = exact_stratified_draw(quartile_strata(stored, "rating"), fraction, seed)
    out = drawn
    for key in ("user_id", "item_id"):
        unseen = (drawn.groupBy(key).agg(F.min("drawn").alias("all_drawn")).where("all_drawn")
                  .select(key, F.lit(True).alias(f"__{key}_unseen")))
        out = out.join(computed_lookup(unseen), key, "left")
    covered = F.col("__user_id_unseen").isNull() & F.col("__item_id_unseen").isNull()
    return out.withColumn("covered", covered).select(*drawn.columns, "covered")


def holdout_split(ratings: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """All archive rows with a ``holdout`` flag.

    A drawn row whose user or movie occurs in no undrawn row is returned to
    development (one pass); rows without a rating are never held out.
    Needs the ``row_id`` column of ``read_ratings(..., with_row_id=True)``.
    ``ratings`` is best a stored table, since it is read several times.
    """
    return (_draw(ratings, fraction, seed).withColumn("holdout", F.col("drawn") & F.col("covered"))
            .drop("drawn", "covered", "stratum"))


def train_test_split(frame: DataFrame, fraction: float = 0.2, seed: int = 755) -> DataFrame:
    """Model-frame rows with ``split`` in 'train', 'test' or 'dropped'.

    A drawn row is 'test' when its user and its movie both occur in train,
    else 'dropped'; nothing goes back to train.  ``frame`` is a stored table.
    """
    split = F.when(~F.col("drawn"), "train").when(F.col("covered"), "test").otherwise("dropped")
    return _draw(frame, fraction, seed).withColumn("split", split).drop("drawn", "covered", "stratum")
