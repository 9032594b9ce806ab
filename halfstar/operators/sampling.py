"""Seeded, partition-independent sampling.

Every decision is a function of the row's stable identity (``row_id``, see
``halfstar.sources.tables.with_row_ids``) and the seed, so reruns and
repartitioning give the same rows, and identical copies of a row are decided
separately.

``exact_stratified_draw`` takes exactly ceil(p * n) rows from each stratum:
the rows with the smallest seeded hashes.  Ranking a whole stratum in one
window would send it to a single task, so the k-th smallest hash is located
in two steps instead: an aggregate counts rows per (stratum, hash bucket),
a running sum over that small table finds the bucket holding the k-th row,
and only the rows of that one bucket per stratum are ranked.  The row is
then drawn when its (hash, row_id) is at most that threshold.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.session import materialize

# Each part of the table counts its rows in up to 2^12 buckets a stratum; one bucket of a billion rows holds 250,000.
HASH_BUCKET_BITS = 12


def seeded_hash(seed: int, row_id: str = "row_id") -> Column:
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), F.col(row_id))


def uniform01(seed: int, row_id: str = "row_id") -> Column:
    """A uniform number in [0, 1) derived from the seeded row hash."""
    bits53 = F.shiftrightunsigned(seeded_hash(seed, row_id), 11)
    return bits53.cast("double") / F.lit(float(2 ** 53))


def quartile_strata(df: DataFrame, value: str = "rating") -> DataFrame:
    """Add ``stratum``: ``value`` cut at its 0/25/50/75/100% quantiles.

    Quantiles interpolate linearly over non-null values; equal edges merge;
    intervals are closed on the right with the lowest edge included, numbered
    from 1.  Null values get a null stratum.
    """
    edges = df.where(F.col(value).isNotNull()).agg(
        F.percentile(value, [0.0, 0.25, 0.5, 0.75, 1.0]).alias("__q"))
    edges = edges.select(F.array_sort(F.array_distinct(F.col("__q"))).alias("__e"))
    edges = materialize(edges.select(F.slice(F.col("__e"), 2, F.greatest(F.size("__e") - 2, F.lit(0))).alias("__inner")))
    x = F.col(value)
    stratum = F.when(x.isNotNull(),
                     (F.size(F.filter(F.col("__inner"), lambda e: e < x)) + 1).cast("int"))
    return df.crossJoin(F.broadcast(edges)).withColumn("stratum", stratum).drop("__inner")


def exact_stratified_draw(df: DataFrame, fraction: float, seed: int, stratum: str = "stratum",
                          row_id: str = "row_id", out: str = "drawn") -> DataFrame:
    """Flag exactly ceil(fraction * n) rows of each stratum of n rows.

    Rows with a null stratum are never drawn.  The quota is computed in
    decimal arithmetic so that, for example, 0.1 * 30 is exactly 3.
    """
    h = seeded_hash(seed, row_id)
    shift = 64 - HASH_BUCKET_BITS
    keyed = df.withColumn("__h", h).withColumn("__b", F.shiftright(F.col("__h"), shift))
    counts = (keyed.where(F.col(stratum).isNotNull())
              .groupBy(stratum, "__b").agg(F.count("*").alias("__c")))
    by_stratum = Window.partitionBy(stratum)
    running = Window.partitionBy(stratum).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    frac = F.lit(Decimal(str(fraction))).cast("decimal(20,10)")
    quota = F.ceil(F.sum("__c").over(by_stratum).cast("decimal(38,0)") * frac).cast("bigint")
    located = (counts.withColumn("__k", quota)
               .withColumn("__cum", F.sum("__c").over(running))
               .where((F.col("__cum") - F.col("__c") < F.col("__k")) & (F.col("__cum") >= F.col("__k")))
               .select(stratum, "__b", (F.col("__k") - (F.col("__cum") - F.col("__c"))).alias("__take")))
    # One boundary bucket per stratum, so broadcast.
    boundary_rows = keyed.join(F.broadcast(located), [stratum, "__b"])
    ranked = boundary_rows.withColumn(
        "__rn", F.row_number().over(Window.partitionBy(stratum).orderBy("__h", row_id)))
    thresholds = (ranked.where(F.col("__rn") == F.col("__take"))
                  .select(stratum, F.struct(F.col("__h").alias("h"), F.col(row_id).alias("r")).alias("__thr")))
    # One row per stratum, stored so that every use of the flags finds it ready.
    flagged = keyed.join(F.broadcast(materialize(thresholds)), stratum, "left")
    drawn = F.coalesce(
        F.struct(F.col("__h").alias("h"), F.col(row_id).alias("r")) <= F.col("__thr"), F.lit(False))
    return flagged.withColumn(out, drawn).drop("__h", "__b", "__thr")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, row_id: str = "row_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(uniform01(seed, row_id) < F.lit(float(fraction)))
