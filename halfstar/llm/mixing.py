"""Mixing sources to target weights by systematic sampling.

Every source has a weight, and the sources share the corpus's words by weight.
A source is repeated at most ``max_repeats`` times; what it can't take goes to
the others, again by weight.  Within a source, the expected copies of the
documents are summed up in a fixed order, from one random offset.  A document
is taken once for each whole number that the sum passes at it, so its copies
are the expected number rounded down or up, and the total is nearly exact.

Results for odd input: a null text has no words, and null is a source of its
own.  A source without words is not taken at all.  Equal rows are separate
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.session import materialize

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, *, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, documents, source_size, target) from (source, size) rows.

    ``weights`` are dealt to the sources in code-point order, null last, and
    start again when they run out.  Sources fill up in the order in which they
    reach their limit.  The level that the others reach is the largest of the
    levels left after each of them.
    """
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("weight", weight.cast("double"))
            .withColumn("limit", F.col("source_size") * max_repeats)
            .withColumn("level", left / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "documents", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def with_copies(documents: DataFrame, *, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED,
                into: str = "mix", size: Column | None = None) -> DataFrame:
    """``documents`` with a struct ``into``: size, source_size, target and copies.

    ``size`` is each document's number of words, counted from ``text`` by default.

    The running sum goes over documents by size, so that long and short ones
    are taken alike.  A source is cut into about the square root of its
    documents' number of pieces.  One table has the pieces' counts, so neither
    a piece nor the table of a source that holds most rows gets large.
    """
    sized = documents.withColumn("__size", word_count(F.col("text")) if size is None else size)
    targets = materialize(source_targets(sized.select("source", F.col("__size").alias("size")),
                                         weights=weights, max_repeats=max_repeats))
    targets = targets.withColumnRenamed("source", "__source")
    joined = sized.join(targets.select("__source", F.struct("documents", "source_size", "target").alias("__of")),
                        F.col("source").eqNullSafe(F.col("__source")))
    pieces = F.ceil(F.sqrt(F.col("__of.documents")) / 16)
    joined = (joined.withColumn("__class", F.floor(F.log2(F.col("__size") + 1) * 2).cast("int"))
              .withColumn("__piece", F.pmod(F.xxhash64("doc_id", F.lit(seed)), pieces).cast("int")))

    keys = ["__source", "__class", "__piece"]
    before = Window.partitionBy("__source").orderBy("__class", "__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(joined.select(keys).groupBy(keys).count().select(
        F.struct(*keys).alias("__key"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before")))

    within = Window.partitionBy(keys).orderBy("__size", "doc_id")
    placed = (joined.withColumn("__at", F.row_number().over(within))
              .join(offsets, F.struct(*keys).eqNullSafe(F.col("__key"))))
    rate = F.coalesce(F.try_divide(F.col("__of.target"), F.col("__of.source_size")), F.lit(0.0))
    start = F.pmod(F.xxhash64("__source", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    place = F.col("__before") + F.col("__at")
    copies = F.floor(place * rate + start) - F.floor((place - 1) * rate + start)
    return placed.select(*[documents[c] for c in documents.columns if c != into], F.struct(
        F.col("__size").alias("size"), F.col("__of.source_size").alias("source_size"),
        F.col("__of.target").alias("target"), copies.alias("copies")).alias(into))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``documents``."""
    return (with_copies(documents, into="__mix", **options).where("__mix.copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__mix.copies"))))
            .select(documents.columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    # Stored once, so that the texts are read a single time.
    sized = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("words")))
    return with_copies(sized, size=F.col("words")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
