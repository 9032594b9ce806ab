"""From raw documents to training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents:

1. quality: documents that the quality classifier rejects go.
2. near duplicates: one document of each group of near copies stays.
3. repeated passages: text that occurs earlier in the corpus is cut out.
4. mix: sources are taken by their target weights.
5. packing: documents become token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import mixing, packing, quality, repeats, simhash
from halfstar.session import materialize

# Documents below this probability of good quality are rejected.
MIN_QUALITY = 0.7


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.fit_on_labels(docs, labels)
    return docs.where(model.score(F.col("text")) >= MIN_QUALITY)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, words=3, max_distance=3)


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return repeats.without_repeats(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.packed(docs, packing.default_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", new_passages),
    ("mix", weighted_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
