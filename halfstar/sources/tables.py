"""Declared schemas and readers for the project's parquet tables.

Every reader passes an explicit schema, so nothing is inferred and a column
that changes type upstream fails loudly instead of silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "catalog_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "rating_feed": FEED_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def with_copies(df: DataFrame) -> DataFrame:
    """Add ``copy``, the row's number among identical rows, which are counted before they are told apart."""
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("__copies"))
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__copies")))).drop("__copies")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add ``row_id``, a hash of a rating's values and of its ``copy``.

    It depends on nothing but the data, so rewriting or compacting the files
    keeps it.  Seeded sampling uses it to decide each copy separately.  Hashes
    don't compress, so tables store ``copy`` instead.
    """
    return df.withColumn("row_id", F.xxhash64(*RATINGS_SCHEMA.names, "copy"))


def read_ratings(spark: SparkSession, path: str, with_row_id: bool = False) -> DataFrame:
    # Without columns that come from folder names.
    df = spark.read.schema(RATINGS_SCHEMA).parquet(path).select(RATINGS_SCHEMA.names)
    if with_row_id:
        df = with_row_ids(with_copies(df)).drop("copy")
    return df


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MOVIES_SCHEMA).parquet(path)


@dataclass
class Archive:
    """The tables of one archive folder, read lazily with declared schemas."""

    spark: SparkSession
    tables_dir: str

    def ratings(self, with_row_id: bool = False) -> DataFrame:
        return read_ratings(self.spark, table_path(self.tables_dir, "ratings"), with_row_id)

    def movies(self) -> DataFrame:
        return read_movies(self.spark, table_path(self.tables_dir, "movies"))

    def catalog_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "catalog_lines")

    def rating_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "rating_lines")

    def rating_feed(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "rating_feed")

    def rating_feed_stream(self) -> DataFrame:
        """The feed table as a file stream source."""
        return read_parquet_stream(self.spark, table_path(self.tables_dir, "rating_feed"), FEED_SCHEMA)


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a parquet table that is either a folder of files or one file.

    A single-file table is streamed from its folder with a file-name filter,
    since the file source lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet") and _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single parquet file rather than a folder."""
    from pyspark.errors import AnalysisException
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return False
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))
