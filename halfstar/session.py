"""Session helpers: a local session for scripts and tests, and a table store.

Jobs that persist results write parquet tables below one root folder.  The
root comes from the caller; when none is given it is a folder below the
session's ``spark.checkpoint.dir`` (the shared folder a cluster names for
reliable checkpoints).  Only when that setting is absent, as in a local run,
is one chosen below the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows from which a table stored by user gets another bucket.
BUCKET_ROWS = 100_000


def local_session(app_name: str = "halfstar", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with AQE on and the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_halfstar_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def user_layout(spark: SparkSession, n_rows: int) -> tuple[int, str]:
    """How to store ``n_rows`` rows by user: the number of buckets, and the column.

    ``df.repartition(*layout)`` deals rows out in the same way.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + n_rows // BUCKET_ROWS), "user_id"


def _stored(df: DataFrame, path: str, partition_by: list[str] | None, layout: tuple[int, str]) -> DataFrame:
    """Write ``df`` to ``path`` in buckets and read it back.

    Spark then knows where the rows of a key are and doesn't move them to group
    or join them by it.  It keeps this in its catalog, hence the table's name.
    """
    buckets, key = layout
    name = f"halfstar_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").mode("overwrite").bucketBy(buckets, key).sortBy(key)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("path", path).saveAsTable(name)
    return df.sparkSession.table(name).select(df.columns)


def materialize(df: DataFrame, layout: tuple[int, str] | None = None) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to a new table and reading it back.

    The table goes to a fresh folder below the session's reliable checkpoint
    folder.  Used between dependent fitting steps, so that later plans start
    from stored data.  A written table also carries its real size to the
    optimizer.  A checkpoint would keep the estimate of the plan it replaced,
    which grows with every chained join.  ``layout`` is that of ``user_layout``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/halfstar-step-{uuid.uuid4().hex}"
    if layout:
        return _stored(df, path, None, layout)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)



class TableStore:
    """Named parquet tables below one root folder.

    ``write`` replaces the named table and returns it read back, so callers
    continue from the written data rather than from the lineage that made it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "TableStore":
        """A new, empty store below the session's checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/halfstar-{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              layout: tuple[int, str] | None = None) -> DataFrame:
        if layout:
            return _stored(df, self.path(name), partition_by, layout)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, df.schema)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a parquet table (file or folder) exists at ``path``."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.parquet(path).inputFiles()
        return True
    except AnalysisException:
        return False
