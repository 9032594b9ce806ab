"""Streaming jobs over the live rating feed.

The feed is delivered at least once: an event may come twice as identical
rows, or again later with a later ``arrived_at``.  Processing is in two
layers.

Landing (``land_feed``) reads the feed as a stream and keeps the first delivery
of each event, the one with the smallest ``arrived_at``.  An earlier copy may
come in a later batch.  So what is landed is a log of changes: a row of weight
1 adds a copy, and one of weight -1 takes back the copy that it replaces.  The
events are the same whatever the order and grouping in which copies come.  Each
batch writes its own ``batch_id=<n>`` folder, so a batch replayed after a
failure rewrites only its own output.

Downstream streams read the log as a file stream and sum up weights, so they
follow corrections.  Their keyed state (per hour, per movie, per user-day) lives
in Spark's state store; each batch appends the keys it changed, with the batch
id, to a changelog, and the current table is the latest changelog row per key.
The table of current ratings and the effects are merged and replaced by
version instead.  Restarting from the checkpoint resumes after the last
committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.functions import calendar as cal
from halfstar.operators.relational import broadcast_if_bounded, computed_lookup
from halfstar.session import TableStore, materialize, path_exists
from halfstar.sources.tables import FEED_SCHEMA, Archive, read_parquet_stream
from halfstar.versions import VersionedTables

LANDED_SCHEMA = T.StructType(list(FEED_SCHEMA.fields) + [T.StructField("weight", T.IntegerType()),
                                                         T.StructField("batch_id", T.LongType())])
LATE_AFTER_SECONDS = 24 * 3600


@dataclass
class FeedPaths:
    """Locations of one feed pipeline: landed events, outputs and checkpoints."""

    store: TableStore

    @property
    def landed(self) -> str:
        return self.store.path("feed_events")

    def output(self, name: str) -> str:
        return self.store.path(name)

    def checkpoint(self, name: str) -> str:
        return self.store.path(f"_checkpoints/{name}")


# A copy's columns in the order that decides which copy of an event counts.
_COPY = ["arrived_at", "ts", "user_id", "item_id", "rating"]


def first_copies(batch: DataFrame) -> DataFrame:
    """The earliest delivery of each event in a batch."""
    first = batch.groupBy("event_id").agg(F.min(F.struct(*_COPY)).alias("e"))
    return first.select("event_id", "e.user_id", "e.item_id", "e.rating", "e.ts", "e.arrived_at")


def _land_batch(landed: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.groupBy("event_id").agg(F.min(F.struct(*_COPY)).alias("new"))
        if path_exists(spark, landed):
            # A copy only gives way to a smaller one, so of all that were added the smallest is current.
            log = spark.read.schema(LANDED_SCHEMA).parquet(landed).where((F.col("batch_id") < batch_id) & (F.col("weight") == 1))
            held = (log.join(new.select("event_id"), "event_id", "left_semi")
                    .groupBy("event_id").agg(F.min(F.struct(*_COPY)).alias("held")))
            new = new.join(held, "event_id", "left").where(F.col("held").isNull() | (F.col("new") < F.col("held")))
        else:
            new = new.withColumn("held", F.lit(None).cast(new.schema["new"].dataType))
        changes = new.select("event_id", F.explode(F.array(F.struct(F.col("new").alias("e"), F.lit(1).alias("weight")),
                                                           F.struct(F.col("held").alias("e"), F.lit(-1).alias("weight")))).alias("c"))
        (changes.where("c.e is not null").select("event_id", "c.e.*", "c.weight").select(LANDED_SCHEMA.names[:-1])
         .write.mode("overwrite").parquet(f"{landed}/batch_id={batch_id}"))
    return write


def land_feed(feed_stream: DataFrame, paths: FeedPaths) -> None:
    """Land every event once; returns when all available input is processed."""
    q = (feed_stream.writeStream.foreachBatch(_land_batch(paths.landed))
         .option("checkpointLocation", paths.checkpoint("landing"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def landed_events(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The copy that counts of every event landed so far."""
    return first_copies(spark.read.schema(LANDED_SCHEMA).parquet(paths.landed).where("weight = 1"))


def landed_stream(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The log of landed copies, with the ``weight`` -1 for those that were replaced."""
    return spark.readStream.schema(LANDED_SCHEMA).parquet(paths.landed).drop("batch_id")


def weight_of(events: DataFrame):
    """The weight of each row of a log, or 1 for plain events."""
    return F.col("weight") if "weight" in events.columns else F.lit(1)


def _changelog_sink(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_keyed_state(stream: DataFrame, paths: FeedPaths, name: str, transform=None) -> None:
    """Run a streaming aggregation in update mode into a changelog table."""
    q = (stream.writeStream.outputMode("update").foreachBatch(_changelog_sink(paths.output(name), transform))
         .option("checkpointLocation", paths.checkpoint(name)).trigger(availableNow=True).start())
    q.awaitTermination()


def current_rows(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Latest changelog row per key: the current state of a keyed table."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(full).parquet(path)
    value_cols = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def _pipeline(spark: SparkSession, tables_dir: str, store: TableStore | None) -> tuple[Archive, FeedPaths]:
    archive = Archive(spark, tables_dir)
    paths = FeedPaths(store if store is not None else TableStore.fresh(spark, "feed"))
    land_feed(archive.rating_feed_stream(), paths)
    return archive, paths


# --- jobs -------------------------------------------------------------------------

def stream_ingest_feed(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Land the feed exactly once per event and return the landed table."""
    _, paths = _pipeline(spark, tables_dir, store)
    return landed_events(spark, paths)


LATEST_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
                              T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType()),
                              T.StructField("event_id", T.LongType())])


def latest_rating_state(events: DataFrame) -> DataFrame:
    """Current rating per (user, movie): largest ts, then largest event id.

    Copies of one event agree in all that this needs, so replaced copies don't matter.
    """
    last = (events.where(F.col("rating").isNotNull() & (weight_of(events) == 1)).groupBy("user_id", "item_id")
            .agg(F.max(F.struct("ts", "event_id", "rating")).alias("v")))
    return last.select("user_id", "item_id", F.col("v.rating").alias("rating"), F.col("v.ts").alias("ts"),
                       F.col("v.event_id").alias("event_id"))


def _merge_sink(tables: VersionedTables, name: str, keys: list[str]):
    """Replace a table's rows of the keys that a batch has, or add them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        step = f"{name} {batch_id}"
        if tables.has_step(step):
            return
        held = tables.read(name)
        if held is not None:
            batch = materialize(batch)
            batch = held.join(batch.select(keys), keys, "left_anti").unionByName(batch)
        tables.commit({name: batch}, step=step)
    return write


def stream_latest_rating(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Maintain a table with one current rating per user and movie."""
    _, paths = _pipeline(spark, tables_dir, store)
    tables = VersionedTables(paths.store)
    q = (latest_rating_state(landed_stream(spark, paths)).writeStream.outputMode("update")
         .foreachBatch(_merge_sink(tables, "current_ratings", ["user_id", "item_id"]))
         .option("checkpointLocation", paths.checkpoint("current_ratings")).trigger(availableNow=True).start())
    q.awaitTermination()
    current = tables.read("current_ratings")
    return current if current is not None else spark.createDataFrame([], LATEST_SCHEMA)


HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("n", T.LongType()), T.StructField("n_rated", T.LongType()),
                              T.StructField("rating_sum", T.DoubleType()), T.StructField("n_late", T.LongType())])


def hourly_state(events: DataFrame) -> DataFrame:
    late = (F.unix_micros("arrived_at") > (F.col("ts") + F.lit(LATE_AFTER_SECONDS)) * F.lit(1_000_000))
    on_time, weight = ~late, weight_of(events)

    def total(amount, where):
        return F.sum(F.when(where, amount).otherwise(0))

    return (events.groupBy(cal.utc_hour_start("ts").alias("window_start"))
            .agg(total(weight, on_time).alias("n"), total(weight, on_time & F.col("rating").isNotNull()).alias("n_rated"),
                 total(F.col("rating") * weight, on_time & F.col("rating").isNotNull()).alias("rating_sum"),
                 total(weight, late).alias("n_late")))


def _late_events_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        late = F.unix_micros("arrived_at") > (F.col("ts") + F.lit(LATE_AFTER_SECONDS)) * F.lit(1_000_000)
        batch.where(late).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def stream_hourly_counts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Hourly event-time counts and means; events over a day late go to a side table, with their weights."""
    _, paths = _pipeline(spark, tables_dir, store)
    events = landed_stream(spark, paths)
    side = (events.writeStream.foreachBatch(_late_events_sink(paths.output("late_events")))
            .option("checkpointLocation", paths.checkpoint("late_events")).trigger(availableNow=True).start())
    side.awaitTermination()
    run_keyed_state(hourly_state(events), paths, "hourly")
    cur = current_rows(spark, paths.output("hourly"), ["window_start"], HOURLY_SCHEMA)
    return cur.where("n + n_late > 0").select("window_start", F.col("n").cast("bigint").alias("n"),
                      F.col("n_rated").cast("bigint").alias("n_rated"),
                      F.try_divide(F.col("rating_sum"), F.col("n_rated").cast("double")).alias("mean_rating"),
                      F.col("n_late").cast("bigint").alias("n_late"))


ITEM_STATS_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("n", T.LongType()),
                                  T.StructField("rating_sum", T.DoubleType()),
                                  T.StructField("last_ts", T.LongType())])


def stream_item_running_stats(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    archive, paths = _pipeline(spark, tables_dir, store)
    state = (landed_stream(spark, paths).where(F.col("rating").isNotNull()).groupBy("item_id")
             .agg(F.sum("weight").alias("n"), F.sum(F.col("rating") * F.col("weight")).alias("rating_sum"),
                  F.max(F.when(F.col("weight") == 1, F.col("ts"))).alias("last_ts")))
    run_keyed_state(state, paths, "item_stats")
    cur = current_rows(spark, paths.output("item_stats"), ["item_id"], ITEM_STATS_SCHEMA).where("n > 0")
    catalog = broadcast_if_bounded(archive.movies().select("item_id", F.lit(True).alias("in_catalog")))
    return cur.join(catalog, "item_id", "left").select(
        "item_id", F.col("n").cast("bigint").alias("n"), (F.col("rating_sum") / F.col("n")).alias("mean_rating"),
        "last_ts", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))


USER_DAY_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("day", T.DateType()),
                                T.StructField("n", T.LongType())])


def stream_user_day_counts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    _, paths = _pipeline(spark, tables_dir, store)
    state = (landed_stream(spark, paths).groupBy("user_id", cal.rounded_day("ts").alias("day"))
             .agg(F.sum("weight").alias("n")))
    run_keyed_state(state, paths, "user_day_counts")
    return current_rows(spark, paths.output("user_day_counts"), ["user_id", "day"], USER_DAY_SCHEMA).where("n > 0")


def stream_effect_scoring(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Score each feed event with item and user effects fitted on the archive."""
    from halfstar.plans import effects, features
    archive, paths = _pipeline(spark, tables_dir, store)
    dev = features.development_rows(archive.ratings(), archive.movies())
    frame, stats = features.model_frame(dev)
    frame = paths.store.write(frame, "model_frame")
    model = effects.fit_additive_effects(frame, 5.0, effects=[("item", "item_id"), ("user", "user_id")])
    scored = model.predict(landed_stream(spark, paths), depth=2).select(
        "event_id", "user_id", "item_id", "prediction",
        (F.lit(float(stats.rating_mean)) + F.lit(float(stats.rating_sd)) * F.col("prediction"))
        .alias("prediction_stars"), "weight")
    q = (scored.writeStream.format("parquet").option("path", paths.output("scores"))
         .option("checkpointLocation", paths.checkpoint("scores")).trigger(availableNow=True).start())
    q.awaitTermination()
    # A replaced copy's score was added once and taken back once.
    scores = spark.read.schema(scored.schema).parquet(paths.output("scores"))
    return scores.groupBy(scored.columns[:-1]).agg(F.sum("weight").alias("weight")).where("weight > 0").drop("weight")


def pair_statistics(events: DataFrame) -> DataFrame:
    """Rating sum and count per (user, movie): sufficient for item and user effects."""
    weight = weight_of(events)
    return (events.where(F.col("rating").isNotNull()).groupBy("user_id", "item_id")
            .agg(F.sum(F.col("rating") * weight).alias("rating_sum"), F.sum(weight).alias("n")))


def effects_from_pairs(pairs: DataFrame, lam: float = 5.0) -> DataFrame:
    """Shrunk item then user effects from per-pair sums, as (effect, key, b, n).

    b_i = sum(r - mu) / (n_i + lam) and b_u = sum(r - mu - b_i) / (n_u + lam)
    only need, per pair, the rating sum and count, so the effects can be
    refreshed from the pair table at any time without rereading ratings.  A
    pair may have several rows, which add up.
    """
    g = pairs.agg(F.sum("rating_sum").alias("s"), F.sum("n").alias("n")).first()
    mu = g["s"] / g["n"]
    items = (pairs.groupBy("item_id").agg(F.sum("rating_sum").alias("s"), F.sum("n").alias("n"))
             .where("n > 0").select("item_id", ((F.col("s") - F.col("n") * F.lit(mu)) / (F.col("n") + F.lit(lam))).alias("b"),
                     "n"))
    lookup = computed_lookup(items.select("item_id", F.col("b").alias("b_i")))
    users = (pairs.join(lookup, "item_id")
             .groupBy("user_id").agg(F.sum(F.col("rating_sum") - F.col("n") * (F.lit(mu) + F.col("b_i"))).alias("s"),
                                     F.sum("n").alias("n"))
             .where("n > 0").select("user_id", (F.col("s") / (F.col("n") + F.lit(lam))).alias("b"), "n"))
    spark = pairs.sparkSession
    mean = spark.createDataFrame([("mean", None, float(mu), int(g["n"]))], "effect string, key string, b double, n bigint")
    return mean.unionByName(
        items.select(F.lit("item").alias("effect"), F.col("item_id").cast("string").alias("key"), "b",
                     F.col("n").cast("bigint").alias("n"))).unionByName(
        users.select(F.lit("user").alias("effect"), F.col("user_id").cast("string").alias("key"), "b",
                     F.col("n").cast("bigint").alias("n")))


def incremental_effect_refresh(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Item and user effects over archive plus feed, current after every batch.

    The archive is read once, for its pair statistics.  A batch adds those of
    its own events, and the effects follow from all that are stored.  Both
    become current together, so a repeated batch counts once.
    """
    archive, paths = _pipeline(spark, tables_dir, store)
    tables = VersionedTables(paths.store)
    if not tables.has_step("archive"):
        pairs = materialize(pair_statistics(archive.ratings()))
        tables.commit({"pair_statistics": pairs, "effects": effects_from_pairs(pairs)}, step="archive")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        step = f"effects {batch_id}"
        if tables.has_step(step):
            return
        changed = materialize(pair_statistics(batch))
        pairs = tables.read("pair_statistics").unionByName(changed)
        tables.commit({"effects": effects_from_pairs(pairs)}, added={"pair_statistics": changed}, step=step)

    q = (landed_stream(spark, paths).writeStream.foreachBatch(refresh)
         .option("checkpointLocation", paths.checkpoint("effects")).trigger(availableNow=True).start())
    q.awaitTermination()
    return tables.read("effects")
