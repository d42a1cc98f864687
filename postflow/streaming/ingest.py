"""Streaming ingest of the landed feed into the post store and the metric store."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.text import full_text
from postflow.operators.embedding import embed
from postflow.operators.feed import keep_channels, stored_mark
from postflow.operators.records import metric_points, post_record_columns, rejected_submissions
from pyspark.sql import types as T

from postflow.schemas import METRIC_POINT, METRIC_POINT_COLUMNS, POST_RECORD, POST_RECORD_COLUMNS
from postflow.sources.stores import overwrite_partitions, read_written
from postflow.sources.tables import read_stream_table, read_table
from postflow.streaming.common import BATCH, DEFAULT_TRIGGER, StreamPaths, drain, start, state_before
from postflow.workspace import new_run_dir

_POSTS_SINK = T.StructType(
    list(POST_RECORD.fields) + [T.StructField("fetched_at", T.TimestampType()), T.StructField(BATCH, T.LongType())]
)
_MINUTES = "minute long, newest double"
_POINTS_SINK = T.StructType(list(METRIC_POINT.fields) + [T.StructField(BATCH, T.LongType())])


def embedded_posts(batch: DataFrame, vocab: DataFrame) -> DataFrame:
    """Post records with text vectors (and ``fetched_at``) for records with an author.

    Texts are keyed by their SHA-256, so repeated texts share one embedding
    computation and records need no unique id.
    """
    good = batch.where(F.col("author").isNotNull()).withColumn(
        "_k", F.unhex(F.sha2(full_text("title", "selftext"), 256))
    )
    emb = embed(good, ["_k"], full_text("title", "selftext"), vocab, out="_emb")
    return emb.select(*post_record_columns(F.col("_emb")), "fetched_at")


def _write_rejects(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    overwrite_partitions(rejected_submissions(batch).withColumn(BATCH, F.lit(batch_id)), paths.rejects, [BATCH])


def pollable(batch: DataFrame, tables_dir: str, configured_only: bool, interval: float | None) -> DataFrame:
    """The records that a poll at their own fetch time would take.

    ``configured_only`` keeps the channels that are active at the time of the
    micro-batch, ``interval`` posts created less than so many seconds before
    they were fetched. By default every record passes.
    """
    if interval is not None:
        batch = batch.where(F.col("created_utc") > F.unix_micros("fetched_at") / F.lit(1_000_000.0) - F.lit(float(interval)))
    if configured_only:
        batch = keep_channels(batch, read_table(batch.sparkSession, tables_dir, "channels").where("active"))
    return batch


def start_ingest(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    configured_only: bool = False,
    interval: float | None = None,
):
    """Stream feed records into the post store as embedded post records (which ones: see :func:`pollable`)."""
    vocab = read_table(spark, tables_dir, "word_vectors")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = pollable(batch, tables_dir, configured_only, interval)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        _write_rejects(batch, batch_id, paths)
        overwrite_partitions(embedded_posts(batch, vocab).withColumn(BATCH, F.lit(batch_id)), paths.sink("posts"), [BATCH])
        batch.unpersist()

    source = read_stream_table(spark, tables_dir, "submission_feed", max_files_per_trigger)
    return start(source, write_batch, paths, trigger, available_now)


def stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the streaming ingest over everything landed; the post store it wrote."""
    paths = StreamPaths(root or new_run_dir(spark, "stream_ingest"))
    drain(start_ingest(spark, tables_dir, paths, available_now=True))
    return read_written(spark, paths.sink("posts"), _POSTS_SINK).select(*POST_RECORD_COLUMNS, "fetched_at")


def stream_channel_ingest(
    spark: SparkSession, tables_dir: str, interval: float = 60.0, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the streaming ingest for recent posts of active channels only; the post store it wrote."""
    paths = StreamPaths(root or new_run_dir(spark, "stream_channel_ingest"))
    drain(
        start_ingest(
            spark, tables_dir, paths, available_now=True, max_files_per_trigger=max_files_per_trigger, configured_only=True, interval=interval
        )
    )
    return read_written(spark, paths.sink("posts"), _POSTS_SINK).select(*POST_RECORD_COLUMNS, "fetched_at")


def _minute(time: str) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(60_000_000)).cast("long")


def minute_maxima(batch: DataFrame) -> DataFrame:
    """Newest creation time among authored records of each UTC minute of ``fetched_at``."""
    authored = batch.where(F.col("author").isNotNull())
    return authored.groupBy(_minute("fetched_at").alias("minute")).agg(F.max("created_utc").alias("newest"))


def record_minutes(maxima: DataFrame) -> DataFrame:
    """The minutes whose newest post beats those of all earlier minutes; no other minute can ever set a mark."""
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    merged = maxima.groupBy("minute").agg(F.max("newest").alias("newest")).withColumn("_before", F.max("newest").over(earlier))
    return merged.where(F.col("_before").isNull() | (F.col("newest") > F.col("_before"))).drop("_before")


def minute_marks(batch: DataFrame, base_mark: float | None, maxima: DataFrame) -> DataFrame:
    """``batch`` plus ``mark``: the high-water mark each record is compared against.

    A minute's mark is the greater of the base store's mark and the newest
    creation time of all earlier minutes in ``maxima`` -- exactly what
    batches of one minute each would have stored, because each minute stores
    its newest post whenever that post beats the mark. How minutes are spread
    over files and micro-batches makes no difference.
    """
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    merged = maxima.groupBy("minute").agg(F.max("newest").alias("newest"))
    # Minutes without an authored record store nothing, so they need no mark.
    running = merged.select(F.col("minute").alias("_minute"), F.max("newest").over(earlier).alias("_earlier"))
    keyed = batch.withColumn("_minute", _minute("fetched_at")).join(running, "_minute", "left")
    return keyed.withColumn("mark", F.greatest(F.lit(base_mark).cast("double"), "_earlier")).drop("_minute", "_earlier")


def start_incremental(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths,
    measurement: str = "submissions_2",
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
):
    """Stream feed records into the metric store behind a high-water mark.

    The base metric store's mark is read once at the start. Each micro-batch
    leaves the minutes that set a mark beside the sink, merged with those of
    all earlier micro-batches, and a record is compared with all earlier minutes.
    The marks thus survive restarts, and a replayed micro-batch never filters
    itself away. A record fetched in an earlier minute than one already
    processed is compared with its own past only.
    """
    base_mark = (stored_mark(read_table(spark, tables_dir, "metric_points")).first() or {"latest": None})["latest"]
    sink, minutes = paths.sink("metrics"), paths.sink("minutes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        seen = state_before(spark, minutes, batch_id, _MINUTES).unionByName(minute_maxima(batch))
        overwrite_partitions(record_minutes(seen).coalesce(1).withColumn(BATCH, F.lit(batch_id)), minutes, [BATCH])
        marked = minute_marks(batch, base_mark, seen)
        _write_rejects(batch, batch_id, paths)
        kept = marked.where(F.col("mark").isNull() | (F.col("created_utc") > F.col("mark")))
        overwrite_partitions(metric_points(kept, measurement).withColumn(BATCH, F.lit(batch_id)), sink, [BATCH])
        batch.unpersist()

    source = read_stream_table(spark, tables_dir, "submission_feed", max_files_per_trigger)
    return start(source, write_batch, paths, trigger, available_now)


def stream_incremental(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the high-water-mark stream over everything landed; the points it wrote."""
    paths = StreamPaths(root or new_run_dir(spark, "stream_incremental"))
    drain(start_incremental(spark, tables_dir, paths, available_now=True, max_files_per_trigger=max_files_per_trigger))
    return read_written(spark, paths.sink("metrics"), _POINTS_SINK).select(*METRIC_POINT_COLUMNS)


def start_dual_sink(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    configured_only: bool = False,
    interval: float | None = None,
):
    """Stream every record with an author to both the post store and the metric store.

    ``configured_only`` and ``interval`` limit the records as in :func:`pollable`.

    Each micro-batch is read once (persisted) for both writes; each sink
    overwrites only its own partition of the batch, so a batch replayed
    after one sink was written ends up once in each.
    """
    vocab = read_table(spark, tables_dir, "word_vectors")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_dual_batch(pollable(batch, tables_dir, configured_only, interval), batch_id, vocab, paths)

    source = read_stream_table(spark, tables_dir, "submission_feed", max_files_per_trigger)
    return start(source, write_batch, paths, trigger, available_now)


def write_dual_batch(
    batch: DataFrame, batch_id: int, vocab: DataFrame, paths: StreamPaths, sinks: tuple[str, ...] = ("posts", "metrics")
) -> None:
    """Write one micro-batch to the post sink and the metric sink (and its rejects).

    The batch is read once (persisted) for all writes. Each write replaces
    only this batch's partition, so running it again after a failure --
    even one between the two sinks -- leaves every row once in each sink.
    """
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    _write_rejects(batch, batch_id, paths)
    if "posts" in sinks:
        posts = embedded_posts(batch, vocab).withColumn(BATCH, F.lit(batch_id))
        overwrite_partitions(posts, paths.sink("posts"), [BATCH])
    if "metrics" in sinks:
        points = metric_points(batch, "submissions").withColumn(BATCH, F.lit(batch_id))
        overwrite_partitions(points, paths.sink("metrics"), [BATCH])
    batch.unpersist()


def stream_dual_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the dual-sink stream over everything landed; one row per record and sink."""
    paths = StreamPaths(root or new_run_dir(spark, "stream_dual_sink"))
    drain(start_dual_sink(spark, tables_dir, paths, available_now=True))
    posts = read_written(spark, paths.sink("posts"), _POSTS_SINK).select(
        F.lit("posts").alias("sink"), "post_id", "fetched_at", "post_title"
    )
    points = read_written(spark, paths.sink("metrics"), _POINTS_SINK).select(
        F.lit("metrics").alias("sink"), "post_id", F.col("time").alias("fetched_at"), "post_title"
    )
    return posts.unionByName(points)
