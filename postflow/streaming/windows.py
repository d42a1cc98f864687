"""Ten-minute dashboard metrics kept current as metric points stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.sources.stores import overwrite_partitions, read_written
from postflow.sources.tables import read_stream_table, read_table
from postflow.streaming.common import BATCH, DEFAULT_TRIGGER, StreamPaths, drain, start, state_before
from postflow.workspace import new_run_dir

WINDOW_COLUMNS = ["window_start", "window_end", "post_count", "comment_sum", "fetch_time_mean"]
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, post_count bigint, comment_sum bigint, fetch_time_mean double"


def window_metrics(points: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Post count, comment sum and mean fetch time per epoch-aligned window of write time."""
    return (
        points.groupBy(F.window("time", width))
        .agg(
            F.count("post_id").alias("post_count"),
            F.sum("num_comments").alias("comment_sum"),
            F.avg("exec_time").alias("fetch_time_mean"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "post_count",
            "comment_sum",
            "fetch_time_mean",
        )
    )


def start_window_metrics(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths,
    delay: str = "10 minutes",
    width: str = "10 minutes",
    measurement: str = "submissions",
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
):
    """Windowed aggregation with a watermark, appending each window once it closes.

    Window state is kept in the checkpoint, so a restart resumes without
    double counting; append mode emits a window only after the watermark
    (latest write time minus ``delay``) passes its end, and then drops its
    state.
    """
    points = read_stream_table(spark, tables_dir, "metric_points").where(F.col("measurement") == measurement)
    agg = window_metrics(points.withWatermark("time", delay), width)
    w = (
        agg.writeStream.outputMode("append")
        .format("parquet")
        .option("path", paths.sink("windows"))
        .option("checkpointLocation", paths.checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def open_windows(spark: SparkSession, tables_dir: str, paths: StreamPaths, width: str = "10 minutes", measurement: str = "submissions") -> DataFrame:
    """The windows that the watermark still holds open, as the points so far give them.

    They are computed from their own points and never stored: the stream
    emits each of them itself once it closes, so a later run on the same
    folder counts nothing twice.
    """
    points = read_table(spark, tables_dir, "metric_points").where(F.col("measurement") == measurement)
    emitted = read_written(spark, paths.sink("windows"), WINDOW_SCHEMA).select("window_start")
    keyed = points.withColumn("_start", F.window("time", width).getField("start"))
    rest = keyed.join(emitted, keyed["_start"] == emitted["window_start"], "left_anti").drop("_start")
    return window_metrics(rest, width)


def stream_window_metrics(spark: SparkSession, tables_dir: str, delay_minutes: int = 10, root: str | None = None) -> DataFrame:
    """Run the windowed stream over all stored points; every window, open ones as they stand."""
    paths = StreamPaths(root or new_run_dir(spark, "stream_window_metrics"))
    drain(start_window_metrics(spark, tables_dir, paths, delay=f"{delay_minutes} minutes", available_now=True))
    streamed = read_written(spark, paths.sink("windows"), WINDOW_SCHEMA).select(*WINDOW_COLUMNS)
    return streamed.unionByName(open_windows(spark, tables_dir, paths).select(*WINDOW_COLUMNS))


CREATION_WINDOW_SECONDS = 600
_SUMS = "window_start timestamp, late boolean, post_count bigint, comment_sum bigint, fetch_time_sum double, closes bigint, newest bigint, changed boolean"


def creation_window_sums(points: DataFrame, delay_seconds: int) -> DataFrame:
    """Mergeable sums per window of post creation, apart for points written after the window had closed.

    ``closes`` (the window's end plus the delay) and ``newest`` (latest write
    time) are in microseconds.
    """
    start_s = (F.floor(F.col("post_timestamp") / CREATION_WINDOW_SECONDS) * CREATION_WINDOW_SECONDS).cast("long")
    closes = (start_s + CREATION_WINDOW_SECONDS + delay_seconds) * 1_000_000
    written = F.unix_micros("time")
    return points.groupBy(F.timestamp_seconds(start_s).alias("window_start"), (written >= closes).alias("late")).agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum("num_comments").alias("comment_sum"),
        F.sum("exec_time").alias("fetch_time_sum"),
        F.max(closes).alias("closes"),
        F.max(written).alias("newest"),
    )


def merged_sums(sums: DataFrame) -> DataFrame:
    """One row per (window, late) of partial sums; ``changed`` if any part is."""
    totals = [F.sum(c).alias(c) for c in ("post_count", "comment_sum", "fetch_time_sum")]
    return sums.groupBy("window_start", "late").agg(*totals, F.max("closes").alias("closes"), F.max("newest").alias("newest"), F.max("changed").alias("changed"))


def _metrics(sums: DataFrame) -> DataFrame:
    mean = (F.col("fetch_time_sum") / F.col("post_count")).alias("fetch_time_mean")
    return sums.select("window_start", "late", "post_count", "comment_sum", mean)


def start_late_window_metrics(
    spark: SparkSession,
    tables_dir: str,
    paths: StreamPaths,
    delay_seconds: int = 600,
    measurement: str = "submissions",
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
):
    """Metrics per window of post creation, with late points as corrections.

    Every micro-batch leaves the sums so far in ``sums``. Windows that the newest
    write time has closed are appended to ``windows``, corrections to
    ``corrections``. A window or correction that changes is written again in
    full; the row of the newest micro-batch is the valid one. A micro-batch
    that is replayed replaces its own partitions.
    """
    sums_dir = paths.sink("sums")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = state_before(spark, sums_dir, batch_id, _SUMS)
        own = creation_window_sums(batch, delay_seconds).withColumn("changed", F.lit(True))
        merged = merged_sums(before.withColumn("changed", F.lit(False)).unionByName(own))
        overwrite_partitions(merged.coalesce(1).withColumn(BATCH, F.lit(batch_id)), sums_dir, [BATCH])
        now = state_before(spark, sums_dir, batch_id + 1, _SUMS)
        mark, last_mark = (sums.agg(F.max("newest")).first()[0] or 0 for sums in (now, before))
        closed = now.where(~F.col("late") & (F.col("closes") <= mark) & (F.col("changed") | (F.col("closes") > last_mark)))
        for rows, sink in ((closed, "windows"), (now.where("late and changed"), "corrections")):
            overwrite_partitions(_metrics(rows).withColumn(BATCH, F.lit(batch_id)), paths.sink(sink), [BATCH])

    points = read_stream_table(spark, tables_dir, "metric_points", max_files_per_trigger).where(F.col("measurement") == measurement)
    return start(points, write_batch, paths, trigger, available_now)


def stream_window_metrics_late(
    spark: SparkSession, tables_dir: str, delay_minutes: int = 10, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream with corrections over all stored points; every window, the last ones included."""
    paths = StreamPaths(root or new_run_dir(spark, "stream_window_metrics_late"))
    drain(
        start_late_window_metrics(
            spark, tables_dir, paths, delay_minutes * 60, available_now=True, max_files_per_trigger=max_files_per_trigger
        )
    )
    sums = read_written(spark, paths.sink("sums"), f"{_SUMS}, {BATCH} bigint")
    return _metrics(sums.where(F.col(BATCH) == sums.agg(F.max(BATCH)).scalar()))


# Reference SQL (DuckDB, over the tables registered as views under their names).
STREAM_WINDOW_METRICS_LATE_SQL = """
WITH p AS (SELECT CAST(floor(post_timestamp / 600) * 600 AS BIGINT) AS s, * FROM metric_points WHERE measurement = 'submissions')
SELECT make_timestamp(s * 1000000) AS window_start, epoch_us(time) >= (s + 1200) * 1000000 AS late, count(*) AS post_count,
       CAST(sum(num_comments) AS BIGINT) AS comment_sum, avg(exec_time) AS fetch_time_mean
FROM p GROUP BY ALL
"""
