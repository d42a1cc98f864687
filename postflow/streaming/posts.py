"""Current values of posts, and what they gained, kept as feed records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.sources.stores import overwrite_partitions, read_written
from postflow.sources.tables import read_stream_table
from postflow.streaming.common import DEFAULT_TRIGGER, StreamPaths, drain, start
from postflow.workspace import new_run_dir

IDLE_DAYS = 7.0
#: Records arrive in the order of their fetches; this much disorder is tolerated before state is dropped.
DISORDER = "10 minutes"
_SPAN = (
    "id string, first_score struct<at: long, value: long>, first_comments struct<at: long, value: long>, "
    "score struct<at: long, value: long>, num_comments struct<at: long, value: long>, post struct<at: long, subreddit: string, title: string>"
)


def _idle_us(idle_days: float) -> int:
    return int(idle_days * 86_400_000_000)


def start_latest_posts(
    feed: DataFrame, paths: StreamPaths, idle_days: float = IDLE_DAYS, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Write each micro-batch's updated posts to the ``posts`` sink, from which :func:`current_posts` reads.

    A post's first and last values are kept per span of ``idle_days``. No pause
    inside a span can end its tracking, so spans only have to be joined when
    they are read, and the state of a span is dropped once it has passed. A
    replayed micro-batch replaces its own updates.
    """
    records = feed.withWatermark("fetched_at", DISORDER).withColumn("at", F.unix_micros("fetched_at"))
    score, comments = (F.struct("at", F.col(c).cast("long").alias("value")) for c in ("score", "num_comments"))
    updates = records.groupBy("id", F.window("fetched_at", f"{max(1, _idle_us(idle_days))} microseconds")).agg(
        F.min(score).alias("first_score"), F.min(comments).alias("first_comments"),
        F.max(score).alias("score"), F.max(comments).alias("num_comments"), F.max(F.struct("at", "subreddit", "title")).alias("post"),
    ).drop("window")

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch", F.lit(batch_id)), paths.sink("posts"), ["batch"])

    return start(updates, write, paths, trigger, available_now, output_mode="update")


def current_posts(spark: SparkSession, paths: StreamPaths, idle_days: float = IDLE_DAYS) -> DataFrame:
    """One row per post ever fetched: its current values, since when it is tracked, and what it gained since.

    ``idle_days`` is that of the stream. An update that a later one replaces
    lies within it and changes nothing.
    """
    spans = read_written(spark, paths.sink("posts"), _SPAN)
    in_order = Window.partitionBy("id").orderBy("first_score.at")
    known_until = F.max("post.at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = known_until.isNull() | (F.col("first_score.at") > known_until + _idle_us(idle_days))
    tracked = spans.withColumn("begins", F.when(begins, F.col("first_score.at"))).withColumn(
        "since", F.max("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    newest = tracked.groupBy("id").agg(
        F.max("since").alias("since"), F.max("score").alias("score"), F.max("num_comments").alias("num_comments"), F.max("post").alias("post"),
        *[F.min(F.struct(-F.col("since"), F.col(c))).getField(c).alias(c) for c in ("first_score", "first_comments")],
    )
    return newest.select(
        "id", "post.subreddit", "post.title", F.timestamp_micros("post.at").alias("fetched_at"), F.timestamp_micros("since").alias("tracked_since"),
        F.col("score.value").alias("score"), F.col("num_comments.value").alias("num_comments"),
        (F.col("score.value") - F.col("first_score.value")).alias("score_gained"),
        (F.col("num_comments.value") - F.col("first_comments.value")).alias("comments_gained"),
    )


def stream_latest_posts(
    spark: SparkSession, tables_dir: str, idle_days: float = IDLE_DAYS, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the landed feed as a stream and return the current row of every post.

    With the ``root`` of an earlier run, the stream goes on where that one stopped.
    """
    paths = StreamPaths(root or new_run_dir(spark, "stream_latest_posts"))
    drain(start_latest_posts(read_stream_table(spark, tables_dir, "submission_feed", max_files_per_trigger), paths, idle_days, available_now=True))
    return current_posts(spark, paths, idle_days)


STREAM_LATEST_POSTS_SQL = """
WITH gaps AS (SELECT *, lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS before FROM submission_feed),
since AS (SELECT id, max(fetched_at) FILTER (WHERE before IS NULL OR fetched_at - before > INTERVAL 7 DAY) AS tracked_since, max(fetched_at) AS fetched_at
          FROM gaps GROUP BY id)
SELECT s.id, max(f.subreddit) FILTER (WHERE f.fetched_at = s.fetched_at) AS subreddit, max(f.title) FILTER (WHERE f.fetched_at = s.fetched_at) AS title,
       s.fetched_at, s.tracked_since,
       max(f.score) FILTER (WHERE f.fetched_at = s.fetched_at) AS score,
       max(f.num_comments) FILTER (WHERE f.fetched_at = s.fetched_at) AS num_comments,
       max(f.score) FILTER (WHERE f.fetched_at = s.fetched_at) - min(f.score) FILTER (WHERE f.fetched_at = s.tracked_since) AS score_gained,
       max(f.num_comments) FILTER (WHERE f.fetched_at = s.fetched_at) - min(f.num_comments) FILTER (WHERE f.fetched_at = s.tracked_since) AS comments_gained
FROM since s JOIN submission_feed f USING (id) GROUP BY s.id, s.fetched_at, s.tracked_since
"""
