"""Which poll could have taken each post, worked out as posts and polls arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.operators.feed import keep_channels
from postflow.sources.stores import overwrite_partitions, read_written
from postflow.sources.tables import read_stream_table, read_table
from postflow.streaming.common import DEFAULT_TRIGGER, StreamPaths, drain, start
from postflow.workspace import new_run_dir

#: Posts may be fetched, and polls look back, this long after a post's creation.
LATENESS = "14 days"
#: Posts and polls meet in minutes of creation time, each minute dealt to several tasks.
_MINUTE = 60
_PARTS = 8
_POST = ("id", "subreddit", "created_utc")
_FOUND = "id string, subreddit string, created_utc double, poll struct<started: double, poll_id: bigint>"


def _minute(seconds):
    return F.floor(seconds / _MINUTE)


def start_poll_matching(
    feed: DataFrame, ticks: DataFrame, channels: DataFrame, paths: StreamPaths, lateness: str = LATENESS,
    trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
) -> StreamingQuery:
    """Write every arriving post, and the first poll found for it so far, to the ``matches`` sink.

    The join's state holds posts and polls by minute of creation time. Once
    both streams are ``lateness`` past a minute, all of its state is dropped.
    A post that is first fetched later than that stays unmatched.
    """
    posts = feed.select(*_POST, F.timestamp_seconds(_minute(F.col("created_utc")) * _MINUTE).alias("minute")).withWatermark("minute", lateness)
    waiting = keep_channels(posts, channels.where("active")).dropDuplicates([*_POST, "minute"])
    waiting = waiting.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(_PARTS)))

    started = F.unix_micros("started_at") / F.lit(1_000_000.0)
    polls = ticks.where("started_at is not null and interval_s > 0").select("poll_id", started.alias("started"), (started - F.col("interval_s")).alias("after"))
    polls = polls.select("*", F.explode(F.sequence(_minute(F.col("after")), _minute(F.col("started")))).alias("n"))
    polls = polls.select("*", F.timestamp_seconds(F.col("n") * _MINUTE).alias("poll_minute")).withWatermark("poll_minute", lateness)
    polls = polls.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_PARTS - 1).cast("long"))).alias("poll_part"))

    reached = (F.col("after") < F.col("created_utc")) & (F.col("created_utc") <= F.col("started"))
    met = waiting.join(polls, (F.col("minute") == F.col("poll_minute")) & (F.col("part") == F.col("poll_part")) & reached)
    found = met.select(*_POST, F.struct("started", "poll_id").alias("poll"))
    everything = posts.select(*_POST, F.lit(None).cast("struct<started: double, poll_id: bigint>").alias("poll")).unionByName(found)

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*_POST).agg(F.min("poll").alias("poll"))
        overwrite_partitions(first.withColumn("batch", F.lit(batch_id)), paths.sink("matches"), ["batch"])

    return start(everything, write, paths, trigger, available_now)


def matched_posts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per post: the first poll that could have taken it and how long it waited, both null if none could."""
    found = read_written(spark, paths.sink("matches"), f"{_FOUND}, batch long")
    first = found.groupBy(*_POST).agg(F.min("poll").alias("poll"))
    return first.select(*_POST, "poll.poll_id", (F.col("poll.started") - F.col("created_utc")).alias("wait_s"))


def stream_poll_matching(
    spark: SparkSession, tables_dir: str, lateness: str = LATENESS, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain posts and polls as two streams and return every post with the first poll that could have taken it.

    With the ``root`` of an earlier run, the streams go on where that one stopped.
    """
    paths = StreamPaths(root or new_run_dir(spark, "stream_poll_matching"))
    feed, ticks = (read_stream_table(spark, tables_dir, name, max_files_per_trigger) for name in ("submission_feed", "poll_ticks"))
    drain(start_poll_matching(feed, ticks, read_table(spark, tables_dir, "channels"), paths, lateness, available_now=True))
    return matched_posts(spark, paths)


STREAM_POLL_MATCHING_SQL = """
WITH p AS (SELECT DISTINCT id, subreddit, created_utc FROM submission_feed),
t AS (SELECT poll_id, epoch_us(started_at) / 1000000 AS started, interval_s FROM poll_ticks WHERE started_at IS NOT NULL),
m AS (SELECT p.*, min({'started': t.started, 'poll_id': t.poll_id}) AS poll
      FROM p JOIN channels c ON c.subreddit = p.subreddit AND c.active
      JOIN t ON t.started - t.interval_s < p.created_utc AND p.created_utc <= t.started GROUP BY ALL)
SELECT p.id, p.subreddit, p.created_utc, m.poll.poll_id AS poll_id, m.poll.started - p.created_utc AS wait_s
FROM p LEFT JOIN m USING (id, subreddit, created_utc)
"""
