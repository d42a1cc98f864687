"""Jobs over the landed submission feed: mapping, filters, listings and polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.text import char_whitelist as whitelist_chars
from postflow.functions.text import code_points
from postflow.functions.text import quote_escape as escape_quotes
from postflow.functions.time import utc_date
from postflow.operators import feed as feed_ops
from postflow.operators import listing
from postflow.operators.records import metric_records, post_records, rejected_submissions
from postflow.schemas import SUBMISSION_COLUMNS
from postflow.sources.stores import write_rejects
from postflow.sources.tables import read_table
from postflow.workspace import new_run_dir, workspace_root

# The single channel of the one-channel ingest and listing jobs.
DEFAULT_CHANNEL = "AskAnything"
POLL_INTERVAL = 60.0


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submission_feed")


def _clock(feed: DataFrame, now: float | None):
    """The poll clock: a given epoch time, or else the newest creation time landed."""
    return F.lit(float(now)) if now is not None else feed_ops.newest_creation(feed)


def submission_scan(spark: SparkSession, tables_dir: str, channels: list[str] | None = None) -> DataFrame:
    """Landed submissions of the configured channels (default: the active rows of ``channels``)."""
    feed = _feed(spark, tables_dir)
    if channels is not None:
        return feed_ops.keep_channels(feed, channels)
    active = read_table(spark, tables_dir, "channels").where(F.col("active"))
    return feed_ops.keep_channels(feed, active)


def post_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed submission with an author as a flat post record; the rest go to rejects."""
    feed = _feed(spark, tables_dir)
    write_rejects(rejected_submissions(feed), f"{new_run_dir(spark, 'post_record')}/rejects")
    return post_records(feed)


def metric_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed submission with an author as the twelve fields of a metric point."""
    feed = _feed(spark, tables_dir)
    write_rejects(rejected_submissions(feed), f"{new_run_dir(spark, 'metric_record')}/rejects")
    return metric_records(feed)


def text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title length and title-plus-body length, in code points, per landed record."""
    feed = _feed(spark, tables_dir)
    title = code_points("title")
    return feed.select("id", title.alias("title_length"), (title + code_points("selftext")).alias("post_length"))


def quote_escape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with single quotes doubled, as the metric store holds them."""
    return _feed(spark, tables_dir).select("id", "title", escape_quotes("title").alias("stored_title"))


def char_whitelist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of each title's first 100 bytes, the first ten characters in a-k, L-Z, 5-9."""
    return _feed(spark, tables_dir).select("id", whitelist_chars("title").alias("kept"))


def recency_filter(spark: SparkSession, tables_dir: str, now: float | None = None, interval: float = POLL_INTERVAL) -> DataFrame:
    """Submissions created within the last ``interval`` seconds before ``now``."""
    feed = _feed(spark, tables_dir)
    return feed_ops.recency_filter(feed, _clock(feed, now), interval)


def high_water_filter(spark: SparkSession, tables_dir: str, measurement: str | None = None) -> DataFrame:
    """Submissions strictly newer than the newest post time in the metric store."""
    points = read_table(spark, tables_dir, "metric_points")
    return feed_ops.high_water_filter(_feed(spark, tables_dir), points, measurement)


def latest_timestamp(spark: SparkSession, tables_dir: str, measurement: str | None = None) -> DataFrame:
    """The newest post creation time held in the metric store (null when none)."""
    return feed_ops.stored_mark(read_table(spark, tables_dir, "metric_points"), measurement)


def latest_post_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per post (the latest fetch) and how often it was fetched."""
    return feed_ops.latest_records(_feed(spark, tables_dir), with_count=True)


def newest_posts(
    spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL, k: int = 20, now: float | None = None
) -> DataFrame:
    """The newest ``k`` posts of one channel at ``now`` (default: no bound)."""
    feed = _feed(spark, tables_dir)
    out = listing.listing_at(feed, None, now, k, channel=channel)
    return out.select("position", "id", "created_utc")


def newest_per_channel(spark: SparkSession, tables_dir: str, now: float | None = None, k: int | None = None) -> DataFrame:
    """The newest posts of every active channel at ``now``, capped at ``k`` or the channel's poll limit."""
    feed = _feed(spark, tables_dir)
    channels = read_table(spark, tables_dir, "channels")
    return listing.listing_at(feed, channels, now, k).select("subreddit", "position", "id", "created_utc")


def accepted_posts(feed: DataFrame, channels: DataFrame, now, interval: float) -> DataFrame:
    """One poll: each active channel's listing at ``now``, then the recency rule."""
    listed = listing.listing_at(feed, channels, now)
    return listed.where(F.col("created_utc") > now - F.lit(float(interval)))


def poll_channels(spark: SparkSession, tables_dir: str, now: float | None = None, interval: float = POLL_INTERVAL) -> DataFrame:
    """The post ids one poll of all active channels accepts, merged into one feed."""
    feed = _feed(spark, tables_dir)
    channels = read_table(spark, tables_dir, "channels")
    acc = accepted_posts(feed, channels, _clock(feed, now), interval)
    return acc.select("subreddit", "id", "created_utc")


def submission_lookup(spark: SparkSession, tables_dir: str, now: float | None = None, interval: float = POLL_INTERVAL) -> DataFrame:
    """The latest landed record of every id a poll accepts."""
    feed = _feed(spark, tables_dir)
    channels = read_table(spark, tables_dir, "channels")
    acc = accepted_posts(feed, channels, _clock(feed, now), interval)
    return feed_ops.lookup_records(feed, acc).select(*SUBMISSION_COLUMNS)


def new_post_counts(spark: SparkSession, tables_dir: str, now: float | None = None, interval: float = POLL_INTERVAL) -> DataFrame:
    """Posts a poll accepted per configured channel, zero included."""
    feed = _feed(spark, tables_dir)
    channels = read_table(spark, tables_dir, "channels")
    acc = accepted_posts(feed, channels, _clock(feed, now), interval)
    per = acc.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n"))
    return channels.select("subreddit").join(per, "subreddit", "left").select(
        "subreddit", F.coalesce("n", F.lit(0)).cast("bigint").alias("new_posts")
    )


def _tick_clocks(ticks: DataFrame, channels: DataFrame, posts: DataFrame) -> DataFrame:
    """Pair every tick with the active channels that have posts in the hours it looks back on.

    ``ticks``: ``clock_id, now, lower`` (null ``lower``: back to the first
    post). Hours of ticks and of channels meet in an equality join, so a
    channel without posts in a tick's reach costs nothing.
    """
    hour = F.floor(F.col("created_utc") / 3600).cast("long")
    hours = posts.select("subreddit", hour.alias("hour")).distinct()
    first = posts.select(F.min(hour)).scalar()
    reach = ticks.withColumn("since", F.coalesce(F.floor(F.col("lower") / 3600).cast("long"), first)).withColumn(
        "until", F.floor(F.col("now") / 3600).cast("long")
    )
    asked = reach.where("since <= until").select("clock_id", "now", "lower", F.explode(F.sequence("since", "until")).alias("hour"))
    pairs = asked.join(hours, "hour").select("clock_id", "subreddit", "now", "lower").distinct()
    limits = listing.active_channels(channels).where("poll_limit >= 1")
    return pairs.join(limits, "subreddit").select("clock_id", "subreddit", "now", F.col("poll_limit").cast("int").alias("k"), "lower")


def _active_posts(feed: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct posts of the active channels, computed once for a replay."""
    workspace_root(feed.sparkSession)
    return feed_ops.keep_channels(listing.distinct_posts(feed), channels.where(F.col("active"))).checkpoint()


def _looked_back(ticks: DataFrame) -> DataFrame:
    """The time each started tick looks back on: after ``lower``, up to ``now``."""
    now = F.unix_micros("started_at") / F.lit(1_000_000.0)
    return ticks.where(F.col("started_at").isNotNull()).select(
        F.col("poll_id").alias("clock_id"), now.alias("now"), (now - F.col("interval_s")).alias("lower")
    )


def poll_tick_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every recorded poll tick with the recency rule; ticks are independent."""
    feed = _feed(spark, tables_dir)
    channels = read_table(spark, tables_dir, "channels")
    ticks = read_table(spark, tables_dir, "poll_ticks")
    posts = _active_posts(feed, channels)
    out = listing.listings_at_clocks(posts, _tick_clocks(_looked_back(ticks), channels, posts))
    return out.select(F.col("clock_id").alias("poll_id"), "subreddit", "id", "created_utc", "position")


def poll_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all ticks in order with the stored-maximum rule.

    A tick accepts the listed posts newer than every post accepted before
    it. Because listings only grow newer as the clock advances, that mark
    is the newest post created by the previous tick's clock, so each tick's
    lower bound is simply the previous tick's clock -- no sequential loop.
    """
    feed = _feed(spark, tables_dir)
    channels = read_table(spark, tables_dir, "channels")
    ticks = read_table(spark, tables_dir, "poll_ticks")
    posts = _active_posts(feed, channels)
    started = ticks.where(F.col("started_at").isNotNull()).select(
        F.col("poll_id").alias("clock_id"), (F.unix_micros("started_at") / F.lit(1_000_000.0)).alias("now")
    )
    bounded = listing.previous_clock(started).select("clock_id", "now", F.col("prev_now").alias("lower"))
    out = listing.listings_at_clocks(posts, _tick_clocks(bounded, channels, posts))
    return out.select(F.col("clock_id").alias("poll_id"), "subreddit", "id", "created_utc")


def _polled_spans(ticks: DataFrame) -> DataFrame:
    """Time covered by any tick, as disjoint spans (after ``lower``, up to ``now``) for each hour they touch."""
    hours = F.sequence(F.floor(F.col("lower") / 3600), F.floor(F.col("now") / 3600))
    touched = ticks.where("lower < now").select("lower", "now", F.explode(hours).alias("hour"))
    in_order = Window.partitionBy("hour").orderBy("lower", "now")
    covered = F.max("now").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = touched.withColumn("opens", F.when(covered >= F.col("lower"), 0).otherwise(1))
    spans = opened.withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return spans.groupBy("hour", "span").agg(F.min("lower").alias("lower"), F.max("now").alias("now")).drop("span")


def poll_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many posts of each channel the recorded polls accepted, and why they missed the others.

    ``outcome`` is ``accepted`` if any poll took the post, ``overflow`` if
    polls looked back on its creation but newer posts filled the channel's
    listing, ``unpolled`` if no poll looked back on it, and ``unconfigured``
    if its channel is not an active one. Every post counts once.
    """
    workspace_root(spark)
    channels = read_table(spark, tables_dir, "channels")
    ticks = _looked_back(read_table(spark, tables_dir, "poll_ticks"))
    posts = listing.distinct_posts(_feed(spark, tables_dir)).checkpoint()
    active = channels.where("active").select("subreddit").distinct()
    reachable = feed_ops.keep_channels(posts, active)
    listed = listing.listings_at_clocks(reachable, _tick_clocks(ticks, channels, reachable))
    accepted = listed.select("id").distinct().withColumn("accepted", F.lit(True))
    spans = _polled_spans(ticks).select("hour", "lower", "now")
    in_span = (F.floor(F.col("created_utc") / 3600) == F.col("hour")) & (F.col("created_utc") > F.col("lower")) & (F.col("created_utc") <= F.col("now"))
    judged = (
        posts.join(active.withColumn("active", F.lit(True)), "subreddit", "left")
        .join(accepted, "id", "left")
        .join(spans, in_span, "left")
    )
    outcome = (
        F.when(F.col("active").isNull(), "unconfigured")
        .when(F.col("accepted"), "accepted")
        .when(F.col("hour").isNotNull(), "overflow")
        .otherwise("unpolled")
    )
    return judged.groupBy("subreddit", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("posts"))


# Reference SQL (DuckDB, over the tables registered as views under their
# names) stating what the jobs above return with their default parameters.
# The tests compare each job with its statement.

_WS = r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

TEXT_LENGTHS_SQL = """
SELECT id, CAST(length(title) AS BIGINT) AS title_length,
       CAST(length(title) + length(selftext) AS BIGINT) AS post_length
FROM submission_feed
"""

QUOTE_ESCAPE_SQL = """
SELECT id, title, replace(title, '''', '''''') AS stored_title FROM submission_feed
"""

SUBMISSION_SCAN_SQL = """
SELECT f.* FROM submission_feed f
WHERE f.subreddit IN (SELECT subreddit FROM channels WHERE active)
"""

POST_RECORD_SQL = """
SELECT id AS post_id, url, author AS author_name, subreddit AS subreddit_name, title AS post_title,
       selftext AS post_text, CAST(NULL AS DOUBLE[]) AS post_text_embedding,
       CAST(length(title) + length(selftext) AS BIGINT) AS post_length, score AS num_votes,
       over_18 AS is_nsfw, num_comments, num_crossposts AS num_shares,
       created_utc AS post_timestamp, exec_time
FROM submission_feed WHERE author IS NOT NULL
"""

METRIC_RECORD_SQL = """
SELECT id AS post_id, replace(title, '''', '''''') AS post_title, CAST(length(title) AS BIGINT) AS post_title_length,
       author AS post_author, score AS post_score, url AS post_url, ups AS num_ups, downs AS num_downs,
       num_crossposts AS num_shares, num_comments, created_utc AS post_timestamp, exec_time
FROM submission_feed WHERE author IS NOT NULL
"""

RECENCY_FILTER_SQL = """
SELECT * FROM submission_feed
WHERE created_utc > (SELECT max(created_utc) FROM submission_feed) - 60.0
"""

HIGH_WATER_FILTER_SQL = """
SELECT * FROM submission_feed
WHERE (SELECT max(post_timestamp) FROM metric_points) IS NULL
   OR created_utc > (SELECT max(post_timestamp) FROM metric_points)
"""

LATEST_TIMESTAMP_SQL = """
SELECT max(post_timestamp) AS latest FROM metric_points
"""

LATEST_POST_SNAPSHOT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS fetch_count,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, score DESC, ups DESC,
                            num_comments DESC, exec_time DESC) AS rn
  FROM submission_feed)
WHERE rn = 1
"""

NEWEST_POSTS_SQL = """
WITH one AS (SELECT subreddit, id, created_utc FROM submission_feed
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, created_utc DESC, subreddit DESC) = 1),
d AS (SELECT id, created_utc FROM one WHERE subreddit = 'AskAnything'),
r AS (SELECT id, created_utc, row_number() OVER (ORDER BY created_utc DESC, id) AS position FROM d)
SELECT CAST(position AS INTEGER) AS position, id, created_utc FROM r WHERE position <= 20
"""

NEWEST_PER_CHANNEL_SQL = """
WITH one AS (SELECT subreddit, id, created_utc FROM submission_feed
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, created_utc DESC, subreddit DESC) = 1),
c AS (SELECT subreddit, poll_limit FROM channels WHERE active),
d AS (SELECT f.subreddit, f.id, f.created_utc FROM one f JOIN c USING (subreddit)),
r AS (SELECT d.*, c.poll_limit,
             row_number() OVER (PARTITION BY d.subreddit ORDER BY created_utc DESC, id) AS position
      FROM d JOIN c USING (subreddit))
SELECT subreddit, CAST(position AS INTEGER) AS position, id, created_utc FROM r WHERE position <= poll_limit
"""

_ACCEPTED = """
WITH one AS (SELECT subreddit, id, created_utc FROM submission_feed
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, created_utc DESC, subreddit DESC) = 1),
c AS (SELECT subreddit, poll_limit FROM channels WHERE active),
clock AS (SELECT max(created_utc) AS now FROM submission_feed),
d AS (SELECT f.subreddit, f.id, f.created_utc FROM one f JOIN c USING (subreddit), clock
      WHERE f.created_utc <= clock.now),
r AS (SELECT d.*, c.poll_limit,
             row_number() OVER (PARTITION BY d.subreddit ORDER BY created_utc DESC, id) AS position
      FROM d JOIN c USING (subreddit)),
accepted AS (SELECT subreddit, id, created_utc FROM r, clock
             WHERE position <= poll_limit AND created_utc > clock.now - 60.0)
"""

POLL_CHANNELS_SQL = _ACCEPTED + "SELECT subreddit, id, created_utc FROM accepted"

SUBMISSION_LOOKUP_SQL = _ACCEPTED + """
SELECT * EXCLUDE (rn) FROM (
  SELECT f.*, row_number() OVER (PARTITION BY f.id ORDER BY f.fetched_at DESC, f.score DESC, f.ups DESC,
                                 f.num_comments DESC, f.exec_time DESC) AS rn
  FROM submission_feed f WHERE f.id IN (SELECT id FROM accepted))
WHERE rn = 1
"""

NEW_POST_COUNTS_SQL = _ACCEPTED + """
SELECT ch.subreddit, CAST(count(a.id) AS BIGINT) AS new_posts
FROM channels ch LEFT JOIN accepted a ON a.subreddit = ch.subreddit
GROUP BY ch.subreddit
"""

_TICK_LISTINGS = """
WITH one AS (SELECT subreddit, id, created_utc FROM submission_feed
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, created_utc DESC, subreddit DESC) = 1),
c AS (SELECT subreddit, poll_limit FROM channels WHERE active),
t AS (SELECT poll_id, epoch_us(started_at) / 1000000.0 AS now, interval_s,
             lag(epoch_us(started_at) / 1000000.0) OVER (ORDER BY started_at, poll_id) AS prev_now
      FROM poll_ticks WHERE started_at IS NOT NULL),
d AS (SELECT f.subreddit, f.id, f.created_utc FROM one f JOIN c USING (subreddit)),
l AS (SELECT t.poll_id, t.now, t.interval_s, t.prev_now, d.subreddit, d.id, d.created_utc, c.poll_limit,
             row_number() OVER (PARTITION BY t.poll_id, d.subreddit ORDER BY d.created_utc DESC, d.id) AS position
      FROM t JOIN d ON d.created_utc <= t.now JOIN c ON c.subreddit = d.subreddit)
"""

POLL_TICK_BACKFILL_SQL = _TICK_LISTINGS + """
SELECT poll_id, subreddit, id, created_utc, CAST(position AS INTEGER) AS position
FROM l WHERE position <= poll_limit AND created_utc > now - interval_s
"""

POLL_HISTORY_REPLAY_SQL = _TICK_LISTINGS + """
SELECT poll_id, subreddit, id, created_utc
FROM l WHERE position <= poll_limit AND (prev_now IS NULL OR created_utc > prev_now)
"""


POLL_LOSS_REPORT_SQL = _TICK_LISTINGS + """
, reached AS (SELECT id, bool_or(position <= poll_limit) AS taken FROM l WHERE created_utc > now - interval_s GROUP BY id)
SELECT o.subreddit,
       CASE WHEN o.subreddit NOT IN (SELECT subreddit FROM c) THEN 'unconfigured'
            WHEN r.taken THEN 'accepted' WHEN r.id IS NOT NULL THEN 'overflow' ELSE 'unpolled' END AS outcome,
       count(*) AS posts
FROM one o LEFT JOIN reached r USING (id) GROUP BY ALL
"""


def fetch_delay_report(spark: SparkSession, tables_dir: str, late_after_seconds: float = 3600.0) -> DataFrame:
    """Ingest health per channel: how long after creation records are fetched.

    One row per channel of the landed feed: ``fetches`` (records, replays
    included), ``late_fetches`` (fetched more than ``late_after_seconds``
    after creation), ``late_share``, ``max_delay_s`` and ``median_delay_s``
    (approximate, from mergeable quantile sketches). All aggregates combine
    map-side, so a hot channel never gathers its records in one task.
    """
    feed = _feed(spark, tables_dir)
    delay = F.unix_micros("fetched_at") / F.lit(1_000_000.0) - F.col("created_utc")
    per = feed.select("subreddit", delay.alias("delay")).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late_fetches"),
        F.max("delay").alias("max_delay_s"),
        F.percentile_approx("delay", 0.5, 10_000).alias("median_delay_s"),
    )
    return per.select(
        "subreddit", "fetches", "late_fetches",
        (F.col("late_fetches") / F.col("fetches")).alias("late_share"), "max_delay_s", "median_delay_s",
    )


def channel_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and UTC creation day: distinct posts and their latest engagement.

    Built on the per-post snapshot (latest fetch of every post), so re-fetches
    and replays count once: ``posts``, ``comments`` and ``votes`` (sums of the
    latest values) and ``flagged`` posts.
    """
    latest = feed_ops.latest_records(_feed(spark, tables_dir))
    day = utc_date(F.col("created_utc"))
    return latest.groupBy("subreddit", day.alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("num_comments").alias("comments"),
        F.sum("score").alias("votes"),
        F.count(F.when(F.col("over_18"), 1)).alias("flagged"),
    )


FETCH_DELAY_EXACT_SQL = """
SELECT subreddit, CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE epoch_us(fetched_at) / 1000000.0 - created_utc > 3600.0) AS BIGINT) AS late_fetches,
       max(epoch_us(fetched_at) / 1000000.0 - created_utc) AS max_delay_s
FROM submission_feed GROUP BY subreddit
"""

CHANNEL_DAILY_ACTIVITY_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, score DESC, ups DESC,
                                 num_comments DESC, exec_time DESC) AS rn
    FROM submission_feed) WHERE rn = 1)
SELECT subreddit, CAST(make_timestamp(CAST(floor(created_utc / 86400) * 86400000000 AS BIGINT)) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS posts, CAST(sum(num_comments) AS BIGINT) AS comments,
       CAST(sum(score) AS BIGINT) AS votes, CAST(count(*) FILTER (WHERE over_18) AS BIGINT) AS flagged
FROM latest GROUP BY ALL
"""
