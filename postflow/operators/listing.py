"""The channel listing: what a poll of a channel's "newest" feed returns.

A listing of a channel at time ``now`` holds its ``k`` newest distinct post
ids created at or before ``now``, newest first, ties by id ascending.
Copies of a record count once.

Two forms:

* :func:`listing_at` -- one clock for all channels. A ``dense_rank`` window
  with a literal limit lets Spark insert a partial ``WindowGroupLimit``
  before the shuffle, so each task forwards at most ``k`` ids per channel and
  a hot channel never lands whole in one task.
* :func:`listings_at_clocks` -- many clocks (a replay of poll ticks). Ids are
  ranked per channel in ascending creation order by a two-level rank (hour
  buckets, then a running offset over the small bucket table); a clock's
  listing is then the id ranks ``(S - k, S]`` where ``S`` counts the ids
  created by ``now``. Each clock expands to exactly ``k`` candidate ranks and
  joins on ``(channel, rank)``, so the work is linear in ticks times ``k``
  and no pair of ticks and posts outside the listing is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.workspace import workspace_root

RANK_BUCKET_SECONDS = 3600


def active_channels(channels: DataFrame) -> DataFrame:
    return channels.where(F.col("active")).select("subreddit", "poll_limit")


def distinct_posts(feed: DataFrame) -> DataFrame:
    """One (channel, id, creation time) per post id, as its latest fetch has them."""
    latest = F.max(F.struct("fetched_at", "created_utc", "subreddit")).alias("r")
    return feed.groupBy("id").agg(latest).select("r.subreddit", "id", "r.created_utc")


def _limit_bound(channels: DataFrame, k: int | None) -> int:
    if k is not None:
        return int(k)
    row = channels.agg(F.max("poll_limit")).first()
    return int(row[0] or 0)


def listing_at(
    feed: DataFrame,
    channels: DataFrame | None = None,
    now: Column | float | None = None,
    k: int | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Listing of every active channel (or of one ``channel``) at ``now``.

    ``k`` None means each channel's own ``poll_limit``. Returns
    ``subreddit, position, id, created_utc`` with ``position`` 1 for the newest.
    """
    rows = distinct_posts(feed)
    if channel is not None:
        rows = rows.where(F.col("subreddit") == channel)
    if now is not None:
        rows = rows.where(F.col("created_utc") <= (now if isinstance(now, Column) else F.lit(float(now))))
    if channels is not None:
        act = active_channels(channels)
        rows = rows.join(act, "subreddit")
        bound = _limit_bound(channels.where(F.col("active")), k)
        limit_col = F.lit(int(k)) if k is not None else F.col("poll_limit")
    else:
        bound = int(k if k is not None else 20)
        limit_col = F.lit(bound)
        rows = rows.withColumn("poll_limit", F.lit(bound))
    w = Window.partitionBy("subreddit").orderBy(F.desc("created_utc"), F.asc("id"))
    ranked = rows.withColumn("position", F.dense_rank().over(w))
    top = ranked.where(F.col("position") <= bound).where(F.col("position") <= limit_col)
    return top.select("subreddit", F.col("position").cast("int").alias("position"), "id", "created_utc").distinct()


def bucket_offsets(posts: DataFrame, bucket_seconds: int = RANK_BUCKET_SECONDS) -> DataFrame:
    """``subreddit, bucket, before``: each channel's posts in earlier buckets.

    Covers every bucket of the channel's span plus one past its end; the
    grid is sized by the time span, not by the number of posts.
    """
    b = F.floor(F.col("created_utc") / bucket_seconds).cast("long")
    counts = posts.groupBy("subreddit", b.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    grid = counts.groupBy("subreddit").agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi")).select(
        "subreddit", F.explode(F.sequence("lo", F.col("hi") + 1)).alias("bucket")
    )
    earlier = Window.partitionBy("subreddit").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (
        grid.join(counts, ["subreddit", "bucket"], "left")
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .select("subreddit", "bucket", "before")
    )


def rank_within(posts: DataFrame, offsets: DataFrame, bucket_seconds: int = RANK_BUCKET_SECONDS) -> DataFrame:
    """``subreddit, id, created_utc, bucket, rank``: 1-based rank over the channel, ascending
    by (creation, id descending) -- a row number inside one (channel, bucket) plus the offset."""
    b = F.floor(F.col("created_utc") / bucket_seconds).cast("long")
    within = Window.partitionBy("subreddit", "bucket").orderBy(F.asc("created_utc"), F.desc("id"))
    return (
        posts.withColumn("bucket", b)
        .withColumn("r", F.row_number().over(within))
        .join(offsets, ["subreddit", "bucket"])
        .select("subreddit", "id", "created_utc", "bucket", (F.col("before") + F.col("r")).alias("rank"))
    )


def rank_posts(posts: DataFrame, bucket_seconds: int = RANK_BUCKET_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Rank each channel's distinct posts in ascending (creation, id descending) order.

    Returns ``(ranked, offsets)`` (see :func:`rank_within` and :func:`bucket_offsets`).
    """
    offsets = bucket_offsets(posts, bucket_seconds)
    return rank_within(posts, offsets, bucket_seconds), offsets


def created_by(clocks: DataFrame, ranked: DataFrame, offsets: DataFrame, bucket_seconds: int = RANK_BUCKET_SECONDS) -> DataFrame:
    """Add ``S`` to ``clocks`` (``clock_id, subreddit, now``): how many posts of the channel exist at ``now``.

    ``ranked`` and ``offsets`` are those of :func:`rank_posts`; clocks of channels without posts are left out.
    """
    span = offsets.groupBy("subreddit").agg(F.min("bucket").alias("b_lo"), F.max("bucket").alias("b_hi"))
    q = (
        clocks.join(span, "subreddit")
        .withColumn("bucket", F.floor(F.col("now") / bucket_seconds).cast("long"))
        .withColumn("bucket", F.least(F.greatest("bucket", "b_lo"), "b_hi"))
        .drop("b_lo", "b_hi")
    )
    # As-of within one (channel, bucket): the highest rank created at or before the clock.
    # Posts sort before clocks at equal times, so a post created exactly at ``now`` is listed.
    events = ranked.select(
        "subreddit", "bucket", F.col("created_utc").alias("t"), F.lit(0).alias("kind"),
        F.col("rank"), F.lit(None).cast("long").alias("clock_id"),
    ).unionByName(
        q.select(
            "subreddit", "bucket", F.col("now").alias("t"), F.lit(1).alias("kind"),
            F.lit(None).cast("long").alias("rank"), F.col("clock_id"),
        )
    )
    w = (
        Window.partitionBy("subreddit", "bucket").orderBy("t", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seen = (
        events.withColumn("upto", F.max("rank").over(w))
        .where(F.col("kind") == 1)
        .select("clock_id", "subreddit", "bucket", "upto")
    )
    return (
        q.join(seen, ["clock_id", "subreddit", "bucket"])
        .join(offsets, ["subreddit", "bucket"])
        .withColumn("S", F.coalesce("upto", "before"))
    )


def listings_at_clocks(
    posts: DataFrame,
    clocks: DataFrame,
    bucket_seconds: int = RANK_BUCKET_SECONDS,
    persist: bool = True,
) -> DataFrame:
    """Listings for many (clock, channel) pairs at once.

    ``posts``: distinct ``subreddit, id, created_utc``.
    ``clocks``: ``clock_id, subreddit, now, k, lower`` -- ``lower`` an
    exclusive creation-time bound applied after the listing cap (null: none).
    Returns ``clock_id, subreddit, id, created_utc, position``.
    """
    if persist:
        # The posts, their bucket offsets and their ranks are each read several
        # times below; computing each once (into the shared checkpoint folder)
        # keeps the feed scan and the distinct out of every later stage.
        workspace_root(posts.sparkSession)
        posts = posts.checkpoint(eager=True)
        offsets = bucket_offsets(posts, bucket_seconds).checkpoint(eager=True)
        ranked = rank_within(posts, offsets, bucket_seconds).checkpoint(eager=True)
    else:
        ranked, offsets = rank_posts(posts, bucket_seconds)
    sized = created_by(clocks, ranked, offsets, bucket_seconds)
    candidates = sized.where(F.col("S") >= 1).select(
        "clock_id", "subreddit", "S", "lower",
        F.explode(F.sequence(F.greatest(F.col("S") - F.col("k") + 1, F.lit(1)), F.col("S"))).alias("rank"),
    )
    listed = candidates.join(ranked.select("subreddit", "rank", "id", "created_utc"), ["subreddit", "rank"])
    return listed.where(F.col("lower").isNull() | (F.col("created_utc") > F.col("lower"))).select(
        "clock_id", "subreddit", "id", "created_utc", (F.col("S") - F.col("rank") + 1).cast("int").alias("position")
    )


def previous_clock(ticks: DataFrame, day_seconds: int = 86400) -> DataFrame:
    """For ticks ``clock_id, now`` ordered by (now, clock_id), add ``prev_now`` of the tick before.

    A lag within day partitions, then, for the first tick of a day, the
    latest clock of earlier days from a running maximum over the small
    per-day table -- no window ever spans all ticks in one task.
    """
    t = ticks.withColumn("day", F.floor(F.col("now") / day_seconds).cast("long"))
    in_day = t.withColumn("lag_now", F.lag("now").over(Window.partitionBy("day").orderBy("now", "clock_id")))
    days = t.groupBy("day").agg(F.max("now").alias("day_max"))
    days = days.withColumn(
        "earlier_max",
        F.max("day_max").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("day", "earlier_max")
    return in_day.join(days, "day").withColumn("prev_now", F.coalesce("lag_now", "earlier_max")).drop(
        "day", "lag_now", "earlier_max"
    )
