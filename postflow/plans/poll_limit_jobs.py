"""How many posts a poll has to list so that none is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.operators import feed as feed_ops
from postflow.operators import listing
from postflow.plans.feed_jobs import _TICK_LISTINGS
from postflow.sources.tables import read_table
from postflow.workspace import workspace_root


def first_reaching_polls(times: DataFrame, ticks: DataFrame) -> DataFrame:
    """``created_utc`` and ``now``, the start of the first poll that looks back on that time; times without one are left out.

    Of polls that look back equally long, the next one decides. Polls and
    times meet in the hours a poll looks back on, and a window finds each
    time's next poll there, so no pairs of times and polls are formed.
    """
    now = F.unix_micros("started_at") / F.lit(1_000_000.0)
    polls = ticks.where("started_at is not null and interval_s > 0").select("interval_s", now.alias("now")).distinct()
    lower = F.col("now") - F.col("interval_s")
    hours = F.sequence(F.floor(lower / 3600), F.floor(F.col("now") / 3600))
    reaching = polls.select("interval_s", F.explode(hours).alias("hour"), F.col("now").alias("t"), F.struct("now", lower.alias("lower")).alias("poll"))
    asking = times.select("created_utc").distinct().join(
        reaching.select("interval_s", "hour").distinct(), F.floor(F.col("created_utc") / 3600) == F.col("hour")
    )
    events = reaching.unionByName(asking.select("interval_s", "hour", F.col("created_utc").alias("t")), allowMissingColumns=True)
    # From late to early, a poll before the times it still takes: the last poll seen is a time's next one.
    order = Window.partitionBy("interval_s", "hour").orderBy(F.desc("t"), F.col("poll").isNull())
    following = events.withColumn("next", F.last("poll", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    reached = following.where(F.col("poll").isNull() & (F.col("next.lower") < F.col("t")))
    return reached.groupBy(F.col("t").alias("created_utc")).agg(F.min("next.now").alias("now"))


def needed_poll_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest limit of each active channel at which the recorded polls would have lost no post to the listing cap.

    Newer posts only push a post down the listing, so it stands highest in
    the first poll that looks back on it. The limit a post needs is its place
    there, and a channel needs the greatest limit of its posts: 0 if no poll
    reached any. ``overflow_posts`` are lost at the configured limit.
    """
    workspace_root(spark)
    channels = read_table(spark, tables_dir, "channels").where("active").select("subreddit", "poll_limit")
    feed = read_table(spark, tables_dir, "submission_feed")
    posts = feed_ops.keep_channels(listing.distinct_posts(feed), channels).checkpoint()
    ranked, offsets = (table.checkpoint() for table in listing.rank_posts(posts))
    reached = ranked.join(first_reaching_polls(posts, read_table(spark, tables_dir, "poll_ticks")), "created_utc")
    asked = reached.select("subreddit", "now").distinct().withColumn("clock_id", F.round(F.col("now") * 1_000_000).cast("long"))
    existing = listing.created_by(asked, ranked, offsets).select("subreddit", "now", "S")
    placed = reached.join(existing, ["subreddit", "now"]).select("subreddit", (F.col("S") - F.col("rank") + 1).alias("place"))
    per_channel = placed.join(channels, "subreddit").groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("reached_posts"), F.count_if(F.col("place") > F.col("poll_limit")).alias("overflow_posts"), F.max("place").alias("needed_limit")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("reached_posts", "overflow_posts", "needed_limit")]
    return channels.join(per_channel, "subreddit", "left").select("subreddit", "poll_limit", *counts)


NEEDED_POLL_LIMITS_SQL = _TICK_LISTINGS + """
, best AS (SELECT subreddit, id, min(position) AS place FROM l WHERE created_utc > now - interval_s GROUP BY ALL)
SELECT c.subreddit, c.poll_limit, CAST(count(b.id) AS BIGINT) AS reached_posts,
       CAST(count(*) FILTER (WHERE b.place > c.poll_limit) AS BIGINT) AS overflow_posts,
       CAST(coalesce(max(b.place), 0) AS BIGINT) AS needed_limit
FROM c LEFT JOIN best b USING (subreddit) GROUP BY ALL
"""
