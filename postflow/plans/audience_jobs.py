"""Who posts in a channel: distinct posts and authors over any days, and authors who came back or are new."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.time import utc_date
from postflow.sources.stores import overwrite_partitions, read_written
from postflow.sources.tables import read_table
from postflow.workspace import new_run_dir

#: Sets of up to 2^14 members are held exactly; estimates for larger ones have a standard error of 0.8 %.
SKETCH_BITS = 14
_SETS = "subreddit string, day date, posts binary, authors binary, load string"


def _members(value: str) -> Column:
    return F.theta_sketch_agg(F.when(F.col(value).isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def _united(sets: str) -> Column:
    return F.theta_union_agg(sets, SKETCH_BITS)


def add_records(feed: DataFrame, store_dir: str, load: str) -> None:
    """Add the sets of posts and authors per channel and UTC creation day; records already counted change nothing."""
    day = utc_date(F.col("created_utc")).alias("day")
    sets = feed.groupBy("subreddit", day).agg(_members("id").alias("posts"), _members("author").alias("authors"))
    overwrite_partitions(sets.withColumn("load", F.lit(load)), store_dir, ["load"])


def audience_between(spark: SparkSession, store_dir: str, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """``subreddit, posts, authors``: distinct numbers over the days from ``first`` to ``last``, from the stored sets."""
    sets = read_written(spark, store_dir, _SETS).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return sets.groupBy("subreddit").agg(*(F.theta_sketch_estimate(_united(c)).alias(c) for c in ("posts", "authors")))


def channel_audience(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Posts and authors per channel and week (from Monday), authors also active the week before, and new ones.

    With the ``store_dir`` of sets written before, the feed is not read.
    """
    if store_dir is None:
        store_dir = new_run_dir(spark, "channel_audience")
        add_records(read_table(spark, tables_dir, "submission_feed"), store_dir, "first")
    monday = F.trunc("day", "week").alias("week_start")
    weeks = read_written(spark, store_dir, _SETS).groupBy("subreddit", monday).agg(_united("posts").alias("posts"), _united("authors").alias("authors"))
    in_order = Window.partitionBy("subreddit").orderBy("week_start")
    seen = weeks.select(
        "*", F.lag(F.struct("week_start", "authors")).over(in_order).alias("last"),
        _united("authors").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
    )
    follows = F.col("last.week_start") == F.date_sub("week_start", 7)
    size = F.theta_sketch_estimate
    return seen.select(
        "subreddit", "week_start", size("posts").alias("posts"), size("authors").alias("authors"),
        F.when(follows, size(F.theta_intersection("authors", "last.authors"))).otherwise(F.lit(0)).alias("returning_authors"),
        F.when(F.col("last").isNull(), size("authors")).otherwise(size(F.theta_difference("authors", "earlier"))).alias("new_authors"),
    )


CHANNEL_AUDIENCE_EXACT_SQL = """
WITH f AS (SELECT subreddit, id, author, CAST(date_trunc('week', to_timestamp(created_utc)) AS DATE) AS week_start FROM submission_feed),
a AS (SELECT *, lag(week_start) OVER (PARTITION BY subreddit, author ORDER BY week_start) AS before
      FROM (SELECT DISTINCT subreddit, author, week_start FROM f WHERE author IS NOT NULL)),
w AS (SELECT subreddit, week_start, count(*) AS authors, count(*) FILTER (WHERE before = week_start - 7) AS returning_authors,
             count(*) FILTER (WHERE before IS NULL) AS new_authors FROM a GROUP BY ALL)
SELECT f.subreddit, f.week_start, count(DISTINCT f.id) AS posts, coalesce(any_value(w.authors), 0) AS authors,
       coalesce(any_value(w.returning_authors), 0) AS returning_authors, coalesce(any_value(w.new_authors), 0) AS new_authors
FROM f LEFT JOIN w USING (subreddit, week_start) GROUP BY ALL
"""
