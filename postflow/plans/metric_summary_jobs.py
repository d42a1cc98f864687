"""Hourly and daily summaries of the metric points, which answer any range of whole hours without the points.

A load of points adds its own cells, one per hour and one per day that it
touches: number of points, sum of comments, and a quantile sketch of the fetch
times. Cells are never changed, only added up when read, so late points cost
no more than their own cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.time import utc_date
from postflow.operators.timeseries import submissions_only
from postflow.sources.stores import overwrite_partitions, read_written
from postflow.sources.tables import read_table
from postflow.workspace import new_run_dir

#: Ranks of quantiles from sketches of this size are off by about 0.4 % of the points.
SKETCH_SIZE = 800
_CELLS = "hour long, points long, comments long, fetch_times binary, load string, level string"


def add_points(points: DataFrame, store_dir: str, load: str) -> None:
    """Add the summaries of newly written points; the same ``load`` again replaces its own cells only."""
    hour = F.floor(F.unix_micros("time") / F.lit(3_600_000_000)).alias("hour")
    hours = points.groupBy(hour).agg(
        F.count(F.lit(1)).alias("points"), F.coalesce(F.sum("num_comments"), F.lit(0)).alias("comments"),
        F.kll_sketch_agg_double("exec_time", SKETCH_SIZE).alias("fetch_times"),
    )
    days = hours.groupBy((F.floor(F.col("hour") / 24) * 24).alias("hour")).agg(
        F.sum("points").alias("points"), F.sum("comments").alias("comments"), F.kll_merge_agg_double("fetch_times", SKETCH_SIZE).alias("fetch_times")
    )
    cells = hours.withColumn("level", F.lit("hour")).unionByName(days.withColumn("level", F.lit("day")))
    overwrite_partitions(cells.withColumn("load", F.lit(load)), store_dir, ["load", "level"])


def _whole_hour(at: dt.datetime | str) -> int:
    """Hours since 1970 of a UTC time."""
    at = dt.datetime.fromisoformat(at) if isinstance(at, str) else at
    seconds = (at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).timestamp()
    if seconds % 3600:
        raise ValueError(f"{at} is not a whole hour")
    return int(seconds // 3600)


def cells_between(spark: SparkSession, store_dir: str, lo: dt.datetime | str | None = None, hi: dt.datetime | str | None = None) -> DataFrame:
    """The fewest cells that cover [``lo``, ``hi``): those of whole days, and of single hours at both ends."""
    cells = read_written(spark, store_dir, _CELLS)
    inside, whole_days = F.lit(True), F.lit(True)
    if lo is not None:
        first = _whole_hour(lo)
        inside &= F.col("hour") >= first
        whole_days &= F.col("hour") >= -(-first // 24) * 24
    if hi is not None:
        end = _whole_hour(hi)
        inside &= F.col("hour") < end
        whole_days &= F.col("hour") < end // 24 * 24
    return cells.where(inside & (F.col("level") == F.when(whole_days, "day").otherwise("hour")))


def _summarised(spark: SparkSession, tables_dir: str, job: str) -> str:
    store_dir = new_run_dir(spark, job)
    add_points(submissions_only(read_table(spark, tables_dir, "metric_points")), store_dir, "first")
    return store_dir


def fetch_time_quantiles(
    spark: SparkSession, tables_dir: str, lo: dt.datetime | str | None = None, hi: dt.datetime | str | None = None, store_dir: str | None = None
) -> DataFrame:
    """Median and 95th percentile of the fetch time, per UTC day and (with a null day) for the whole range.

    With the ``store_dir`` of summaries written before, no points are read.
    """
    cells = cells_between(spark, store_dir or _summarised(spark, tables_dir, "fetch_time_quantiles"), lo, hi)
    merged = cells.withColumn("day", utc_date(F.col("hour") * 3600)).rollup("day").agg(
        F.sum("points").alias("points"), F.kll_merge_agg_double("fetch_times", SKETCH_SIZE).alias("s")
    )
    return merged.select("day", "points", *(F.kll_sketch_get_quantile_double("s", F.lit(q)).alias(name) for name, q in (("median", 0.5), ("p95", 0.95))))


def activity_trends(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """For every hour, posts and comments of the day and the week that end with it, against the week before.

    ``growth`` needs two whole weeks. The windows run over one row per hour of
    the store's time span, however many points there are.
    """
    cells = read_written(spark, store_dir or _summarised(spark, tables_dir, "activity_trends"), _CELLS).where("level = 'hour'")
    totals = cells.groupBy("hour").agg(F.sum("points").alias("points"), F.sum("comments").alias("comments"))
    span = totals.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    hours = span.select("first", F.explode(F.sequence("first", "last")).alias("hour")).join(totals, "hour", "left")

    def over(column: str, back: int, until: int = 0):
        return F.coalesce(F.sum(column).over(Window.orderBy("hour").rowsBetween(-back + 1, -until)), F.lit(0))

    trends = hours.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), over("points", 24).alias("posts_24h"), over("points", 168).alias("posts_7d"),
        over("comments", 168).alias("comments_7d"), over("points", 336, 168).alias("posts_7d_before"), (F.col("hour") - F.col("first") >= 335).alias("full"),
    )
    growth = F.when(F.col("full") & (F.col("posts_7d_before") > 0), F.col("posts_7d") / F.col("posts_7d_before"))
    return trends.withColumn("growth", growth).drop("full")


ACTIVITY_TRENDS_SQL = """
WITH p AS (SELECT epoch_us(time) // 3600000000 AS hour, num_comments FROM metric_points WHERE measurement = 'submissions'),
h AS (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour, min(hour) AS first FROM p),
t AS (SELECT h.hour, h.first,
             count(p.hour) FILTER (WHERE p.hour > h.hour - 24) AS posts_24h,
             count(p.hour) FILTER (WHERE p.hour > h.hour - 168) AS posts_7d,
             CAST(coalesce(sum(p.num_comments) FILTER (WHERE p.hour > h.hour - 168), 0) AS BIGINT) AS comments_7d,
             count(p.hour) FILTER (WHERE p.hour <= h.hour - 168) AS posts_7d_before
      FROM h LEFT JOIN p ON p.hour <= h.hour AND p.hour > h.hour - 336 GROUP BY ALL)
SELECT to_timestamp(hour * 3600) AS hour_start, posts_24h, posts_7d, comments_7d, posts_7d_before,
       CASE WHEN posts_7d_before > 0 AND hour - 335 >= first THEN posts_7d / posts_7d_before END AS growth
FROM t
"""
