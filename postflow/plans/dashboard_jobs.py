"""The dashboard: time-bucketed series of the metric store, their histograms and legends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import timeseries as ts
from postflow.sources.tables import read_table
from postflow.workspace import workspace_root

SERIES_MEASUREMENT = "submissions"


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.submissions_only(read_table(spark, tables_dir, "metric_points"), SERIES_MEASUREMENT)


def _now(points: DataFrame, now: dt.datetime | str | None) -> Column:
    """A given time, or else the latest write time in the store."""
    if now is None:
        return points.select(F.max("time")).scalar()
    return F.lit(now).cast("timestamp") if isinstance(now, str) else F.lit(now).cast("timestamp")


def time_range_filter(spark: SparkSession, tables_dir: str, now: dt.datetime | str | None = None, span_hours: float = 6) -> DataFrame:
    """Metric points written in the ``span_hours`` up to ``now``, both ends included."""
    points = read_table(spark, tables_dir, "metric_points")
    return ts.time_range_filter(points, _now(points, now), span_hours * 3600)


def post_count_10m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts per ten-minute bucket of write time, empty buckets as 0."""
    return ts.post_count_series(_points(spark, tables_dir)).orderBy("bucket_start")


def comment_sum_10m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment sums per ten-minute bucket; empty buckets null."""
    return ts.comment_sum_series(_points(spark, tables_dir)).orderBy("bucket_start")


def fetch_time_mean_10m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fetch time per ten-minute bucket; empty buckets null."""
    return ts.fetch_time_series(_points(spark, tables_dir)).orderBy("bucket_start")


def bucket_gap_fill(
    spark: SparkSession,
    tables_dir: str,
    lo: dt.datetime | str | None = None,
    hi: dt.datetime | str | None = None,
    width_minutes: float = 10,
) -> DataFrame:
    """Post counts and comment sums for every bucket overlapping ``[lo, hi)``.

    Default range: the whole span of the store, from the earliest write to
    just after the latest.
    """
    points = _points(spark, tables_dir)
    lo_c = _now(points, lo) if lo is not None else points.select(F.min("time")).scalar()
    hi_c = _now(points, hi) if hi is not None else points.select(F.max("time") + F.expr("INTERVAL 1 MICROSECOND")).scalar()
    inside = points.where((F.col("time") >= lo_c) & (F.col("time") < hi_c))
    width = width_minutes * 60
    last = hi_c - F.expr("INTERVAL 1 MICROSECOND")
    last = F.when(lo_c < hi_c, last)  # an empty range has no bucket, wherever it lies
    series = ts.filled_series(
        inside, width, [F.count("post_id").alias("post_count"), F.sum("num_comments").alias("comment_sum")], lo_c, last
    )
    return series.select(
        "bucket_start",
        F.coalesce("post_count", F.lit(0)).cast("bigint").alias("post_count"),
        F.col("comment_sum").cast("bigint"),
    ).orderBy("bucket_start")


def post_count_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """How many ten-minute buckets fall in each of ten equal post-count ranges."""
    return ts.equal_width_histogram(ts.post_count_series(_points(spark, tables_dir)), "post_count", bins).orderBy("bin")


def comment_sum_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Distribution of the ten-minute comment sums over ten equal ranges."""
    return ts.equal_width_histogram(ts.comment_sum_series(_points(spark, tables_dir)), "comment_sum", bins).orderBy("bin")


def fetch_time_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Distribution of the hourly mean fetch time over ten equal ranges."""
    series = ts.fetch_time_series(_points(spark, tables_dir), ts.ONE_HOUR)
    return ts.equal_width_histogram(series, "fetch_time_mean", bins).orderBy("bin")


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend values (min, max, unweighted mean over buckets) of each dashboard series."""
    return ts.series_summaries(_points(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str, now: dt.datetime | str | None = None, bins: int = 10) -> DataFrame:
    """All six panels for the six hours up to ``now`` (default: the latest write), in one job."""
    points = _points(spark, tables_dir)
    if now is None:
        # Resolve the clock first, so the time filter reaches the scan as a
        # literal (row-group and date-partition pruning).
        now = points.agg(F.max("time")).first()[0]
    now_c = _now(points, now)
    lo = now_c - F.expr("INTERVAL 6 HOURS")
    # Six hours of points are read once and shared by all six panels.
    workspace_root(spark)
    window = ts.time_range_filter(points, now_c, ts.SIX_HOURS).checkpoint(eager=True)
    counts = ts.post_count_series(window, ts.TEN_MINUTES, lo, now_c)
    sums = ts.comment_sum_series(window, ts.TEN_MINUTES, lo, now_c)
    means = ts.fetch_time_series(window, ts.TEN_MINUTES, lo, now_c)
    hourly = ts.fetch_time_series(window, ts.ONE_HOUR, lo, now_c)

    def series_rows(df: DataFrame, panel: str, value: str) -> DataFrame:
        return df.select(
            F.lit(panel).alias("panel"), "bucket_start", F.lit(None).cast("int").alias("bin"),
            F.col(value).cast("double").alias("value"),
        )

    def hist_rows(df: DataFrame, panel: str, value: str) -> DataFrame:
        h = ts.equal_width_histogram(df, value, bins)
        return h.select(
            F.lit(panel).alias("panel"), F.lit(None).cast("timestamp").alias("bucket_start"), "bin",
            F.col("buckets").cast("double").alias("value"),
        )

    return (
        series_rows(counts, "post_count", "post_count")
        .unionByName(series_rows(sums, "comment_sum", "comment_sum"))
        .unionByName(series_rows(means, "fetch_time_mean", "fetch_time_mean"))
        .unionByName(hist_rows(counts, "post_count_hist", "post_count"))
        .unionByName(hist_rows(sums, "comment_sum_hist", "comment_sum"))
        .unionByName(hist_rows(hourly, "fetch_time_hist", "fetch_time_mean"))
    )


# Reference SQL (DuckDB, over the tables registered as views under their
# names) stating what the jobs above return with their default parameters.
# Buckets are computed from epoch microseconds, so the session time zone
# does not matter; ``make_timestamp`` returns UTC wall-clock timestamps.


def _series_sql(width_us: int, agg: str) -> str:
    return f"""
WITH p AS (SELECT epoch_us(time) AS us, * FROM metric_points WHERE measurement = 'submissions'),
b AS (SELECT us - (us % {width_us}) AS b, {agg} AS val FROM p GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(b) FROM b), (SELECT max(b) FROM b), {width_us})) AS b)
SELECT g.b AS b, b.val AS val FROM g LEFT JOIN b ON b.b = g.b
"""


def _histogram_sql(series: str, zero_fill: bool = False) -> str:
    v = "coalesce(val, 0)" if zero_fill else "val"
    return f"""
WITH s AS ({series}),
v AS (SELECT CAST({v} AS DOUBLE) AS v FROM s WHERE {v} IS NOT NULL),
st AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) r(i), st WHERE st.lo IS NOT NULL AND (i = 0 OR st.hi > st.lo)),
c AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((v - lo) * 10 / (hi - lo)) AS INTEGER), 9) END AS bin,
             count(*) AS n
      FROM v, st GROUP BY 1)
SELECT bins.bin, st.lo + bins.bin * (st.hi - st.lo) / 10 AS bin_lo,
       st.lo + (bins.bin + 1) * (st.hi - st.lo) / 10 AS bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS buckets
FROM bins CROSS JOIN st LEFT JOIN c ON c.bin = bins.bin
"""


_TEN_MIN_US = 600_000_000
_HOUR_US = 3_600_000_000

POST_COUNT_10M_SQL = f"""
SELECT make_timestamp(b) AS bucket_start, CAST(coalesce(val, 0) AS BIGINT) AS post_count
FROM ({_series_sql(_TEN_MIN_US, 'count(post_id)')}) ORDER BY 1
"""

COMMENT_SUM_10M_SQL = f"""
SELECT make_timestamp(b) AS bucket_start, CAST(val AS BIGINT) AS comment_sum
FROM ({_series_sql(_TEN_MIN_US, 'sum(num_comments)')}) ORDER BY 1
"""

FETCH_TIME_MEAN_10M_SQL = f"""
SELECT make_timestamp(b) AS bucket_start, val AS fetch_time_mean
FROM ({_series_sql(_TEN_MIN_US, 'avg(exec_time)')}) ORDER BY 1
"""

BUCKET_GAP_FILL_SQL = f"""
WITH p AS (SELECT epoch_us(time) AS us, * FROM metric_points WHERE measurement = 'submissions'),
b AS (SELECT us - (us % {_TEN_MIN_US}) AS b, count(post_id) AS n, sum(num_comments) AS s FROM p GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(b) FROM b), (SELECT max(b) FROM b), {_TEN_MIN_US})) AS b)
SELECT make_timestamp(g.b) AS bucket_start, CAST(coalesce(b.n, 0) AS BIGINT) AS post_count,
       CAST(b.s AS BIGINT) AS comment_sum
FROM g LEFT JOIN b ON b.b = g.b ORDER BY 1
"""

POST_COUNT_HISTOGRAM_SQL = _histogram_sql(_series_sql(_TEN_MIN_US, "count(post_id)"), zero_fill=True)
COMMENT_SUM_HISTOGRAM_SQL = _histogram_sql(_series_sql(_TEN_MIN_US, "sum(num_comments)"))
FETCH_TIME_HISTOGRAM_SQL = _histogram_sql(_series_sql(_HOUR_US, "avg(exec_time)"))

SERIES_SUMMARY_SQL = f"""
SELECT 'post_count_10m' AS series, CAST(min(coalesce(val, 0)) AS DOUBLE) AS min_value,
       CAST(max(coalesce(val, 0)) AS DOUBLE) AS max_value, avg(coalesce(val, 0)) AS mean_value
FROM ({_series_sql(_TEN_MIN_US, 'count(post_id)')})
UNION ALL
SELECT 'comment_sum_10m', CAST(min(val) AS DOUBLE), CAST(max(val) AS DOUBLE), avg(val)
FROM ({_series_sql(_TEN_MIN_US, 'sum(num_comments)')})
UNION ALL
SELECT 'fetch_time_mean_10m', min(val), max(val), avg(val) FROM ({_series_sql(_TEN_MIN_US, 'avg(exec_time)')})
UNION ALL
SELECT 'fetch_time_mean_1h', min(val), max(val), avg(val) FROM ({_series_sql(_HOUR_US, 'avg(exec_time)')})
"""

TIME_RANGE_FILTER_SQL = """
SELECT * FROM metric_points
WHERE time >= (SELECT max(time) FROM metric_points) - INTERVAL 6 HOUR
  AND time <= (SELECT max(time) FROM metric_points)
"""
