"""Time-bucketed dashboard series, gap filling, histograms and legends.

Buckets are UTC, aligned to the epoch and half-open ``[start, start +
width)``; they are computed from epoch microseconds, so the session time
zone never shifts them. Series aggregate with partial (map-side)
aggregation, so the shuffle carries one row per bucket and task. Empty
buckets are filled from the small table of buckets: its size follows the
time span, not the number of points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TEN_MINUTES = 600
ONE_HOUR = 3600
SIX_HOURS = 6 * 3600


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def bucket_micros(ts: Column | str, width_seconds: float) -> Column:
    """Start of the bucket holding ``ts``, as epoch microseconds (floor, also before 1970)."""
    u = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return u - F.pmod(u, F.lit(_micros(width_seconds)))


def bucket_start(ts: Column | str, width_seconds: float) -> Column:
    return F.timestamp_micros(bucket_micros(ts, width_seconds))


def submissions_only(points: DataFrame, measurement: str | None = "submissions") -> DataFrame:
    return points if measurement is None else points.where(F.col("measurement") == measurement)


def time_range_filter(points: DataFrame, now: Column, span_seconds: float = SIX_HOURS) -> DataFrame:
    """Points written in ``[now - span, now]``, both ends included."""
    lo = now - F.make_interval(secs=F.lit(float(span_seconds)))
    return points.where((F.col("time") >= lo) & (F.col("time") <= now))


def bucket_aggregate(points: DataFrame, width_seconds: float, aggs: list[Column]) -> DataFrame:
    """``bucket_us`` plus the given aggregates, one row per non-empty bucket."""
    return points.groupBy(bucket_micros("time", width_seconds).alias("bucket_us")).agg(*aggs)


def bucket_grid(lo_us: Column, hi_us: Column, width_seconds: float, source: DataFrame) -> DataFrame:
    """Every bucket start from ``lo_us`` to ``hi_us`` (epoch micros), one row each.

    ``lo_us``/``hi_us`` are expressions over the one-row ``source``. An empty
    range has no bucket.
    """
    step = F.lit(_micros(width_seconds))
    return source.where(lo_us <= hi_us).select(F.explode(F.sequence(lo_us, hi_us, step)).alias("bucket_us"))


def _gaps_filled(series: DataFrame, width_seconds: float) -> DataFrame:
    """Let every bucket also stand for the empty ones up to the next, so the points are read once."""
    step = F.lit(_micros(width_seconds))
    following = F.lead("bucket_us").over(Window.orderBy("bucket_us"))
    upto = series.withColumn("_upto", F.coalesce(following - step, F.col("bucket_us")))
    each = upto.withColumn("_at", F.explode(F.sequence("bucket_us", "_upto", step)))
    values = [F.when(F.col("_at") == F.col("bucket_us"), F.col(c)).alias(c) for c in series.columns if c != "bucket_us"]
    return each.select(*values, F.timestamp_micros("_at").alias("bucket_start"))


def filled_series(
    points: DataFrame,
    width_seconds: float,
    aggs: list[Column],
    lo: Column | None = None,
    hi: Column | None = None,
) -> DataFrame:
    """A bucketed series with every bucket present, ascending by ``bucket_start``.

    Without ``lo``/``hi`` the range runs from the bucket holding the earliest
    point to the one holding the latest. With them (timestamps), from the
    bucket holding ``lo`` to the one holding ``hi``. Empty buckets carry the
    aggregates' empty values (null for sums and means); callers turn counts
    into 0.
    """
    series = bucket_aggregate(points, width_seconds, aggs)
    if lo is None or hi is None:
        return _gaps_filled(series.where("bucket_us IS NOT NULL"), width_seconds)
    one = points.sparkSession.range(1)
    grid = bucket_grid(bucket_micros(lo, width_seconds), bucket_micros(hi, width_seconds), width_seconds, one)
    return (
        grid.join(series, "bucket_us", "left")
        .withColumn("bucket_start", F.timestamp_micros("bucket_us"))
        .drop("bucket_us")
    )


def post_count_series(points: DataFrame, width_seconds: float = TEN_MINUTES, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    s = filled_series(points, width_seconds, [F.count("post_id").alias("post_count")], lo, hi)
    return s.select("bucket_start", F.coalesce("post_count", F.lit(0)).cast("bigint").alias("post_count"))


def comment_sum_series(points: DataFrame, width_seconds: float = TEN_MINUTES, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    s = filled_series(points, width_seconds, [F.sum("num_comments").alias("comment_sum")], lo, hi)
    return s.select("bucket_start", F.col("comment_sum").cast("bigint"))


def fetch_time_series(points: DataFrame, width_seconds: float = TEN_MINUTES, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    s = filled_series(points, width_seconds, [F.avg("exec_time").alias("fetch_time_mean")], lo, hi)
    return s.select("bucket_start", "fetch_time_mean")


def equal_width_histogram(series: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """How many series values fall in each of ``bins`` equal ranges over ``[min, max]``.

    ``bin = min(floor((v - lo) * bins / (hi - lo)), bins - 1)``, so the
    maximum lands in the last bin; a constant series has the single bin 0.
    Null values are skipped. Every bin is emitted, empty ones with 0.
    ``lo``/``hi`` come from a scalar subquery, evaluated once.
    """
    vals = series.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    stats = vals.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi")).alias("s")).scalar()
    lo, hi = stats.getField("lo"), stats.getField("hi")
    n = F.lit(bins)
    bin_of = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - lo) * n / (hi - lo)), n - 1)
    ).cast("int")
    counts = vals.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("buckets"))
    spark: SparkSession = series.sparkSession
    grid = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .where(lo.isNotNull() & ((F.col("bin") == 0) | (hi > lo)))
    )
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * (hi - lo) / n).alias("bin_lo"),
            (lo + (F.col("bin") + 1) * (hi - lo) / n).alias("bin_hi"),
            F.coalesce("buckets", F.lit(0)).cast("bigint").alias("buckets"),
        )
    )


def series_summaries(points: DataFrame) -> DataFrame:
    """Legend rows of the ten-minute series and of the hourly mean fetch time.

    Minimum, maximum and unweighted mean over buckets; empty buckets count as
    0 posts and are skipped elsewhere. The points are read once: hours are
    summed up from ten-minute buckets, and the rows from hours.
    """
    ten = bucket_aggregate(
        points.where(F.col("time").isNotNull()),
        TEN_MINUTES,
        [F.count("post_id").alias("posts"), F.sum("num_comments").alias("comments"), F.sum("exec_time").alias("seconds"), F.count("exec_time").alias("timed")],
    ).withColumn("fetch", F.try_divide("seconds", "timed"))
    values = ("posts", "comments", "fetch")
    hour = F.col("bucket_us") - F.pmod("bucket_us", F.lit(_micros(ONE_HOUR)))
    hours = ten.groupBy(hour.alias("hour_us")).agg(
        F.min("bucket_us").alias("first_us"),
        F.max("bucket_us").alias("last_us"),
        F.count(F.lit(1)).alias("buckets"),
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("hourly"),
        *[f(v).alias(f"{name}_{v}") for v in values for name, f in (("min", F.min), ("max", F.max), ("sum", F.sum), ("count", F.count))],
    )
    span = (F.max("last_us") - F.min("first_us")) / F.lit(_micros(TEN_MINUTES)) + 1
    gaps = span > F.sum("buckets")

    def row(name: str, low: Column, high: Column, mean: Column) -> Column:
        return F.struct(F.lit(name).alias("series"), low.cast("double").alias("min_value"), high.cast("double").alias("max_value"), mean.cast("double").alias("mean_value"))

    def ten_minute_row(name: str, v: str) -> Column:
        return row(name, F.min(f"min_{v}"), F.max(f"max_{v}"), F.try_divide(F.sum(f"sum_{v}"), F.sum(f"count_{v}")))

    rows = F.array(
        row("post_count_10m", F.when(gaps, 0).otherwise(F.min("min_posts")), F.max("max_posts"), F.sum("sum_posts") / span),
        ten_minute_row("comment_sum_10m", "comments"),
        ten_minute_row("fetch_time_mean_10m", "fetch"),
        row("fetch_time_mean_1h", F.min("hourly"), F.max("hourly"), F.avg("hourly")),
    )
    return hours.agg(rows.alias("rows")).select(F.inline("rows"))
