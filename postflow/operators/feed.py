"""Operators over the landed submission feed: filters, marks and snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.schemas import SUBMISSION_COLUMNS


def _value(v: Column | float | int) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def newest_creation(feed: DataFrame) -> Column:
    """Scalar column: the newest creation time in the feed (the default clock of replays)."""
    return feed.select(F.max("created_utc")).scalar()


def recency_filter(feed: DataFrame, now: Column | float, interval: float = 60.0) -> DataFrame:
    """Keep submissions created strictly after ``now - interval``; no upper bound."""
    return feed.where(F.col("created_utc") > _value(now) - F.lit(float(interval)))


def stored_mark(points: DataFrame, measurement: str | None = None) -> DataFrame:
    """One row, ``latest``: the newest post creation time in the metric store (null if none)."""
    if measurement is not None:
        points = points.where(F.col("measurement") == measurement)
    return points.agg(F.max("post_timestamp").alias("latest"))


def high_water_filter(feed: DataFrame, points: DataFrame, measurement: str | None = None) -> DataFrame:
    """Keep submissions strictly newer than the newest stored post; all when the store is empty.

    The mark is a scalar subquery, computed once and inlined into the filter,
    so the feed is scanned once with a plain predicate.
    """
    mark = stored_mark(points, measurement).scalar()
    return feed.where(mark.isNull() | (F.col("created_utc") > mark))


def latest_records(feed: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per post id: the record with the greatest ``fetched_at``.

    A grouped ``max`` over a struct that starts with ``fetched_at`` picks the
    latest fetch (ties broken by the remaining fields, so the choice is
    deterministic). The aggregate combines map-side before the shuffle, so a
    post fetched very many times, or a hot channel, never gathers all its
    rows in one task.
    """
    others = [c for c in SUBMISSION_COLUMNS if c not in ("id", "fetched_at")]
    aggs = [F.max(F.struct("fetched_at", *others)).alias("r")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("fetch_count"))
    out = feed.groupBy("id").agg(*aggs)
    cols = [F.col("id")] + [F.col(f"r.{c}").alias(c) for c in SUBMISSION_COLUMNS if c != "id"]
    if with_count:
        cols.append(F.col("fetch_count"))
    return out.select(*cols)


def lookup_records(feed: DataFrame, accepted_ids: DataFrame) -> DataFrame:
    """Resolve accepted post ids to their latest landed record.

    The accepted set of one poll is bounded by the sum of the channels' poll
    limits, so a semi join prunes the feed before the per-id aggregation.
    """
    ids = accepted_ids.select("id").distinct()
    return latest_records(feed.join(ids, "id", "left_semi"))


def keep_channels(feed: DataFrame, names: DataFrame | list[str]) -> DataFrame:
    """Keep submissions whose channel is listed (exact, case-sensitive)."""
    if isinstance(names, list):
        return feed.where(F.col("subreddit").isin(*names))
    return feed.join(names.select("subreddit"), "subreddit", "left_semi").select(*feed.columns)
