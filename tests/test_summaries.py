"""Stored summaries of points and audiences answer any range like the rows they came from."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postflow.plans import audience_jobs, metric_summary_jobs
from postflow.schemas import METRIC_POINT, SUBMISSION
from postflow.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows

UTC = dt.timezone.utc


def _check_quantiles(rows, points):
    """Each quantile's rank is within 2 % of the points of its day, or of all points where there is no day."""
    for r in rows:
        times = [t for day, t in points if r.day in (None, day)]
        assert r.points == len(times)
        for value, q in ((r.median, 0.5), (r.p95, 0.95)):
            assert sum(t < value for t in times) / len(times) <= q + 0.02
            assert sum(t <= value for t in times) / len(times) >= q - 0.02


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("lo,hi", [(None, None), ("2026-04-10 05:00:00", "2026-04-14 03:00:00"), ("2026-04-10 05:00:00", "2026-04-10 09:00:00")])
def test_fetch_time_quantiles_stay_within_their_rank_error(spark, data_dir, which, lo, hi):
    tables = f"{data_dir}/{which}"
    bounds = " ".join(f"AND time {sign} TIMESTAMPTZ '{at}+00'" for sign, at in ((">=", lo), ("<", hi)) if at)
    points = duckdb_rows(tables, f"SELECT CAST(time AS DATE), exec_time FROM metric_points WHERE measurement = 'submissions' {bounds}")[1]
    rows = metric_summary_jobs.fetch_time_quantiles(spark, tables, lo, hi).collect()
    assert {r.day for r in rows} == {day for day, _ in points} | ({None} if points else set())
    _check_quantiles(rows, points)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_activity_trends_match_their_reference_sql(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    assert_same_rows(metric_summary_jobs.activity_trends(spark, tables), tables, metric_summary_jobs.ACTIVITY_TRENDS_SQL)


def test_late_points_add_only_their_own_hour_and_day(spark, sf001, tmp_path):
    points = read_table(spark, sf001, "metric_points").where("measurement = 'submissions'")
    late = (F.col("time") >= "2026-04-12 10:00:00") & (F.col("time") < "2026-04-12 11:00:00")
    store = f"{tmp_path}/cells"
    metric_summary_jobs.add_points(points.where(~late), store, "first")
    for _ in range(2):  # the second time replaces the first
        metric_summary_jobs.add_points(points.where(late), store, "late")
    assert spark.read.parquet(f"{store}/load=late").count() == 2
    assert_same_rows(metric_summary_jobs.activity_trends(spark, "no tables", store), sf001, metric_summary_jobs.ACTIVITY_TRENDS_SQL)
    cells = metric_summary_jobs.cells_between(spark, store, "2026-04-10 22:00:00", "2026-04-13 02:00:00")
    wanted = points.where("time >= '2026-04-10 22:00:00' and time < '2026-04-13 02:00:00'").count()
    assert cells.agg(F.sum("points")).first()[0] == wanted
    assert cells.where("level = 'hour'").select("hour").distinct().count() <= 4


def test_no_points_give_no_rows_and_half_hours_are_refused(spark, tmp_path):
    spark.createDataFrame([], METRIC_POINT).write.parquet(f"{tmp_path}/metric_points.parquet")
    assert metric_summary_jobs.fetch_time_quantiles(spark, str(tmp_path)).collect() == []
    assert metric_summary_jobs.activity_trends(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError):
        metric_summary_jobs.cells_between(spark, str(tmp_path), "2026-04-10 05:30:00")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_small_audiences_are_exact(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    assert_same_rows(audience_jobs.channel_audience(spark, tables), tables, audience_jobs.CHANNEL_AUDIENCE_EXACT_SQL)


def test_large_audiences_are_estimated_over_any_days(spark, tmp_path):
    """Made-up posts: 60,000 authors in one week and 60,000 in the next, of whom 20,000 posted before."""
    monday = dt.datetime(2026, 4, 6, tzinfo=UTC).timestamp()
    people = spark.range(120_000).select(
        F.col("id").cast("string").alias("id"), F.when(F.col("id") < 60_000, F.col("id")).otherwise(F.col("id") - 20_000).cast("string").alias("author"),
        F.lit("Chan").alias("subreddit"), (F.lit(monday) + F.when(F.col("id") < 60_000, 0).otherwise(7 * 86_400)).alias("created_utc"),
    )
    feed = people.select(*(F.col(f.name) if f.name in people.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SUBMISSION))
    store = f"{tmp_path}/sets"
    for load in ("first", "again"):
        audience_jobs.add_records(feed, store, load)
    second = audience_jobs.channel_audience(spark, "no tables", store).orderBy("week_start").collect()[1]
    for found, exact in ((second.posts, 60_000), (second.authors, 60_000), (second.returning_authors, 20_000), (second.new_authors, 40_000)):
        assert abs(found - exact) <= 0.05 * 100_000 and (exact < 60_000 or abs(found - exact) <= 0.05 * exact)
    both = audience_jobs.audience_between(spark, store, "2026-04-06", "2026-04-13").first()
    assert abs(both.authors - 100_000) <= 5_000 and abs(both.posts - 120_000) <= 6_000
