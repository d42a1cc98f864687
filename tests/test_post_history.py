"""Post values over time, as intervals and as a stream, and the poll limits that would have lost no post."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postflow.plans import feed_jobs, poll_limit_jobs, post_history_jobs
from postflow.schemas import SUBMISSION
from postflow.sources.tables import read_stream_table
from postflow.streaming import polls as poll_stream
from postflow.streaming import posts as post_stream
from postflow.streaming.common import StreamPaths, drain
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_jobs_match_their_reference_sql(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    assert_same_rows(post_history_jobs.post_value_history(spark, tables), tables, post_history_jobs.POST_VALUE_HISTORY_SQL)
    assert_same_rows(poll_limit_jobs.needed_poll_limits(spark, tables), tables, poll_limit_jobs.NEEDED_POLL_LIMITS_SQL)
    assert_same_rows(post_stream.stream_latest_posts(spark, tables), tables, post_stream.STREAM_LATEST_POSTS_SQL)
    assert_same_rows(poll_stream.stream_poll_matching(spark, tables), tables, poll_stream.STREAM_POLL_MATCHING_SQL)


def test_values_at_a_time_are_those_of_the_last_fetch_before_it(spark, sf0001):
    at = "2026-04-20 00:00:00"
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet").where(F.col("fetched_at") <= F.lit(at).cast("timestamp"))
    last = feed.groupBy("id").agg(F.max("fetched_at").alias("fetched_at")).join(feed, ["id", "fetched_at"])
    wanted = last.groupBy("id").agg(F.max("score"), F.max("num_comments")).collect()
    assert sorted(map(tuple, post_history_jobs.post_values_at(spark, sf0001, at).collect())) == sorted(map(tuple, wanted))


def _with_limits(spark, tables, folder, limits):
    """The tables in ``tables`` with other poll limits."""
    os.mkdir(folder)
    for name in os.listdir(tables):
        if name != "channels.parquet":
            os.symlink(f"{tables}/{name}", f"{folder}/{name}")
    channels = spark.read.parquet(f"{tables}/channels.parquet").drop("poll_limit")
    channels.join(limits, "subreddit", "left").fillna(1, ["poll_limit"]).write.parquet(f"{folder}/channels.parquet")
    return str(folder)


def test_needed_limits_lose_nothing_and_one_less_does(spark, sf001, tmp_path):
    found = poll_limit_jobs.needed_poll_limits(spark, sf001)
    needed = {r.subreddit: r.needed_limit for r in found.collect()}
    lost = []
    for less in (0, 1):
        limits = found.select("subreddit", (F.col("needed_limit") - less).cast("int").alias("poll_limit"))
        report = feed_jobs.poll_loss_report(spark, _with_limits(spark, sf001, tmp_path / str(less), limits))
        lost.append({r.subreddit for r in report.where("outcome = 'overflow'").collect()})
    assert lost == [set(), {name for name, limit in needed.items() if limit > 0}]


def test_stream_restarts_tracking_after_a_pause_and_resumes(spark, tmp_path):
    """Made-up fetches of two posts in three files, read in two runs; one post pauses for longer than a week."""
    start = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

    def land(number, fetches):
        rows = [(i, "u", None, "Chan", f"t{day}", "", score, 0, 0, False, score * 2, 0, 0.0, 0.1, start + dt.timedelta(days=day)) for i, day, score in fetches]
        spark.createDataFrame(rows, SUBMISSION).coalesce(1).write.mode("append").parquet(f"{tmp_path}/submission_feed.parquet")

    land(0, [("a", 0, 5), ("a", 0, 3), ("b", 0, 1), ("a", 2, 4)])
    first = {r.id: r for r in post_stream.stream_latest_posts(spark, str(tmp_path), root=f"{tmp_path}/run").collect()}
    assert (first["a"].score, first["a"].score_gained, first["a"].comments_gained) == (4, 1, 2)
    land(1, [("b", 7, 9), ("c", 9.5, 1)])
    land(2, [("a", 10, 20), ("a", 10, 22), ("a", 11, 21), ("b", 14, 2)])
    found = {r.id: r for r in post_stream.stream_latest_posts(spark, str(tmp_path), root=f"{tmp_path}/run", max_files_per_trigger=1).collect()}
    assert {i: (r.title, r.score, r.score_gained) for i, r in found.items()} == {"a": ("t11", 21, 1), "b": ("t14", 2, 1), "c": ("t9.5", 1, 0)}
    assert {i: (r.fetched_at - r.tracked_since).days for i, r in found.items()} == {"a": 1, "b": 14, "c": 0}


def test_state_is_aggregated_by_spark_and_dropped_once_a_post_is_idle(spark, tmp_path):
    """Made-up fetches of 50 posts on one day, then of one a month later; a record that arrives slightly late still counts."""
    start, paths = dt.datetime(2026, 4, 1, 12, tzinfo=dt.timezone.utc), StreamPaths(f"{tmp_path}/run")

    def run(fetches):
        rows = [(i, "u", None, "Chan", "t", "", score, 0, 0, False, score, 0, 0.0, 0.1, start + dt.timedelta(minutes=minute)) for i, minute, score in fetches]
        spark.createDataFrame(rows, SUBMISSION).coalesce(1).write.mode("append").parquet(f"{tmp_path}/submission_feed.parquet")
        query = post_stream.start_latest_posts(read_stream_table(spark, str(tmp_path), "submission_feed"), paths, available_now=True)
        drain(query)
        (state,) = query.lastProgress["stateOperators"]
        return state["operatorName"], state["numRowsTotal"]

    assert run([(f"p{i}", 5, i) for i in range(50)]) == ("stateStoreSave", 50)
    run([("p7", 0, 3)])
    assert run([("late", 30 * 24 * 60, 1)]) == ("stateStoreSave", 1)
    found = {r.id: r for r in post_stream.current_posts(spark, paths).collect()}
    assert len(found) == 51 and (found["p7"].score, found["p7"].score_gained) == (7, 4)


def test_poll_matching_does_not_depend_on_files_or_restarts(spark, sf0001, tmp_path):
    """Posts land in four files by fetch time, polls in three by start; the stream stops halfway and resumes."""
    os.symlink(f"{sf0001}/channels.parquet", f"{tmp_path}/channels.parquet")
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet").withColumn("part", F.ntile(4).over(Window.orderBy("fetched_at")))
    ticks = spark.read.parquet(f"{sf0001}/poll_ticks.parquet").withColumn("part", F.ntile(3).over(Window.orderBy("started_at")))

    def land(name, rows, part):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    def run():
        return poll_stream.stream_poll_matching(spark, str(tmp_path), root=f"{tmp_path}/run", max_files_per_trigger=1)

    for part in (1, 2):
        land("submission_feed", feed, part)
    land("poll_ticks", ticks, 1)
    run()
    for part in (3, 4):
        land("submission_feed", feed, part)
    for part in (2, 3):
        land("poll_ticks", ticks, part)
    assert_same_rows(run(), sf0001, poll_stream.STREAM_POLL_MATCHING_SQL)
