"""Physical plans: no Python in the jobs, and scans read only the columns they use."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from postflow.operators.embedding import pooled_vectors
from postflow.plans import dashboard_jobs, feed_jobs, least_squares_jobs, store_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [
    feed_jobs.text_lengths, feed_jobs.latest_post_snapshot, feed_jobs.newest_per_channel, feed_jobs.poll_channels,
    feed_jobs.char_whitelist, feed_jobs.fetch_delay_report, store_jobs.class_balance, store_jobs.text_embedding,
    store_jobs.token_vector_lookup, store_jobs.whitespace_tokens, dashboard_jobs.post_count_histogram,
    dashboard_jobs.series_summary, least_squares_jobs.ols_fit, least_squares_jobs.regression_rmse,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_are_pruned(spark, sf0001):
    plan = _plan(feed_jobs.text_lengths(spark, sf0001))
    assert "ReadSchema: struct<id:string,title:string,selftext:string>" in plan
    plan = _plan(least_squares_jobs.ols_fit(spark, sf0001))
    assert "ReadSchema: struct<dataset:string,x:double,y:double>" in plan


def test_listing_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(feed_jobs.newest_per_channel(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_channel_filter_joins_the_configuration_without_shuffling_the_feed(spark, sf0001):
    plan = _plan(feed_jobs.submission_scan(spark, sf0001))
    assert "BroadcastHashJoin LeftSemi" in plan and "hashpartitioning" not in plan


def _scans(df) -> int:
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return final.count("FileScan parquet")


SCANS = [
    # The feed and the word vectors.
    (store_jobs.text_embedding, 2),
    (dashboard_jobs.series_summary, 1), (dashboard_jobs.post_count_10m, 1),
    (least_squares_jobs.ols_sse, 2), (least_squares_jobs.regression_rmse, 2), (least_squares_jobs.ols_predict, 2),
]


@pytest.mark.parametrize("job, most", SCANS, ids=[j.__name__ for j, _ in SCANS])
def test_points_are_not_read_more_often_than_needed(spark, sf0001, job, most):
    assert 1 <= _scans(job(spark, sf0001)) <= most


def test_each_token_takes_its_vector_along_as_one_column(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b")], "id int, text string")
    vocab = spark.createDataFrame([("a", [1.0] * 50), ("b", [3.0] * 50)], "token string, vector array<double>")
    pooled = pooled_vectors(docs, ["id"], F.col("text"), vocab)
    assert dict(pooled.collect()) == {1: [2.0] * 50, 2: [3.0] * 50}
    node = pooled._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    assert node.output().size() <= 4
