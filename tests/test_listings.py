"""Channel listings and replays on records whose ids repeat with other channels and times."""

from __future__ import annotations

import datetime as dt

import pytest

from postflow.plans import feed_jobs
from postflow.schemas import SUBMISSION_COLUMNS, TABLES
from postflow.sources.tables import read_table
from postflow.streaming.windows import stream_window_metrics

MONTH = 30 * 86400.0


@pytest.fixture(scope="module")
def simulated(spark, odd):
    """One (channel, creation time) per id, and the active channels' limits, in plain Python."""
    latest: dict = {}
    for r in read_table(spark, odd, "submission_feed").select("fetched_at", "created_utc", "subreddit", "id").collect():
        latest[r.id] = max(latest.get(r.id, ()), (r.fetched_at, r.created_utc, r.subreddit))
    limits = {c.subreddit: c.poll_limit for c in read_table(spark, odd, "channels").collect() if c.active}
    return {i: (channel, created) for i, (_, created, channel) in latest.items()}, limits


def _listing(posts, channel, k, now):
    found = sorted((-created, i) for i, (c, created) in posts.items() if c == channel and created <= now)
    return [(i, -created) for created, i in found[:k]]


def test_an_id_is_listed_once(spark, odd, simulated):
    posts, _ = simulated
    rows = feed_jobs.newest_posts(spark, odd, k=300).orderBy("position").collect()
    assert [(r.id, r.created_utc) for r in rows] == _listing(posts, feed_jobs.DEFAULT_CHANNEL, 300, float("inf"))
    assert feed_jobs.newest_posts(spark, odd, k=0).count() == 0


def test_a_wide_poll_accepts_what_the_simulation_accepts(spark, odd, simulated):
    posts, limits = simulated
    now = sorted(created for _, created in posts.values())[len(posts) * 3 // 4]
    expected = {(c, i) for c, k in limits.items() for i, created in _listing(posts, c, k, now) if created > now - MONTH}
    got = feed_jobs.poll_channels(spark, odd, now=now, interval=MONTH).collect()
    assert len(got) == len(expected) > 50 and {(r.subreddit, r.id) for r in got} == expected
    counts = {r.subreddit: r.new_posts for r in feed_jobs.new_post_counts(spark, odd, now=now, interval=MONTH).collect()}
    assert counts == {c: sum(x == c for x, _ in expected) for c in counts} and sum(counts.values()) == len(expected)
    found = feed_jobs.submission_lookup(spark, odd, now=now, interval=MONTH)
    assert found.columns == list(SUBMISSION_COLUMNS)
    assert sorted(r.id for r in found.select("id").collect()) == sorted(i for _, i in expected)


def test_replays_match_a_sequential_simulation(spark, odd, simulated):
    posts, limits = simulated
    ticks = read_table(spark, odd, "poll_ticks").where("started_at is not null")
    ticks = sorted(ticks.selectExpr("unix_micros(started_at) / 1000000.0D as now", "poll_id", "interval_s").collect())
    independent, history, mark = set(), set(), float("-inf")
    for now, poll_id, interval in ticks:
        listed = {(c, i, created) for c, k in limits.items() for i, created in _listing(posts, c, k, now)}
        independent |= {(poll_id, c, i) for c, i, created in listed if created > now - interval}
        history |= {(poll_id, c, i) for c, i, created in listed if created > mark}
        mark = now
    for job, expected in ((feed_jobs.poll_tick_backfill, independent), (feed_jobs.poll_history_replay, history)):
        rows = [(r.poll_id, r.subreddit, r.id) for r in job(spark, odd).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected


def test_days_are_utc_days_in_any_session(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    expected = sorted(map(tuple, feed_jobs.channel_daily_activity(spark, sf0001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert sorted(map(tuple, feed_jobs.channel_daily_activity(spark, sf0001).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(isinstance(day, dt.date) for _, day, *_ in expected)


def test_windows_can_be_read_again_from_the_same_folder(spark, sf0001, tmp_path):
    first = sorted(map(tuple, stream_window_metrics(spark, sf0001, root=f"{tmp_path}/run").collect()))
    again = sorted(map(tuple, stream_window_metrics(spark, sf0001, root=f"{tmp_path}/run").collect()))
    assert again == first and len({r[0] for r in first}) == len(first)


def test_posts_that_polls_missed_are_told_apart(spark, tmp_path):
    # Made up: two polls of a minute each, of a channel that lists one post.
    def write(name, rows):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    def post(i, channel, created):
        fetched = dt.datetime(2026, 1, 1)
        return (i, "u", "a", channel, "t", "", 1, 1, 0, False, 0, 0, created, 0.1, fetched)

    hour = dt.datetime(2026, 1, 1, 10, tzinfo=dt.timezone.utc)
    at = hour.timestamp()
    write("channels", [("busy", 1, True, hour), ("idle", 5, False, hour)])
    write("poll_ticks", [(1, hour, hour, "w", 60.0), (2, hour, hour + dt.timedelta(seconds=30), "w", 60.0), (3, hour, None, "w", 9e9)])
    write(
        "submission_feed",
        [
            post("a", "busy", at), post("b", "busy", at - 1), post("c", "busy", at - 60), post("d", "busy", at + 30),
            post("e", "busy", at + 31), post("f", "idle", at), post("g", "other", at), post("a", "busy", at),
        ],
    )
    got = {(r.subreddit, r.outcome): r.posts for r in feed_jobs.poll_loss_report(spark, str(tmp_path)).collect()}
    assert got == {
        ("busy", "accepted"): 2, ("busy", "overflow"): 1, ("busy", "unpolled"): 2, ("idle", "unconfigured"): 1, ("other", "unconfigured"): 1,
    }
