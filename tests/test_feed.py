"""Feed filters, snapshots, listings and poll replays against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from postflow.operators import feed as feed_ops
from postflow.operators import listing
from postflow.plans import feed_jobs
from postflow.schemas import METRIC_POINT, SUBMISSION


def _sub(spark, rows):
    """Landed submissions built for a test (made-up records)."""
    full = []
    for r in rows:
        d = dict(id=None, url="u", author="a", subreddit="c", title="t", selftext="", score=1, ups=1, downs=0,
                 over_18=False, num_comments=0, num_crossposts=0, created_utc=0.0, exec_time=0.1,
                 fetched_at=dt.datetime(2026, 4, 6))
        d.update(r)
        full.append(tuple(d[f] for f in SUBMISSION.fieldNames()))
    return spark.createDataFrame(full, SUBMISSION)


def test_recency_drops_the_cutoff_and_keeps_the_future(spark):
    feed = _sub(spark, [dict(id="a", created_utc=940.0), dict(id="b", created_utc=940.5), dict(id="c", created_utc=2000.0)])
    got = {r.id for r in feed_ops.recency_filter(feed, 1000.0, 60.0).collect()}
    assert got == {"b", "c"}


def test_high_water_mark_is_strict_and_empty_store_keeps_all(spark):
    feed = _sub(spark, [dict(id="a", created_utc=10.0), dict(id="b", created_utc=11.0)])
    empty = spark.createDataFrame([], METRIC_POINT)
    assert feed_ops.high_water_filter(feed, empty).count() == 2
    points = spark.createDataFrame(
        [("submissions", "x", dt.datetime(2026, 4, 6), "x", "t", 1, "a", 1, "u", 1, 0, 0, 0, 10.0, 0.1)], METRIC_POINT
    )
    assert [r.id for r in feed_ops.high_water_filter(feed, points).collect()] == ["b"]
    assert feed_ops.stored_mark(empty).first()["latest"] is None


def test_latest_record_wins_and_fetches_are_counted(spark):
    t0 = dt.datetime(2026, 4, 6, 12)
    feed = _sub(spark, [
        dict(id="p", score=1, fetched_at=t0),
        dict(id="p", score=5, fetched_at=t0 + dt.timedelta(hours=3)),
        dict(id="p", score=5, fetched_at=t0 + dt.timedelta(hours=3)),
        dict(id="q", score=2, fetched_at=t0, author=None),
    ])
    got = {r.id: (r.score, r.fetch_count) for r in feed_ops.latest_records(feed, with_count=True).collect()}
    assert got == {"p": (5, 3), "q": (2, 1)}


def _brute_listing(rows, now, limits):
    out = {}
    for ch, k in limits.items():
        ids = sorted({(c, i) for (s, i, c) in rows if s == ch and c <= now}, key=lambda t: (-t[0], t[1]))
        out[ch] = [(pos + 1, i, c) for pos, (c, i) in enumerate(ids[:k])]
    return out


def test_listing_caps_before_recency_and_counts_copies_once(spark):
    # 12 new posts in one channel with a limit of 10: the newest 10, copies counted once.
    rows = [dict(id=f"p{i:02d}", subreddit="c", created_utc=1000.0 + i) for i in range(12)]
    rows += [dict(id="p11", subreddit="c", created_utc=1011.0)]
    feed = _sub(spark, rows)
    channels = spark.createDataFrame([("c", 10, True, dt.datetime(2025, 1, 1)), ("quiet", 10, True, dt.datetime(2025, 1, 1))],
                                     "subreddit string, poll_limit int, active boolean, added_at timestamp")
    got = listing.listing_at(feed, channels, F.lit(2000.0)).orderBy("position").collect()
    assert [r.id for r in got] == [f"p{i:02d}" for i in range(11, 1, -1)]
    assert [r.position for r in got] == list(range(1, 11))


def test_single_clock_listing_matches_brute_force(spark, sf0001):
    feed = feed_jobs._feed(spark, sf0001)
    channels = spark.read.parquet(f"{sf0001}/channels.parquet")
    limits = {r.subreddit: r.poll_limit for r in channels.where("active").collect()}
    rows = [(r.subreddit, r.id, r.created_utc) for r in feed.select("subreddit", "id", "created_utc").collect()]
    times = sorted(c for _, _, c in rows)
    for now in (times[len(times) // 3], times[-1], times[0] - 1):
        got = {}
        for r in listing.listing_at(feed, channels, F.lit(float(now))).collect():
            got.setdefault(r.subreddit, []).append((r.position, r.id, r.created_utc))
        want = {k: v for k, v in _brute_listing(rows, now, limits).items() if v}
        assert {k: sorted(v) for k, v in got.items()} == want


def test_many_clock_listings_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for ch in ("hot", "cold"):
        n = 300 if ch == "hot" else 20
        for i in range(n):
            c = float(rng.randrange(0, 20_000))
            rows.append((ch, f"{ch}{i:04d}", c))
    rows += rows[:15]  # repeated records
    posts = spark.createDataFrame(rows, "subreddit string, id string, created_utc double").distinct()
    clocks = []
    for q in range(60):
        now = float(rng.randrange(-100, 21_000))
        for ch, k in (("hot", 7), ("cold", 3)):
            lower = None if q % 5 == 0 else now - rng.choice([60.0, 600.0, 3600.0])
            clocks.append((q, ch, now, k, lower))
    cdf = spark.createDataFrame(clocks, "clock_id long, subreddit string, now double, k int, lower double")
    got = sorted(tuple(r) for r in listing.listings_at_clocks(posts, cdf, bucket_seconds=1000).collect())
    want = []
    uniq = set(rows)
    for q, ch, now, k, lower in clocks:
        for pos, i, c in _brute_listing(uniq, now, {ch: k})[ch]:
            if lower is None or c > lower:
                want.append((q, ch, i, c, pos))
    assert got == sorted(want)


def _replay_sequential(ticks, rows, limits):
    """The stored-maximum rule simulated tick by tick."""
    mark = None
    out = []
    uniq = set(rows)
    for poll_id, now in sorted(ticks, key=lambda t: (t[1], t[0])):
        listed = _brute_listing(uniq, now, limits)
        accepted = [(ch, i, c) for ch, items in listed.items() for (_, i, c) in items if mark is None or c > mark]
        out += [(poll_id, ch, i, c) for ch, i, c in accepted]
        if accepted:
            newest = max(c for _, _, c in accepted)
            mark = newest if mark is None else max(mark, newest)
    return out


def test_history_replay_matches_sequential_simulation(spark, sf001):
    got = sorted(tuple(r) for r in feed_jobs.poll_history_replay(spark, sf001).collect())
    feed = feed_jobs._feed(spark, sf001)
    channels = spark.read.parquet(f"{sf001}/channels.parquet")
    limits = {r.subreddit: r.poll_limit for r in channels.where("active").collect()}
    rows = [(r.subreddit, r.id, r.created_utc) for r in feed.select("subreddit", "id", "created_utc").collect() if r.subreddit in limits]
    ticks = [
        (r.poll_id, r.started_at.replace(tzinfo=dt.timezone.utc).timestamp())
        for r in spark.read.parquet(f"{sf001}/poll_ticks.parquet").where("started_at IS NOT NULL").collect()
    ]
    want = sorted(_replay_sequential(ticks, rows, limits))
    assert got == want
    ids = [r[2] for r in got]
    assert len(ids) == len(set(ids))


def test_new_post_counts_cover_every_channel(spark, sf001):
    counts = feed_jobs.new_post_counts(spark, sf001, interval=86400.0).collect()
    channels = spark.read.parquet(f"{sf001}/channels.parquet").count()
    assert len(counts) == channels
    assert any(r.new_posts == 0 for r in counts) and any(r.new_posts > 0 for r in counts)


def test_listing_does_not_depend_on_partitioning(spark, sf001):
    feed = feed_jobs._feed(spark, sf001)
    channels = spark.read.parquet(f"{sf001}/channels.parquet")
    a = sorted(tuple(r) for r in listing.listing_at(feed, channels).collect())
    b = sorted(tuple(r) for r in listing.listing_at(feed.repartition(13), channels).collect())
    assert a == b
