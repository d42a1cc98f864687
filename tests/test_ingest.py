"""Ingest jobs: rejects, retries and appends against the landed tables."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from postflow.plans import feed_jobs, ingest_jobs, store_jobs
from postflow.schemas import METRIC_POINT


def test_retried_poll_leaves_each_post_once_per_sink(spark, sf001):
    root = tempfile.mkdtemp(prefix="postflow-dual-")
    posts, metrics = f"{root}/posts", f"{root}/metrics"
    first = ingest_jobs.dual_sink_ingest(spark, sf001, interval=86400.0, posts_dir=posts, metrics_dir=metrics).collect()
    again = ingest_jobs.dual_sink_ingest(spark, sf001, interval=86400.0, posts_dir=posts, metrics_dir=metrics).collect()
    assert sorted(first) == sorted(again)
    keys = [(r.sink, r.post_id) for r in again]
    assert len(keys) == len(set(keys)) and len(keys) > 0


def test_append_keeps_existing_rows_and_gives_fresh_ids(spark, sf0001):
    out = ingest_jobs.post_store_append(spark, sf0001)
    store = spark.read.parquet(f"{sf0001}/post_store.parquet")
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet").where("author IS NOT NULL")
    assert out.count() == store.count() + feed.count()
    assert out.select("_id").distinct().count() == out.count()
    assert out.where(F.length("_id") != 24).count() == 0
    new = out.join(store.select("_id"), "_id", "left_anti")
    assert {r.is_nsfw for r in new.select("is_nsfw").distinct().collect()} <= {"true", "false"}


def test_upsert_holds_each_post_once_and_is_idempotent(spark, sf0001):
    merged = ingest_jobs.post_store_upsert(spark, sf0001)
    assert merged.count() == merged.select("post_id").distinct().count()
    feed_ids = spark.read.parquet(f"{sf0001}/submission_feed.parquet").where("author IS NOT NULL").select(
        F.col("id").alias("post_id")
    ).distinct()
    store_ids = spark.read.parquet(f"{sf0001}/post_store.parquet").select("post_id").distinct()
    assert merged.count() == feed_ids.union(store_ids).distinct().count()


def test_backfill_fills_only_missing_vectors(spark, sf0001):
    out = ingest_jobs.embedding_backfill(spark, sf0001)
    store = spark.read.parquet(f"{sf0001}/post_store.parquet")
    missing = store.where("post_text_embedding IS NULL").count()
    assert out.where("embedded_now").count() == missing
    kept = out.where("NOT embedded_now").join(store.select("_id", F.col("post_text_embedding").alias("old")), "_id")
    assert kept.where(F.col("post_text_embedding") != F.col("old")).count() == 0


def test_merging_the_same_feed_again_changes_nothing(spark, odd, tmp_path):
    store = f"{tmp_path}/store"
    first = ingest_jobs.post_store_upsert(spark, odd, store_dir=store)
    again = ingest_jobs.post_store_upsert(spark, odd, store_dir=store)
    assert first.count() == again.count() > 0
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_backfill_updates_the_store_it_finds(spark, sf0001, tmp_path):
    store = f"{tmp_path}/store"
    merged = ingest_jobs.post_store_upsert(spark, sf0001, store_dir=store)
    missing = merged.where("post_text_embedding IS NULL").count()
    filled = ingest_jobs.embedding_backfill(spark, sf0001, store_dir=store)
    assert filled.count() == merged.count() and filled.where("embedded_now").count() == missing > 0
    assert ingest_jobs.embedding_backfill(spark, sf0001, store_dir=store).where("embedded_now AND post_text_embedding IS NOT NULL").count() == 0


def test_dump_lines_keep_odd_text_and_broken_lines_stay_out(spark, tmp_path):
    # Made-up records, one with its fields in another order, and lines as an interrupted write leaves them.
    fields = {
        "id": "p1", "url": "u", "author": {"name": "ann"}, "subreddit": {"display_name": "Chan"}, "title": " it\u0001s \"q\"\t\u2028 ",
        "selftext": "line\r\nzwei \U0001f600", "score": -3, "ups": 1, "downs": 0, "over_18": True, "num_comments": 2,
        "num_crossposts": 0, "created_utc": 1775000000.25, "exec_time": 0.5, "fetched_at": "2026-04-01 10:00:00.000001",
    }
    whole = json.dumps(fields)
    lines = [
        whole, json.dumps(dict(reversed(fields.items())), ensure_ascii=False), json.dumps(fields | {"author": None}),
        whole[:-1], whole[:40], whole[:40] + whole, json.dumps(fields | {"score": "many"}), "", whole,
        whole + whole, whole + "," + whole, whole + " stray",
    ]
    (tmp_path / "dump.json").write_text("\n".join(lines), encoding="utf-8", newline="")
    read = ingest_jobs.dumped_submissions(spark.read.text(str(tmp_path / "dump.json"))).collect()
    assert [r.whole for r in read] == [True, True, True, False, False, False, False, True, False, False, False]
    assert [r.line for r in read if not r.whole] == lines[3:7] + lines[9:]
    posts = ingest_jobs.ingest_json_dump(spark.read.text(str(tmp_path / "dump.json")), f"{tmp_path}/store").collect()
    assert len(posts) == 3 and len(set(map(str, posts))) == 1
    assert (posts[0].post_title, posts[0].post_text) == (fields["title"], fields["selftext"])
    assert (posts[0].author_name, posts[0].subreddit_name, posts[0].post_timestamp) == ("ann", "Chan", 1775000000.25)
    assert spark.read.parquet(f"{tmp_path}/store").count() == 3


def _newest_run(spark, job):
    """The folder that the latest run of ``job`` wrote its outputs to."""
    import glob

    root = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    return max(glob.glob(f"{root}/postflow-runs/{job}/*"), key=os.path.getmtime)


def test_channel_poll_stores_accepted_posts_and_counts_them(spark, sf001, tmp_path):
    day = 86400.0
    posts = ingest_jobs.multi_channel_poll_ingest(spark, sf001, interval=day, store_dir=f"{tmp_path}/posts").collect()
    accepted = {r.id: r.subreddit for r in feed_jobs.poll_channels(spark, sf001, interval=day).collect()}
    latest = {r.id: r for r in feed_jobs.latest_post_snapshot(spark, sf001).collect()}
    # Records without an author count as polled, but are not stored.
    authored = {i for i in accepted if latest[i].author is not None}
    assert sorted(p.post_id for p in posts) == sorted(authored) and authored
    assert all((p.post_title, p.num_comments) == (latest[p.post_id].title, latest[p.post_id].num_comments) for p in posts)
    assert {len(p.post_text_embedding) for p in posts if p.post_text_embedding is not None} == {50}
    assert spark.read.parquet(f"{tmp_path}/posts").count() == len(posts)
    counts = spark.read.parquet(f"{_newest_run(spark, 'multi_channel_poll_ingest')}/new_post_counts").collect()
    channels = [r.subreddit for r in spark.read.parquet(f"{sf001}/channels.parquet").collect()]
    assert {r.subreddit: r.new_posts for r in counts} == {c: list(accepted.values()).count(c) for c in channels}


def test_one_channel_stores_only_posts_newer_than_its_mark(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/submission_feed.parquet")
    posts = sorted({(r.created_utc, r.id) for r in feed.where("subreddit = 'AskAnything'").collect()}, reverse=True)
    authored = {r.id for r in feed_jobs.latest_post_snapshot(spark, sf001).where("author IS NOT NULL").collect()}
    os.symlink(f"{sf001}/submission_feed.parquet", f"{tmp_path}/submission_feed.parquet")
    points = spark.read.parquet(f"{sf001}/metric_points.parquet").limit(1)
    # The newest stored post is as old as the channel's sixth newest.
    stored = points.withColumns({"measurement": F.lit("marked"), "post_timestamp": F.lit(posts[5][0])})
    stored.write.parquet(f"{tmp_path}/metric_points.parquet")
    for measurement, listed in (("marked", posts[:5]), ("empty", posts[:20])):
        found = ingest_jobs.single_channel_incremental_ingest(spark, str(tmp_path), measurement=measurement, store_dir=f"{tmp_path}/{measurement}")
        rows = found.collect()
        assert sorted(r.post_id for r in rows) == sorted({i for _, i in listed} & authored)
        assert {r.measurement for r in rows} <= {measurement}
        assert spark.read.parquet(f"{tmp_path}/{measurement}").count() == len(rows)


def test_appended_points_join_the_stored_ones_unchanged(spark, sf0001, tmp_path):
    stored = spark.read.schema(METRIC_POINT).parquet(f"{sf0001}/metric_points.parquet")
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet").where("author IS NOT NULL")
    both = ingest_jobs.metric_point_append(spark, sf0001, measurement="appended", store_dir=f"{tmp_path}/points")
    old = both.where("measurement <> 'appended'")
    assert old.exceptAll(stored).count() == 0 and stored.exceptAll(old).count() == 0
    wanted = feed.select("id", "fetched_at", "num_comments", F.length("title").cast("long"), F.replace("title", F.lit("'"), F.lit("''")))
    new = both.where("measurement = 'appended'").select("post_id", "time", "num_comments", "post_title_length", "post_title")
    assert new.exceptAll(wanted).count() == 0 and wanted.exceptAll(new).count() == 0


def test_summary_counts_rows_and_known_values(spark, odd):
    store = spark.read.parquet(f"{odd}/post_store.parquet").toPandas()
    summary = {r.column_name: r for r in store_jobs.dataset_summary(spark, odd).collect()}
    assert [r.column_name for r in sorted(summary.values(), key=lambda r: r.position)] == list(store.columns)
    assert {name: (r.row_count, r.non_null) for name, r in summary.items()} == {c: (len(store), store[c].notna().sum()) for c in store.columns}
