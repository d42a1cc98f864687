"""Streams equal their batch counterparts, resume from checkpoints and replay idempotently."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from postflow.operators.records import metric_points, post_records
from postflow.sources.stores import overwrite_partitions
from postflow.streaming import ingest, windows
from postflow.streaming.common import StreamPaths, state_before


def _fresh() -> StreamPaths:
    return StreamPaths(tempfile.mkdtemp(prefix="postflow-stream-"))


def test_stream_ingest_equals_batch_and_resumes_without_repeats(spark, sf0001):
    paths = _fresh()
    first = ingest.stream_ingest(spark, sf0001, root=paths.root)
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet")
    expected = post_records(feed).drop("post_text_embedding")
    got = first.drop("post_text_embedding", "fetched_at")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # A restart on the same checkpoint finds nothing new and writes nothing twice.
    again = ingest.stream_ingest(spark, sf0001, root=paths.root)
    assert again.count() == first.count()
    emb = first.where(F.col("post_text_embedding").isNotNull()).select(F.size("post_text_embedding").alias("n"))
    assert emb.where("n != 50").count() == 0


def test_replayed_batch_lands_once(spark, sf0001):
    paths = _fresh()
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet")
    batch = metric_points(feed).withColumn("batch_id", F.lit(3))
    overwrite_partitions(batch, paths.sink("metrics"), ["batch_id"])
    overwrite_partitions(batch, paths.sink("metrics"), ["batch_id"])  # the replay
    assert spark.read.parquet(paths.sink("metrics")).count() == metric_points(feed).count()


def _simulate_minutes(rows, base_mark):
    """The high-water rule applied minute batch by minute batch, in time order."""
    by_minute = {}
    for r in rows:
        by_minute.setdefault(int(r.fetched_at.replace(tzinfo=dt.timezone.utc).timestamp() // 60), []).append(r)
    mark, out = base_mark, []
    for minute in sorted(by_minute):
        written = [r for r in by_minute[minute] if r.author is not None and (mark is None or r.created_utc > mark)]
        out += written
        if written:
            newest = max(r.created_utc for r in written)
            mark = newest if mark is None else max(mark, newest)
    return out


def test_stream_incremental_matches_minute_by_minute_rule(spark, sf001):
    paths = _fresh()
    got = ingest.stream_incremental(spark, sf001, root=paths.root)
    feed = spark.read.parquet(f"{sf001}/submission_feed.parquet").collect()
    base = spark.read.parquet(f"{sf001}/metric_points.parquet").agg(F.max("post_timestamp")).first()[0]
    want = sorted((r.id, r.fetched_at, r.created_utc) for r in _simulate_minutes(feed, base))
    have = sorted((r.post_id, r.time, r.post_timestamp) for r in got.collect())
    assert have == want


def test_stream_dual_sink_writes_each_record_once_per_sink(spark, sf0001):
    out = ingest.stream_dual_sink(spark, sf0001, root=_fresh().root)
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet").where("author IS NOT NULL")
    n = feed.count()
    assert out.where("sink = 'posts'").count() == n and out.where("sink = 'metrics'").count() == n
    escaped = out.where("sink = 'metrics'").where(F.instr("post_title", "'") > 0)
    assert escaped.where(~F.col("post_title").contains("''")).count() == 0


def test_window_stream_equals_batch_windows(spark, sf0001):
    got = windows.stream_window_metrics(spark, sf0001, root=_fresh().root)
    pts = spark.read.parquet(f"{sf0001}/metric_points.parquet").where("measurement = 'submissions'")
    want = windows.window_metrics(pts)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="postflow-tables-")
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet")
    feed.repartition(3).write.parquet(f"{tables}/submission_feed.parquet")
    spark.read.parquet(f"{sf0001}/word_vectors.parquet").write.parquet(f"{tables}/word_vectors.parquet")
    out = ingest.stream_ingest(spark, tables, root=_fresh().root)
    assert out.count() == feed.where("author IS NOT NULL").count()


def test_high_water_mark_carries_across_micro_batches(spark, sf001):
    import os

    import pyarrow.parquet as pq

    # The feed landed day by day: one file per fetch day, written in time order.
    tables = tempfile.mkdtemp(prefix="postflow-daily-")
    folder = f"{tables}/submission_feed.parquet"
    os.makedirs(folder)
    table = pq.read_table(f"{sf001}/submission_feed.parquet")
    feed = spark.read.parquet(f"{sf001}/submission_feed.parquet")
    days = sorted({r.d for r in feed.select(F.to_date("fetched_at").alias("d")).distinct().collect()})
    frame = table.to_pandas()
    day_of = frame["fetched_at"].dt.tz_convert("UTC").dt.date
    for i, day in enumerate(days):
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(table.take(list(frame.index[day_of == day])), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    os.symlink(f"{sf001}/metric_points.parquet", f"{tables}/metric_points.parquet")
    paths = _fresh()
    got = ingest.stream_incremental(spark, tables, root=paths.root, max_files_per_trigger=1)
    base = spark.read.parquet(f"{sf001}/metric_points.parquet").agg(F.max("post_timestamp")).first()[0]
    want = sorted((r.id, r.fetched_at, r.created_utc) for r in _simulate_minutes(feed.collect(), base))
    have = sorted((r.post_id, r.time, r.post_timestamp) for r in got.collect())
    assert have == want
    assert spark.read.parquet(paths.sink("metrics")).select("batch_id").distinct().count() > 1


def test_batch_replayed_after_one_sink_lands_once_in_each(spark, sf0001):
    paths = _fresh()
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet")
    vocab = spark.read.parquet(f"{sf0001}/word_vectors.parquet")
    ingest.write_dual_batch(feed, 0, vocab, paths, sinks=("posts",))  # fails before the metric sink
    ingest.write_dual_batch(feed, 0, vocab, paths)  # the replay
    n = feed.where("author IS NOT NULL").count()
    assert spark.read.parquet(paths.sink("posts")).count() == n
    assert spark.read.parquet(paths.sink("metrics")).count() == n


def test_mark_does_not_depend_on_where_a_minute_is_cut(spark, sf001, tmp_path):
    import os

    # Both records of one minute beat the mark of the stored points, whichever file brings them.
    feed = spark.read.parquet(f"{sf001}/submission_feed.parquet").where("author IS NOT NULL")
    minute = dt.datetime(2026, 5, 10, 12, 0)
    rows = [r.asDict() | {"fetched_at": minute + dt.timedelta(seconds=9 * i), "created_utc": 1_790_000_000.0 - i} for i, r in enumerate(feed.limit(2).collect())]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], feed.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/submission_feed.parquet")
    os.symlink(f"{sf001}/metric_points.parquet", f"{tmp_path}/metric_points.parquet")
    root = _fresh().root
    assert ingest.stream_incremental(spark, str(tmp_path), root=root, max_files_per_trigger=1).count() == 2
    # After a restart, an older post of a later minute stays behind the mark.
    late = rows[1] | {"fetched_at": minute + dt.timedelta(minutes=1)}
    spark.createDataFrame([late], feed.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/submission_feed.parquet")
    assert ingest.stream_incremental(spark, str(tmp_path), root=root).count() == 2


def test_channel_ingest_takes_what_polls_would_take(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet")
    active = [r.subreddit for r in spark.read.parquet(f"{sf0001}/channels.parquet").where("active").collect()]
    age = F.unix_micros("fetched_at") / F.lit(1e6) - F.col("created_utc")
    expected = post_records(feed.where(F.col("subreddit").isin(active) & (age < 300))).drop("post_text_embedding")
    root = _fresh().root
    for _ in range(2):  # a restart repeats nothing
        got = ingest.stream_channel_ingest(spark, sf0001, interval=300, root=root).drop("post_text_embedding", "fetched_at")
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert 0 < expected.count() < post_records(feed).count()


def test_late_points_become_corrections_however_batches_are_cut(spark, sf0001, tmp_path):
    points = spark.read.parquet(f"{sf0001}/metric_points.parquet")
    table = f"{tmp_path}/metric_points.parquet"
    for part in points.randomSplit([0.5, 0.5], seed=3):
        part.coalesce(1).write.mode("append").parquet(table)
    paths = _fresh()
    whole = windows.stream_window_metrics_late(spark, sf0001).drop("fetch_time_mean")
    for _ in range(2):  # a restart counts nothing twice
        cut = windows.stream_window_metrics_late(spark, str(tmp_path), root=paths.root, max_files_per_trigger=1).drop("fetch_time_mean")
        assert cut.exceptAll(whole).count() == 0 and whole.exceptAll(cut).count() == 0
    assert whole.agg(F.sum("post_count")).first()[0] == points.where("measurement = 'submissions'").count()
    # The newest row of each published window and correction is its final one; only windows still open are missing.
    for sink, late in (("windows", False), ("corrections", True)):
        published = spark.read.parquet(paths.sink(sink))
        newest = published.groupBy("window_start", "late").agg(F.max_by("post_count", "batch_id").alias("post_count"))
        final = whole.where(F.col("late") == late).select("window_start", "late", "post_count")
        assert newest.exceptAll(final).count() == 0
        newest_point = points.where("measurement = 'submissions'").agg(F.max("time")).first()[0]
        closed = final if late else final.where(F.col("window_start") <= F.lit(newest_point - dt.timedelta(minutes=20)))
        assert closed.exceptAll(newest).count() == 0


def test_late_micro_batches_read_no_more_state_than_early_ones(spark, sf0001, tmp_path):
    """Twelve files, one a micro-batch: the last one finds its predecessor's state in as many files as the second does."""
    import os

    for name in ("metric_points", "submission_feed"):
        os.makedirs(f"{tmp_path}/{name}")
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        for part in rows.randomSplit([1.0] * 12, seed=5):
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/{name}.parquet")
    os.symlink(f"{sf0001}/metric_points.parquet", f"{tmp_path}/submission_feed/metric_points.parquet")
    marks, sums = _fresh(), _fresh()
    ingest.stream_incremental(spark, f"{tmp_path}/submission_feed", root=marks.root, max_files_per_trigger=1)
    windows.stream_window_metrics_late(spark, f"{tmp_path}/metric_points", root=sums.root, max_files_per_trigger=1)
    for folder, schema in ((marks.sink("minutes"), "minute long"), (sums.sink("sums"), "post_count long")):
        assert [len(state_before(spark, folder, batch, schema).inputFiles()) for batch in (0, 1, 11)] == [0, 1, 1]
