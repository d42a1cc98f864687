"""Ingest jobs: polls of the landed feed into the post store and the metric store.

A poll lists every active channel's newest posts, keeps those created
within the interval, resolves each accepted id to its latest landed record,
embeds the text and appends the records. Records without an author are
written to a rejects folder with a reason. Writes go to store folders
(partitioned by date so time-bounded readers prune); results are
checkpointed once and both written and returned from the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.text import full_text
from postflow.functions.time import utc_date
from postflow.operators import feed as feed_ops
from postflow.operators import listing
from postflow.operators.embedding import embed
from postflow.operators.records import (
    metric_points,
    post_record_columns,
    rejected_submissions,
)
from postflow.plans.feed_jobs import DEFAULT_CHANNEL, POLL_INTERVAL, accepted_posts
from postflow.schemas import (
    METRIC_POINT,
    METRIC_POINT_COLUMNS,
    POST_RECORD,
    POST_RECORD_COLUMNS,
    POST_STORE,
    POST_STORE_COLUMNS,
    SUBMISSION,
    SUBMISSION_COLUMNS,
)
from postflow.sources.stores import (
    append_partitioned,
    overwrite_partitions,
    read_newest_version,
    read_written,
    write_rejects,
    write_version,
)
from postflow.sources.tables import read_table
from postflow.workspace import new_run_dir, workspace_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    workspace_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _clock(feed: DataFrame, now: float | None):
    return F.lit(float(now)) if now is not None else feed_ops.newest_creation(feed)


def post_date(col: str = "post_timestamp"):
    return utc_date(F.col(col))


def embedded_post_records(records: DataFrame, vocab: DataFrame, flag_as_string: bool = False) -> DataFrame:
    """Post records (with text vectors) for submissions with an author; ``records`` keyed by ``id``."""
    good = records.where(F.col("author").isNotNull())
    emb = embed(good, ["id"], full_text("title", "selftext"), vocab, out="_emb")
    return emb.select(*post_record_columns(F.col("_emb"), flag_as_string))


def poll_records(spark: SparkSession, tables_dir: str, now: float | None, interval: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(feed, accepted ids, latest records of the accepted ids)`` of one poll."""
    feed = read_table(spark, tables_dir, "submission_feed")
    channels = read_table(spark, tables_dir, "channels")
    acc = accepted_posts(feed, channels, _clock(feed, now), interval)
    return feed, acc, feed_ops.lookup_records(feed, acc)


def _materialized_poll(spark: SparkSession, tables_dir: str, now: float | None, interval: float):
    """One poll with its accepted records computed once into the checkpoint folder."""
    feed, acc, records = poll_records(spark, tables_dir, now, interval)
    return feed, acc, materialize(records)


def multi_channel_poll_ingest(
    spark: SparkSession,
    tables_dir: str,
    now: float | None = None,
    interval: float = POLL_INTERVAL,
    store_dir: str | None = None,
) -> DataFrame:
    """One poll of all active channels, appended to the post store with text vectors.

    Also writes the rejects (accepted ids whose record has no author) and the
    number of new posts per configured channel, zero included.
    """
    run = new_run_dir(spark, "multi_channel_poll_ingest")
    store_dir = store_dir or f"{run}/post_store"
    _, acc, records = _materialized_poll(spark, tables_dir, now, interval)
    vocab = read_table(spark, tables_dir, "word_vectors")
    posts = materialize(embedded_post_records(records, vocab))
    write_rejects(rejected_submissions(records), f"{run}/rejects")
    append_partitioned(posts.withColumn("created_date", post_date()), store_dir, ["created_date"])
    channels = read_table(spark, tables_dir, "channels")
    per = acc.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n"))
    report = channels.select("subreddit").join(per, "subreddit", "left").select(
        "subreddit", F.coalesce("n", F.lit(0)).cast("bigint").alias("new_posts")
    )
    report.write.parquet(f"{run}/new_post_counts")
    return posts.select(*POST_RECORD_COLUMNS)


def single_channel_incremental_ingest(
    spark: SparkSession,
    tables_dir: str,
    channel: str = DEFAULT_CHANNEL,
    limit: int = 20,
    now: float | None = None,
    measurement: str = "submissions_2",
    store_dir: str | None = None,
) -> DataFrame:
    """Incremental ingest of one channel into the metric store.

    The stored mark (newest post time of ``measurement``) is read first; the
    channel's listing keeps only posts strictly newer, or all when the store
    holds none, and they are appended as metric points.
    """
    run = new_run_dir(spark, "single_channel_incremental_ingest")
    store_dir = store_dir or f"{run}/metric_store"
    feed = read_table(spark, tables_dir, "submission_feed")
    points = read_table(spark, tables_dir, "metric_points")
    mark_row = feed_ops.stored_mark(points, measurement).first()
    mark = mark_row["latest"] if mark_row else None
    listed = listing.listing_at(feed, None, _clock(feed, now), limit, channel=channel)
    acc = listed if mark is None else listed.where(F.col("created_utc") > F.lit(float(mark)))
    records = materialize(feed_ops.lookup_records(feed, acc))
    write_rejects(rejected_submissions(records), f"{run}/rejects")
    new_points = materialize(metric_points(records, measurement))
    append_partitioned(new_points.withColumn("date", utc_date(F.unix_micros("time") / 1_000_000)), store_dir, ["date"])
    return new_points.select(*METRIC_POINT_COLUMNS)


def dual_sink_ingest(
    spark: SparkSession,
    tables_dir: str,
    now: float | None = None,
    interval: float = POLL_INTERVAL,
    posts_dir: str | None = None,
    metrics_dir: str | None = None,
) -> DataFrame:
    """One poll written both as post records (with text vectors) and as metric points.

    Both sinks are partitioned by the poll's clock and written with dynamic
    partition overwrite, so a retried poll replaces its own partition and
    leaves each post once in each sink.
    """
    run = new_run_dir(spark, "dual_sink_ingest")
    posts_dir = posts_dir or f"{run}/post_store"
    metrics_dir = metrics_dir or f"{run}/metric_store"
    feed, _, records = _materialized_poll(spark, tables_dir, now, interval)
    clock = _clock(feed, now)
    vocab = read_table(spark, tables_dir, "word_vectors")
    posts = embedded_post_records(records, vocab).withColumn("poll_at", clock)
    points = metric_points(records, "submissions").withColumn("poll_at", clock)
    write_rejects(rejected_submissions(records), f"{run}/rejects")
    overwrite_partitions(posts, posts_dir, ["poll_at"])
    overwrite_partitions(points, metrics_dir, ["poll_at"])
    # Read back only this poll's partition: the sinks may hold earlier polls.
    this_poll = F.col("poll_at") == clock
    written_posts = read_written(spark, posts_dir, _with_poll(POST_RECORD)).where(this_poll).select(
        F.lit("posts").alias("sink"), "post_id", "post_title"
    )
    written_points = read_written(spark, metrics_dir, _with_poll(METRIC_POINT)).where(this_poll).select(
        F.lit("metrics").alias("sink"), "post_id", "post_title"
    )
    return written_posts.unionByName(written_points)


def _with_poll(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("poll_at", T.DoubleType())])


def fresh_ids(df: DataFrame) -> DataFrame:
    """Give rows new 24-hex-digit document ids: a random run prefix and a unique row counter."""
    prefix = uuid.uuid4().hex[:8]
    return df.withColumn(
        "_id", F.concat(F.lit(prefix), F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0"))
    )


def post_store_append(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append a post record per landed submission with an author; no de-duplication.

    New rows get fresh document ids, the flag as 'true'/'false', no vector,
    and are partitioned by creation date. Existing rows are never rewritten;
    the result is the store after the append.
    """
    run = new_run_dir(spark, "post_store_append")
    store_dir = store_dir or f"{run}/post_store_appended"
    feed = read_table(spark, tables_dir, "submission_feed")
    store = read_table(spark, tables_dir, "post_store")
    new_rows = fresh_ids(feed.where(F.col("author").isNotNull()).select(*post_record_columns(flag_as_string=True)))
    write_rejects(rejected_submissions(feed), f"{run}/rejects")
    append_partitioned(new_rows.withColumn("created_date", post_date()), store_dir, ["created_date"])
    appended = read_written(spark, store_dir, POST_STORE).select(*POST_STORE_COLUMNS)
    return store.unionByName(appended)


def metric_point_append(
    spark: SparkSession, tables_dir: str, measurement: str = "submissions", store_dir: str | None = None
) -> DataFrame:
    """Append a metric point per landed submission with an author; the store after the append."""
    run = new_run_dir(spark, "metric_point_append")
    store_dir = store_dir or f"{run}/metric_points_appended"
    feed = read_table(spark, tables_dir, "submission_feed")
    existing = read_table(spark, tables_dir, "metric_points")
    write_rejects(rejected_submissions(feed), f"{run}/rejects")
    append_partitioned(metric_points(feed, measurement).withColumn("date", utc_date(F.unix_micros("time") / 1_000_000)), store_dir, ["date"])
    appended = read_written(spark, store_dir, METRIC_POINT).select(*METRIC_POINT_COLUMNS)
    return existing.unionByName(appended)


DUMPED_SUBMISSION = T.StructType(
    [
        T.StructField("author", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("subreddit", T.StructType([T.StructField("display_name", T.StringType())])),
        *[f for f in SUBMISSION.fields if f.name not in ("author", "subreddit")],
        T.StructField("_broken", T.StringType()),
    ]
)
_DUMP_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_broken",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
}


def dumped_submissions(lines: DataFrame) -> DataFrame:
    """Feed records read from JSON lines (``value``), each with its ``line`` and whether that is ``whole``.

    The source nests the author's and the channel's name in objects. A line
    is whole if it is one complete JSON object with values of the declared
    types; blank lines are left out. The parser stops after the first object,
    so a line with anything behind it is told by counting what it holds.
    """
    parsed = lines.where(F.trim("value") != "").select(F.col("value").alias("line"), F.from_json("value", DUMPED_SUBMISSION, _DUMP_OPTIONS).alias("r"))
    nested = {"author": F.col("r.author.name"), "subreddit": F.col("r.subreddit.display_name")}
    fields = [nested.get(c, F.col(f"r.{c}")).alias(c) for c in SUBMISSION_COLUMNS]
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1, F.lit(False))
    whole = F.col("r").isNotNull() & F.col("r._broken").isNull() & alone
    return parsed.select("line", whole.alias("whole"), *fields)


def ingest_json_dump(lines: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Append the submissions of a JSON dump to the post store; the post records appended.

    ``lines`` is the dump as ``spark.read.text`` gives it. Lines broken by an
    interrupted write go to a quarantine folder with their full text, records
    without an author to the rejects with a reason. Repeated records stay.
    """
    run = new_run_dir(lines.sparkSession, "ingest_json_dump")
    read = materialize(dumped_submissions(lines))
    read.where(~F.col("whole")).select("line").write.parquet(f"{run}/quarantine")
    records = read.where("whole").select(*SUBMISSION_COLUMNS)
    write_rejects(rejected_submissions(records), f"{run}/rejects")
    posts = records.where(F.col("author").isNotNull()).select(*post_record_columns())
    append_partitioned(posts.withColumn("created_date", post_date()), store_dir or f"{run}/post_store", ["created_date"])
    return posts


def _current_store(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """The newest version in ``store_dir``, or the landed post store if there is none.

    Merged stores hold one row per post and no document ids; there the post id serves as one.
    """
    store = read_newest_version(spark, store_dir, POST_STORE)
    if store is None:
        return read_table(spark, tables_dir, "post_store")
    return store.withColumn("_id", F.coalesce("_id", "post_id"))


def post_store_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the landed feed into the post store so every post is held once.

    An id in the feed takes its latest fetched record (records without an
    author are ignored and reported); it keeps the stored vector when the
    store holds the same title and text with a vector. Ids only in the store
    keep one of their stored rows. The merged store is written to
    ``store_dir`` as a new version, which replaces the old one for readers;
    the next merge into that folder starts from it.
    """
    run = new_run_dir(spark, "post_store_upsert")
    store_dir = store_dir or f"{run}/post_store"
    feed = read_table(spark, tables_dir, "submission_feed")
    store = _current_store(spark, tables_dir, store_dir)
    write_rejects(rejected_submissions(feed), f"{run}/rejects")
    latest = feed_ops.latest_records(feed.where(F.col("author").isNotNull()))
    incoming = latest.select(*[c for c in post_record_columns(flag_as_string=True)])
    vectors = (
        store.where(F.col("post_text_embedding").isNotNull())
        .groupBy("post_id", "post_title", "post_text")
        .agg(F.max("post_text_embedding").alias("_stored"))
    )
    merged_feed = incoming.join(vectors, ["post_id", "post_title", "post_text"], "left").withColumn(
        "post_text_embedding", F.col("_stored")
    ).drop("_stored")
    fields = [c for c in POST_STORE_COLUMNS if c not in ("_id", "post_id")]
    store_only = (
        store.join(incoming.select("post_id"), "post_id", "left_anti")
        .groupBy("post_id")
        .agg(F.max(F.struct(*fields)).alias("r"))
        .select("post_id", *[F.col(f"r.{c}").alias(c) for c in fields])
    )
    cols = [c for c in POST_STORE_COLUMNS if c != "_id"]
    merged = merged_feed.select(*cols).unionByName(store_only.select(*cols))
    return spark.read.schema(merged.schema).parquet(write_version(merged, store_dir))


def embedding_backfill(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fill in missing text vectors of stored posts and write the documents back.

    Only documents without a vector are tokenized and embedded; the rest
    pass through untouched. The documents become a new version of the store in
    ``store_dir``, from which the next backfill into that folder starts.
    """
    run = new_run_dir(spark, "embedding_backfill")
    store_dir = store_dir or f"{run}/post_store"
    store = _current_store(spark, tables_dir, store_dir)
    vocab = read_table(spark, tables_dir, "word_vectors")
    missing = store.where(F.col("post_text_embedding").isNull())
    filled = embed(missing, ["_id"], full_text("post_title", "post_text"), vocab, out="_emb").withColumn(
        "post_text_embedding", F.col("_emb")
    ).drop("_emb").withColumn("embedded_now", F.lit(True))
    kept = store.where(F.col("post_text_embedding").isNotNull()).withColumn("embedded_now", F.lit(False))
    updated = kept.unionByName(filled.select(*kept.columns))
    written = spark.read.schema(updated.schema).parquet(write_version(updated, store_dir))
    return written.select("_id", "post_id", "post_text_embedding", "embedded_now")
