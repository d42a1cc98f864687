"""Declared schemas of every table the jobs read or write.

Reading with a declared schema (never an inferred one) pins column types,
lets Parquet prune columns, and makes a malformed landing fail loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _B, _TS, _I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType(), T.IntegerType()
VECTOR = T.ArrayType(T.DoubleType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SUBMISSION = _struct(
    ("id", _S), ("url", _S), ("author", _S), ("subreddit", _S), ("title", _S), ("selftext", _S),
    ("score", _L), ("ups", _L), ("downs", _L), ("over_18", _B), ("num_comments", _L),
    ("num_crossposts", _L), ("created_utc", _D), ("exec_time", _D), ("fetched_at", _TS),
)

POST_STORE = _struct(
    ("_id", _S), ("post_id", _S), ("url", _S), ("author_name", _S), ("subreddit_name", _S),
    ("post_title", _S), ("post_text", _S), ("post_text_embedding", VECTOR), ("post_length", _L),
    ("num_votes", _L), ("is_nsfw", _S), ("num_comments", _L), ("num_shares", _L),
    ("post_timestamp", _D), ("exec_time", _D),
)

# A post record as mapped from one landed submission (the flag still boolean).
POST_RECORD = _struct(
    ("post_id", _S), ("url", _S), ("author_name", _S), ("subreddit_name", _S), ("post_title", _S),
    ("post_text", _S), ("post_text_embedding", VECTOR), ("post_length", _L), ("num_votes", _L),
    ("is_nsfw", _B), ("num_comments", _L), ("num_shares", _L), ("post_timestamp", _D), ("exec_time", _D),
)

METRIC_FIELDS = _struct(
    ("post_id", _S), ("post_title", _S), ("post_title_length", _L), ("post_author", _S),
    ("post_score", _L), ("post_url", _S), ("num_ups", _L), ("num_downs", _L), ("num_shares", _L),
    ("num_comments", _L), ("post_timestamp", _D), ("exec_time", _D),
)

METRIC_POINT = T.StructType(
    [T.StructField("measurement", _S), T.StructField("id", _S), T.StructField("time", _TS)]
    + list(METRIC_FIELDS.fields)
)

POLL_TICK = _struct(
    ("poll_id", _L), ("scheduled_at", _TS), ("started_at", _TS), ("worker", _S), ("interval_s", _D),
)

SCORE_REQUEST = _struct(
    ("request_id", _L), ("received_at", _TS), ("model", _S), ("subreddit_name", _S), ("post_title", _S),
    ("post_text", _S), ("is_nsfw", _S), ("num_votes", _S), ("num_comments", _S), ("num_shares", _S),
)

XY_POINT = _struct(("dataset", _S), ("x", _D), ("y", _D))

CHANNEL = _struct(("subreddit", _S), ("poll_limit", _I), ("active", _B), ("added_at", _TS))

WORD_VECTOR = _struct(("token", _S), ("vector", VECTOR))

TABLES: dict[str, T.StructType] = {
    "submission_feed": SUBMISSION,
    "post_store": POST_STORE,
    "metric_points": METRIC_POINT,
    "poll_ticks": POLL_TICK,
    "score_requests": SCORE_REQUEST,
    "xy_points": XY_POINT,
    "channels": CHANNEL,
    "word_vectors": WORD_VECTOR,
}

SUBMISSION_COLUMNS = SUBMISSION.fieldNames()
POST_STORE_COLUMNS = POST_STORE.fieldNames()
POST_RECORD_COLUMNS = POST_RECORD.fieldNames()
METRIC_POINT_COLUMNS = METRIC_POINT.fieldNames()
