"""Mapping landed submissions to post records and metric points.

A submission without an author cannot be stored (the document store keys
the author name), so every mapping returns the accepted rows and a rejects
frame with a reason; jobs write the rejects and carry on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.flags import flag_string
from postflow.functions.text import code_points, quote_escape
from postflow.schemas import SUBMISSION_COLUMNS, VECTOR

MISSING_AUTHOR = "author missing: deleted account"


def has_author() -> Column:
    return F.col("author").isNotNull()


def rejected_submissions(feed: DataFrame, reason: str = MISSING_AUTHOR) -> DataFrame:
    """Submissions that cannot be stored, with the reason."""
    return feed.where(F.col("author").isNull()).select(
        *SUBMISSION_COLUMNS, F.lit(reason).alias("reason")
    )


def post_record_columns(embedding: Column | None = None, flag_as_string: bool = False) -> list[Column]:
    """Select list mapping a submission to the flat post record."""
    flag = flag_string("over_18") if flag_as_string else F.col("over_18")
    return [
        F.col("id").alias("post_id"),
        F.col("url"),
        F.col("author").alias("author_name"),
        F.col("subreddit").alias("subreddit_name"),
        F.col("title").alias("post_title"),
        F.col("selftext").alias("post_text"),
        (embedding if embedding is not None else F.lit(None).cast(VECTOR)).alias("post_text_embedding"),
        (code_points("title") + code_points("selftext")).alias("post_length"),
        F.col("score").alias("num_votes"),
        flag.alias("is_nsfw"),
        F.col("num_comments"),
        F.col("num_crossposts").alias("num_shares"),
        F.col("created_utc").alias("post_timestamp"),
        F.col("exec_time"),
    ]


def post_records(feed: DataFrame) -> DataFrame:
    """One post record per submission that has an author; copies stay copies."""
    return feed.where(has_author()).select(*post_record_columns())


def metric_field_columns() -> list[Column]:
    """Select list for the twelve fields of a metric point.

    The stored title has each single quote doubled, while its length is that
    of the raw title.
    """
    return [
        F.col("id").alias("post_id"),
        quote_escape("title").alias("post_title"),
        code_points("title").alias("post_title_length"),
        F.col("author").alias("post_author"),
        F.col("score").alias("post_score"),
        F.col("url").alias("post_url"),
        F.col("ups").alias("num_ups"),
        F.col("downs").alias("num_downs"),
        F.col("num_crossposts").alias("num_shares"),
        F.col("num_comments"),
        F.col("created_utc").alias("post_timestamp"),
        F.col("exec_time"),
    ]


def metric_records(feed: DataFrame) -> DataFrame:
    """The twelve metric fields per submission that has an author."""
    return feed.where(has_author()).select(*metric_field_columns())


def metric_points(feed: DataFrame, measurement: str = "submissions") -> DataFrame:
    """Full metric points: measurement, id tag, write time (the fetch time) and the fields."""
    return feed.where(has_author()).select(
        F.lit(measurement).alias("measurement"),
        F.col("id"),
        F.col("fetched_at").alias("time"),
        *metric_field_columns(),
    )
