"""How the votes and comments of posts changed between fetches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.sources.tables import read_table


def value_intervals(feed: DataFrame) -> DataFrame:
    """``id, valid_from, valid_to, score, num_comments``: a row for each time a post's values stayed the same.

    Records fetched at the same time form one state with the greatest of
    their values. An interval excludes its end; the latest has none.
    """
    states = feed.groupBy("id", "fetched_at").agg(F.max("score").alias("score"), F.max("num_comments").alias("num_comments"))
    in_order = Window.partitionBy("id").orderBy("fetched_at")
    values = F.struct("score", "num_comments")
    changed = states.withColumn("before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("before")))
    return changed.select("id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"), "score", "num_comments")


def values_at(intervals: DataFrame, at: Column) -> DataFrame:
    """``id, score, num_comments`` of every post as last fetched by ``at``; posts first fetched later are left out."""
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return intervals.where(valid).select("id", "score", "num_comments")


def post_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and comments of every landed post as intervals of validity."""
    return value_intervals(read_table(spark, tables_dir, "submission_feed"))


def post_values_at(spark: SparkSession, tables_dir: str, at: dt.datetime | str) -> DataFrame:
    """Votes and comments of all posts as they stood at ``at``."""
    return values_at(post_value_history(spark, tables_dir), F.lit(at).cast("timestamp"))


POST_VALUE_HISTORY_SQL = """
WITH states AS (SELECT id, fetched_at, max(score) AS score, max(num_comments) AS num_comments FROM submission_feed GROUP BY ALL),
changes AS (SELECT *, lag(score) OVER w IS NOT DISTINCT FROM score AND lag(num_comments) OVER w IS NOT DISTINCT FROM num_comments AS same
            FROM states WINDOW w AS (PARTITION BY id ORDER BY fetched_at))
SELECT id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to, score, num_comments
FROM changes WHERE NOT same
"""
