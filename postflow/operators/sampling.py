"""The deterministic train/test split and the class balance report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_SEED = 1234
TRAIN_FRACTION = 0.75


def train_threshold(train_fraction: float = TRAIN_FRACTION) -> int:
    return int(train_fraction * 2**32)


def is_train(post_id: Column | str, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    """True when the first 8 hex digits of md5('<seed>:' + post_id), read unsigned, fall below the fraction of 2^32.

    The rule depends on the post id alone -- not on partitioning or row
    order -- so every copy of a post lands on the same side and reruns agree.
    """
    pid = F.col(post_id) if isinstance(post_id, str) else post_id
    head = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), pid)), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") < F.lit(train_threshold(train_fraction))


def split_label(post_id: Column | str, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    return F.when(is_train(post_id, seed, train_fraction), F.lit("train")).otherwise(F.lit("test"))


def with_split(posts: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    return posts.withColumn("split", split_label("post_id", seed, train_fraction))


def class_balance(posts: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct posts per (split, channel) and their percentage of the split's total.

    The total is the sum of the per-channel counts (an id in two channels
    counts in both). Exact counts use Spark's distinct aggregation (a
    shuffle keyed by split, channel and post id, so a hot channel spreads
    over tasks); ``approximate`` uses HyperLogLog++ sketches that merge
    map-side, for stores too large for exact distinct counts.
    """
    counted = F.approx_count_distinct("post_id", rsd) if approximate else F.countDistinct("post_id")
    per = posts.groupBy("split", "subreddit_name").agg(counted.cast("bigint").alias("post_count"))
    total = F.sum("post_count").over(Window.partitionBy("split"))
    return per.select(
        "split",
        "subreddit_name",
        "post_count",
        F.round(F.lit(100.0) * F.col("post_count") / total, 2).alias("percentage"),
    )
