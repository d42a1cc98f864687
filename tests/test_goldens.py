"""Recorded golden values and hand-built edge cases."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from postflow.operators.records import MISSING_AUTHOR, rejected_submissions
from postflow.operators.sampling import class_balance, with_split

# Recorded values: the class balance printed by a real training run, as distinct
# posts per channel and split with their percentages.
GOLDEN_BALANCE = {
    ("train", "AskReddit"): (10789, 76.52),
    ("train", "food"): (574, 4.07),
    ("train", "pics"): (1194, 8.47),
    ("train", "worldnews"): (492, 3.49),
    ("train", "funny"): (1051, 7.45),
    ("test", "AskReddit"): (3669, 78.2),
    ("test", "food"): (184, 3.92),
    ("test", "pics"): (379, 8.08),
    ("test", "worldnews"): (149, 3.18),
    ("test", "funny"): (311, 6.63),
}


def _side(post_id: str) -> str:
    head = int(hashlib.md5(f"1234:{post_id}".encode()).hexdigest()[:8], 16)
    return "train" if head < 3221225472 else "test"


def test_class_balance_reproduces_the_recorded_percentages(spark):
    # Made-up post ids, chosen so each lands on the side the golden counts need.
    rows, i = [], 0
    for (split, channel), (count, _) in GOLDEN_BALANCE.items():
        got = 0
        while got < count:
            pid = f"g{i:07d}"
            i += 1
            if _side(pid) == split:
                rows.append((pid, channel))
                got += 1
    posts = with_split(spark.createDataFrame(rows, "post_id string, subreddit_name string"))
    out = {(r.split, r.subreddit_name): (r.post_count, r.percentage) for r in class_balance(posts).collect()}
    assert out == GOLDEN_BALANCE


def test_copies_count_once_and_an_id_in_two_channels_counts_in_both(spark):
    rows = [("a", "x"), ("a", "x"), ("b", "x"), ("b", "y")]
    posts = with_split(spark.createDataFrame(rows, "post_id string, subreddit_name string"))
    out = {(r.split, r.subreddit_name): r.post_count for r in class_balance(posts).collect()}
    side_a, side_b = _side("a"), _side("b")
    expected = {}
    for pid, ch, side in (("a", "x", side_a), ("b", "x", side_b), ("b", "y", side_b)):
        expected[(side, ch)] = expected.get((side, ch), 0) + 1
    assert out == expected


def test_true_as_the_majority_flag_decodes_from_index_zero(spark):
    from postflow.operators.models import fit_indexer

    rows = spark.createDataFrame([("True",)] * 3 + [("False",)] * 2, "is_nsfw string")
    indexer = fit_indexer(rows, "is_nsfw", "label")
    assert list(indexer.labels) == ["True", "False"]


def test_rejects_carry_their_reason(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/submission_feed.parquet")
    rej = rejected_submissions(feed)
    assert rej.count() == feed.where("author IS NULL").count() > 0
    assert rej.where(F.col("reason") != MISSING_AUTHOR).count() == 0


def test_approximate_balance_stays_close_to_exact(spark, sf001):
    from postflow.plans import store_jobs

    exact = {(r.split, r.subreddit_name): r.post_count for r in store_jobs.class_balance(spark, sf001).collect()}
    approx = store_jobs.class_balance_approx(spark, sf001).collect()
    assert {(r.split, r.subreddit_name) for r in approx} == set(exact)
    for r in approx:
        assert abs(r.post_count - exact[(r.split, r.subreddit_name)]) <= 0.05 * exact[(r.split, r.subreddit_name)]
    for split in ("train", "test"):
        assert abs(sum(r.percentage for r in approx if r.split == split) - 100.0) <= 0.1
