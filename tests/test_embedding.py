"""Mean word vectors on hand-built texts and vocabularies."""

from __future__ import annotations

from pyspark.sql import functions as F

from postflow.operators.embedding import embed


def _vocab(spark):
    return spark.createDataFrame([("a", [3.0, 0.0]), ("b", [0.0, 3.0])], "token string, vector array<double>")


def _embed(spark, texts, oov="zero"):
    docs = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    out = embed(docs, ["k"], F.col("text"), _vocab(spark), oov=oov, dim=2)
    return {r.k: r.embedding for r in out.collect()}


def test_repeats_count_each_time(spark):
    assert _embed(spark, ["a a b"])[0] == [2.0, 1.0]


def test_unknown_tokens_zero_or_skipped(spark):
    assert _embed(spark, ["a z"])[0] == [1.5, 0.0]
    assert _embed(spark, ["a z"], oov="skip")[0] == [3.0, 0.0]
    assert _embed(spark, ["z"], oov="skip")[0] is None
    assert _embed(spark, ["z"])[0] == [0.0, 0.0]


def test_blank_text_is_null_and_case_is_kept(spark):
    got = _embed(spark, ["   \t ", "A a", "a b"])
    assert got[0] is None
    assert got[1] == [1.5, 0.0]
    assert got[2] == [1.5, 1.5]


def test_every_distinct_text_of_a_post_is_embedded_once(spark, sf0001):
    from postflow.plans import store_jobs

    out = store_jobs.text_embedding(spark, sf0001)
    keys = out.select("id", "title", "selftext").distinct().count()
    assert keys == out.count()
