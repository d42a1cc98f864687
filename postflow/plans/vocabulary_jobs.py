"""Jobs about the words of landed posts and the vocabulary of word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import full_text, whitespace_tokens
from postflow.operators.embedding import EMBEDDING_DIM
from postflow.operators.spelling import guessed_vectors
from postflow.sources.tables import read_table


def oov_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the landed posts that the vocabulary lacks, how often it occurs, and a vector guessed from its spelling.

    Each distinct (id, title, body) counts once; words keep case and punctuation.
    """
    feed = read_table(spark, tables_dir, "submission_feed")
    vocab = read_table(spark, tables_dir, "word_vectors")
    texts = feed.select("id", "title", "selftext").distinct()
    tokens = texts.select(F.explode(whitespace_tokens(full_text("title", "selftext"))).alias("token"))
    unknown = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")).join(vocab.select("token"), "token", "left_anti")
    return unknown.join(guessed_vectors(unknown, vocab, EMBEDDING_DIM), "token").select("token", "occurrences", "vector")


OOV_OCCURRENCES_SQL = r"""
WITH texts AS (SELECT DISTINCT id, title, selftext FROM submission_feed),
tokens AS (SELECT unnest(regexp_extract_all(title || ' ' || selftext, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS token FROM texts)
SELECT token, count(*) AS occurrences FROM tokens
WHERE token NOT IN (SELECT token FROM word_vectors) GROUP BY token
"""
