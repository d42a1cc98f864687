"""Vectors guessed from spelling: near the right word, the same everywhere, and used by text embedding."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.operators.embedding import embed
from postflow.plans.vocabulary_jobs import OOV_OCCURRENCES_SQL, oov_vectors
from tests.compare import assert_same_rows


def _cosine(a, b):
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def test_unknown_words_can_take_part_in_a_text_vector(spark):
    vocab = spark.createDataFrame([("flower", [3.0, 0.0]), ("river", [0.0, 3.0])], "token string, vector array<double>")
    docs = spark.createDataFrame([(1, "flower Flower,"), (2, "river"), (3, " ")], "k long, text string")
    found = {r.k: r.embedding for r in embed(docs, ["k"], F.col("text"), vocab, oov="spelling", dim=2).collect()}
    assert found[1] == pytest.approx([3.0, 0.0], abs=0.05) and found[2] == [0.0, 3.0] and found[3] is None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_words_with_one_wrong_letter_lie_near_the_right_word(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    found = oov_vectors(spark, tables)
    assert_same_rows(found.select("token", "occurrences"), tables, OOV_OCCURRENCES_SQL)
    known = {r.token: r.vector for r in spark.read.parquet(f"{tables}/word_vectors.parquet").collect()}
    opened: dict = {}
    for word in known:
        for i in range(len(word)):
            opened.setdefault((word[:i], word[i + 1 :]), set()).add(word)
    chance, words, nearer = np.random.default_rng(1), list(known), []
    for r in found.collect():
        alike = set().union(*[opened.get((r.token[:i], r.token[i + 1 :]), ()) for i in range(len(r.token))])
        if len(r.token) >= 6 and len(alike) == 1:
            nearer.append(_cosine(r.vector, known[alike.pop()]) > _cosine(r.vector, known[words[chance.integers(len(words))]]))
    assert len(nearer) > 100 and np.mean(nearer) > 0.9
