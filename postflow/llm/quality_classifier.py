"""A quality classifier that learns from heuristics instead of labelled documents.

Cheap heuristic labellers vote on every document, the label model weighs
them against each other, and the resulting probabilities label a bounded
sample. A linear scorer over hashed words and word shapes learns from that
sample and then scores every document, so it also judges documents on which
all heuristics abstain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from math import log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postflow.llm.label_model import estimate, posterior_column, vote
from postflow.llm.words import whole_text

#: Rows the scorer learns from, at most about half of them bad documents.
TRAINING_ROWS = 20_000
#: The sample is bounded, and so is the number of tasks that learn from it.
TRAINING_TASKS = 8
FEATURES = 1 << 16
#: Fine enough that no class of documents is too large to be sampled.
_PARTS = 1 << 52
#: Word variety falls with length, so longer texts are measured in windows of this many words.
WINDOW = 500
#: Passages of this many words are looked for again in the whole of a longer text.
_PASSAGE = 8
_SYMBOLS = list(b"#*$%&|<>{}[]\\^~=_")
#: A task remembers this many words of at most so many bytes.
_REMEMBERED, _LONGEST = 200_000, 40
_FIGURES = ("words", "varied", "chars", "symbols", "shouts", "capitals")


class Scorer(NamedTuple):
    """A linear scorer: the weight of each feature's share and the log odds without any."""

    weights: np.ndarray
    intercept: float


def varied_words(tokens: list[bytes]) -> int:
    """Distinct words of a text, or as many as a longer one would have if variety did not fall with length.

    That is the mean share over windows that cover the whole text. Passages
    repeated further apart than a window show in no window, so the share of
    distinct passages is the most it can be.
    """
    n = len(tokens)
    if n <= WINDOW:
        return len(set(tokens))
    starts = [*range(0, n - WINDOW, WINDOW), n - WINDOW]
    in_windows = sum(len(set(tokens[i : i + WINDOW])) for i in starts) / (WINDOW * len(starts))
    hashes = np.fromiter(map(hash, tokens), np.int64, n)
    passages = np.zeros(n - _PASSAGE + 1, np.int64)
    for i in range(_PASSAGE):
        passages = passages * 1_000_003 + hashes[i : i + len(passages)]
    return int(n * min(in_windows, len(np.unique(passages)) / len(passages)))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in _FIGURES]))
def _figures(texts: pd.Series) -> pd.DataFrame:
    """What the labellers look at, counted in one pass over each text."""
    rows = []
    for text in texts:
        data = text.encode()
        tokens, seen = data.split(), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        rows.append((len(tokens), varied_words(tokens), len(text), seen[_SYMBOLS].sum(), seen[ord("!")], seen[ord("A") : ord("Z") + 1].sum()))
    return pd.DataFrame(rows, columns=_FIGURES, dtype="int64")


def heuristic_votes(figures: str) -> Column:
    """One character per labeller: ``-`` bad, ``0`` abstains, ``+`` good."""
    n, varied, chars, symbols, shouts, capitals = (F.col(f"{figures}.{name}") for name in _FIGURES)
    never = F.lit(False)
    return F.concat(
        vote(symbols * 10 > n, never),
        vote(symbols * 50 > chars, never),
        vote((shouts * 3 > n) & (n > 5), never),
        vote((capitals * 3 > chars) & (n > 5), never),
        vote((varied * 10 < n * 3) & (n >= 50), never),
        vote((varied * 10 < n * 4) & (n >= 50), never),
        vote(never, (symbols == 0) & (capitals * 10 < F.greatest(chars, F.lit(1))) & (varied * 2 >= n)),
    )


def _kind(character: str) -> str:
    return "a" if character.islower() else "A" if character.isupper() else "0" if character.isnumeric() else character


def word_features(word: bytes) -> tuple[int, int]:
    """Hashed features of a word: itself and its shape, in which a run of letters of one case or of digits is one character."""
    shape = "".join(kind if kind in "aA0" else "".join(run) for kind, run in groupby(map(_kind, word.decode())))
    return crc32(word) % FEATURES, crc32(b"shape " + shape.encode()) % FEATURES


def _variety(varied: int, n: int) -> int:
    """The feature for how little a text repeats its words."""
    return crc32(b"variety %d" % (varied * 10 // n)) % FEATURES


@F.udf(VectorUDT())
def _shares(text):
    """Each feature's share in a text; words, shapes and variety make up a third each."""
    tokens = text.encode().split()
    counts, found = Counter(tokens), Counter()
    n = max(len(tokens), 1)
    found[_variety(varied_words(tokens), n)] = n
    for word, times in counts.items():
        for feature in word_features(word):
            found[feature] += times
    return Vectors.sparse(FEATURES, {feature: times / (3 * n) for feature, times in found.items()})


class _WordWeights(dict):
    """The scorer's weight of each word, computed once for common words."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        own, shape = word_features(word)
        weight = float(self.weights[own] + self.weights[shape])
        if len(word) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = weight
        return weight


def _log_odds(text: Column, weights: np.ndarray, intercept: float) -> Column:
    """The linear scorer's log odds that a text is good."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of_word = _WordWeights(weights)

        def log_odds(text: str) -> float:
            tokens = text.encode().split()
            n = max(len(tokens), 1)
            total = sum(map(of_word.__getitem__, tokens))
            return intercept + (total + n * float(weights[_variety(varied_words(tokens), n)])) / (3 * n)

        for texts in batches:
            yield pd.Series([log_odds(text) for text in texts], dtype="float64")

    return scored(text)


def train(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> Scorer | None:
    """Fit the scorer on weak labels; None if there are no documents.

    Vote patterns are counted over all documents. The sample then takes
    documents by hash, bad and good ones at their own rates, so that rare bad
    documents are well represented. The intercept makes up for the difference
    of the rates, so a quality means the same however large the corpus is.
    """
    text = whole_text()
    voted = docs.select("doc_id", text.alias("text"), _figures(text).alias("figures")).withColumn("votes", heuristic_votes("figures"))
    seen = voted.groupBy("votes").count().orderBy("votes").collect()
    if not seen:
        return None
    posteriors, _ = estimate([r[0] for r in seen], [r[1] for r in seen])
    n_bad = sum(r[1] for r in seen if posteriors[r[0]] < 0.5)
    n_good = sum(r[1] for r in seen) - n_bad
    rate = [int(_PARTS * min(1.0, training_rows / 2 / max(n, 1))) for n in (n_bad, n_good)]
    good = posterior_column(posteriors, F.col("votes"))
    sample = (
        voted.withColumn("good", good)
        .withColumn("label", (F.col("good") >= 0.5).cast("double"))
        .where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(_PARTS)) < F.when(F.col("label") == 0, rate[0]).otherwise(rate[1]))
        .select("text", "label", (F.abs(F.col("good") - 0.5) * 2 + 1e-6).alias("weight"))
        .repartition(TRAINING_TASKS)
    )
    rows = sample.select("label", "weight", _shares("text").alias("shares")).persist()
    learner = LogisticRegression(featuresCol="shares", weightCol="weight", regParam=1e-4, maxIter=40)
    try:
        model = learner.fit(rows)
    finally:
        rows.unpersist()
    return Scorer(model.coefficients.toArray(), model.intercept + log(rate[0] / rate[1]))


def score(docs: DataFrame, model: Scorer | None, least_quality: float = 0.5) -> DataFrame:
    """Add ``quality`` (probability of being good) and ``kept`` to every document.

    Null and empty texts have no words to hold against them and are scored
    like any other text. Input columns named ``quality`` or ``kept`` are replaced.
    """
    if model is None:
        return docs.withColumns({"quality": F.lit(None).cast("double"), "kept": F.lit(False)})
    odds = _log_odds(whole_text(), model.weights, model.intercept)
    return docs.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("kept", F.col("quality") >= least_quality)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality and verdict of every document in the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score(docs, train(docs)).select("doc_id", "quality", "kept")
