"""Score texts for toxicity by how well two zstandard dictionaries compress them.

Both dictionaries share what zstandard finds frequent in ordinary text. The
ordinary one then holds words typical of ordinary texts, the toxic one words
typical of toxic texts. Ordinary passages therefore compress equally well
with both, and a passage that the toxic dictionary compresses better holds
toxic wording, including inflected or compound forms that no word list has.

The whole text is read in small overlapping windows. What counts is how many
of them the toxic dictionary compresses better by so many bytes, beyond the
number that ordinary texts of that length have by chance. Labelled texts that
the dictionaries were not trained on calibrate these thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.words import whole_text, words

#: Labelled texts to learn from, at most about half of them toxic.
TRAINING_ROWS = 20_000
_PARTS = 1 << 52
#: Windows of this many bytes start every so many bytes, so that any common word lies in one.
WINDOW, STEP = 40, 24
#: Bytes of frequent ordinary text in both dictionaries, and the passages it is chosen from.
_SHARED, _PASSAGES, _PASSAGE_WORDS = 32_768, 60_000, 16
_PASSAGE = r"(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){1,%d}" % _PASSAGE_WORDS
#: A word is typical of a class if it is this much more frequent there, by a likelihood ratio of at least this.
_RATIO, _SURE, _TYPICAL = 2, 12, 1000
#: Inflected and compound words are recognised by so many first letters.
_STEM = 5
#: Ends every window and starts both dictionaries: the fixed cost of a first match then always falls due.
_MARK = bytes(range(1, 17))
#: A window counts from so many bytes of difference on.
_GAINS = (1, 2, 3, 4, 5, 7)


class Detector(NamedTuple):
    """Both dictionaries, the share of ordinary windows with each gain, the weight of each measure, and the log odds without any."""

    ordinary: bytes
    toxic: bytes
    usual: list[float]
    weights: list[float]
    intercept: float


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Settings under which a window of ordinary text costs the same with both dictionaries."""
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=14, hash_log=15, search_log=6, min_match=5, target_length=1, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    known.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


def _windows(text: Column, ordinary: bytes, toxic: bytes) -> Column:
    """Number of windows of a text, and of those that the toxic dictionary compresses better by each gain."""

    @F.pandas_udf("array<long>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with_ordinary, with_toxic = _compressor(ordinary).compress, _compressor(toxic).compress

        def count(text: str) -> list[int]:
            data = b" %s " % b" ".join(text.lower().encode().split())
            starts = range(0, max(len(data) - WINDOW + STEP, 1), STEP)
            windows = (data[i : i + WINDOW] + _MARK for i in starts)
            gains = np.fromiter((len(with_ordinary(w)) - len(with_toxic(w)) for w in windows), np.int64, len(starts))
            return [len(gains), *((gains >= gain).sum() for gain in _GAINS)]

        for texts in batches:
            yield pd.Series([count(text) for text in texts])

    return counted(text)


def _measures(windows: Column, usual: list[float]) -> list[Column]:
    """For each gain, the windows beyond the usual number, in standard deviations and as a share."""
    total, found = F.get(windows, F.lit(0)), []
    for i, share in enumerate(usual, 1):
        beyond = F.greatest(F.get(windows, F.lit(i)) - total * share, F.lit(0.0))
        found += [F.log1p(beyond / F.sqrt(total * share + 1)), F.log1p(100 * beyond / total)]
    return found


def _typical_words(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Words and stems typical of ordinary and of toxic texts, the most typical last."""
    tokens = F.array_distinct(words(F.lower("text")))
    stems = F.transform(F.filter(tokens, lambda w: F.length(w) > _STEM), lambda w: F.substring(w, 1, _STEM))
    seen = texts.select("toxic", F.explode(F.array_distinct(F.concat(tokens, stems))).alias("word")).where(F.length("word") <= WINDOW)
    sizes = dict(texts.groupBy("toxic").count().collect())
    counts = seen.groupBy("word").agg(*[F.count(F.when(F.col("toxic") == c, 1)).alias(f"n{c}") for c in (0, 1)])
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    n0, n1 = F.col("n0"), F.col("n1")
    evidence = [F.when(n > 0, n * F.log(n / ((n0 + n1) * part))).otherwise(0) for n, part in ((n0, 1 - share), (n1, share)) if part]
    own = F.when(n1 * (1 - share) > _RATIO * (n0 + 1) * share, 1).when(n0 * share > _RATIO * (n1 + 1) * (1 - share), 0)
    typical = counts.select("word", own.alias("own"), (2 * sum(evidence, F.lit(0.0))).alias("sure")).where(f"own is not null and sure > {_SURE}")
    found = typical.orderBy(F.desc("sure"), "word").limit(_TYPICAL).collect()[::-1]
    return [row.word for row in found if row.own == 0], [row.word for row in found if row.own == 1]


def _frequent_text(texts: DataFrame) -> bytes:
    """What zstandard chooses as a dictionary for passages of ordinary text; all of it if there is little."""
    passages = texts.where("toxic = 0").select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_PASSAGE), F.lit(0))).alias("passage"))
    usual = passages.where(F.length("passage").between(1, 20 * _PASSAGE_WORDS)).orderBy(F.xxhash64("passage"), "passage").limit(_PASSAGES)
    samples = [b" %s " % b" ".join(row.passage.encode().split()) for row in usual.collect()]
    if sum(map(len, samples)) < 10 * _SHARED:
        return b"".join(samples)[-_SHARED:]
    return zstandard.train_dictionary(_SHARED, samples, k=64, d=6).as_bytes()


def dictionaries(texts: DataFrame) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary, which differ only in the typical words at their ends."""
    shared = _MARK + _frequent_text(texts)
    typical = [b" %s " % " ".join(found).encode() for found in _typical_words(texts)]
    size = max(map(len, typical))
    ordinary, toxic = (shared + own.rjust(size, b"\n") + b"\n" * 8 for own in typical)
    return ordinary, toxic


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Detector | None:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1; others do not count); None without texts of both labels.

    About ``training_rows`` labels at most are used, chosen by hash; toxic and
    ordinary ones at their own rates, for which the intercept makes up. As
    their number is bounded they are sent to the documents, and only texts
    that are used are moved. Of equal texts one is used. Two thirds of them
    make the dictionaries, the rest calibrates the thresholds.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    found = dict(known.groupBy("toxic").count().collect())
    if len(found) < 2:
        return None
    rate = [int(_PARTS * min(1.0, training_rows / 2 / found[label])) for label in (0, 1)]
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)) < F.when(F.col("toxic") == 0, rate[0]).otherwise(rate[1]))
    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic", F.xxhash64("text").alias("key"))
    sample = texts.dropDuplicates(["key", "toxic"]).withColumn("calibrates", F.pmod(F.xxhash64("key"), F.lit(3)) == 0).persist()
    try:
        if sample.select("toxic").distinct().count() < 2:
            return None
        ordinary, toxic = dictionaries(sample.where("not calibrates"))
        unseen = sample.where("calibrates")
        if unseen.select("toxic").distinct().count() < 2:  # too few texts to keep some back
            unseen = sample
        counted = unseen.select(F.col("toxic").cast("double").alias("label"), _windows(F.col("text"), ordinary, toxic).alias("windows")).persist()
        total, *better = counted.where("label = 0").agg(*[F.sum(F.col("windows")[i]) for i in range(len(_GAINS) + 1)]).first()
        usual = [count / total for count in better]
        measured = counted.select("label", array_to_vector(F.array(*_measures(F.col("windows"), usual))).alias("features"))
        model = LogisticRegression(regParam=1e-3).fit(measured)
        counted.unpersist()
    finally:
        sample.unpersist()
    return Detector(ordinary, toxic, usual, model.coefficients.toArray().tolist(), model.intercept + log(rate[0] / rate[1]))


def score(docs: DataFrame, detector: Detector | None, least_score: float = 0.3) -> DataFrame:
    """Add ``score`` (probability of being toxic) and ``predicted`` (1 from ``least_score`` on) to every document.

    Null and empty texts are scored like any text without toxic wording,
    repeated rows alike. Without a detector every score is 0. Input columns
    with the name of an added one are replaced; an empty table gives an empty one.
    """
    if detector is None:
        scored = docs.withColumn("score", F.lit(0.0))
    else:
        counted = docs.withColumn("_windows", _windows(whole_text(), detector.ordinary, detector.toxic))
        measures = _measures(F.col("_windows"), detector.usual)
        odds = sum((measure * weight for measure, weight in zip(measures, detector.weights)), F.lit(detector.intercept))
        scored = counted.withColumn("score", 1 / (1 + F.exp(-odds))).drop("_windows")
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring the detector: one in four, by a hash of the id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document in the ``documents`` table, learned from labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").where(~is_held_out(F.col("doc_id")))
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
