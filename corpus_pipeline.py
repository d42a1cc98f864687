"""Turn raw documents into packed training sequences, one filtering stage after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import exact_copies, near_copies, packing, quality_classifier, quality_rules
from postflow.llm.tokenizing import tokenizer_file
from postflow.workspace import new_run_dir


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns.

    It sees id and text; all other columns are put aside, where no column it adds can replace them.
    """
    own = [c for c in docs.columns if c not in ("doc_id", "text")]
    aside = [F.struct(*[F.col(f"`{c}`") for c in own]).alias("_aside")] if own else []
    kept = judge(docs.select("doc_id", "text", *aside)).where("kept")
    return kept.select(*[F.col(f"_aside.`{c}`") if c in own else F.col(c) for c in docs.columns])


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _kept(docs, quality_rules.judge)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on these documents, keeps."""
    model = quality_classifier.train(docs)
    return _kept(docs, lambda known: quality_classifier.score(known, model))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_copies.drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return near_copies.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The places of the remaining documents' tokens in training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("exact dedup", keep_one_of_copies),
    ("near dedup", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
