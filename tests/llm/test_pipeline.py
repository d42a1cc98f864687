"""The whole pipeline on a small table."""

import os

import pytest

from corpus_pipeline import STAGES, run

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_every_filtering_stage_returns_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() <= before
        assert kept.join(docs, kept.columns, "left_anti").count() == 0


def test_the_pipeline_packs_what_it_keeps(spark, sf0001):
    packed = run(spark, sf0001)
    assert packed.select("doc_id", "piece").distinct().count() == packed.count() > 0


def test_stages_accept_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, sf0001).count() == 0
