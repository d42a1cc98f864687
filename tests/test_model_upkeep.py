"""Promotion of classifiers, weekly checks of saved models, and a change of word vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postflow.plans import model_upkeep_jobs, training_jobs
from postflow.sources.stores import read_newest_version
from postflow.schemas import POST_STORE


def test_promotion_saves_one_classifier_a_task_and_never_over_another(spark, sf0001, tmp_path):
    best = model_upkeep_jobs.classifier_promotion(spark, sf0001, models_dir=f"{tmp_path}/m").collect()
    assert len(best) == 6
    for task in ("flag", "channel"):
        rows = [r for r in best if r.task == task]
        (saved,) = [r for r in rows if r.saved]
        assert saved.reloaded_value == saved.value == max(r.value for r in rows)
    with pytest.raises(Exception, match="already exists"):
        model_upkeep_jobs.classifier_promotion(spark, sf0001, models_dir=f"{tmp_path}/m")
    trees = model_upkeep_jobs.classifier_promotion(spark, sf0001, keep="tree", models_dir=f"{tmp_path}/m", overwrite=True)
    assert {(r.task, r.model) for r in trees.where("saved").collect()} == {("flag", "tree"), ("channel", "tree")}
    with pytest.raises(ValueError):
        model_upkeep_jobs.classifier_promotion(spark, sf0001, keep="deepest")


def test_weekly_scores_cover_every_landed_post(spark, odd):
    report = model_upkeep_jobs.feed_model_monitoring(spark, odd)
    rows = report.collect()
    ids = spark.read.parquet(f"{odd}/submission_feed.parquet").select("id").distinct().count()
    for task in ("length", "flag", "channel"):
        assert sum(r.posts + r.skipped for r in rows if r.task == task) == ids
    assert all(r.week_start.weekday() == 0 and (r.value is None) == (r.posts == 0) for r in rows)
    assert len({(r.week_start, r.task) for r in rows}) == len(rows)


def test_migration_embeds_every_document_anew(spark, sf001, tmp_path):
    rows = model_upkeep_jobs.vector_set_migration(spark, sf001, f"{tmp_path}/store", f"{tmp_path}/models").collect()
    assert len({(r.vectors, r.task) for r in rows}) == 6 and len({(r.train_rows, r.test_rows) for r in rows}) == 1
    old = spark.read.parquet(f"{sf001}/post_store.parquet")
    new = read_newest_version(spark, f"{tmp_path}/store", POST_STORE)
    same = [c for c in old.columns if c != "post_text_embedding"]
    assert new.count() == old.count() and new.select(same).exceptAll(old.select(same)).count() == 0
    per_text = new.groupBy("post_title", "post_text").agg(F.count_distinct("post_text_embedding").alias("n"))
    assert per_text.where("n > 1").count() == 0
    assert set(training_jobs.load_text_models(f"{tmp_path}/models")) == {"length", "flag", "channel"}
