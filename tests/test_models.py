"""Models: exact least squares, F1 from predictions, feature layout, persistence, laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from postflow.operators.models import ModelSpec, with_label
from postflow.plans import training_jobs


def test_linear_model_equals_numpy_least_squares(spark, sf001):
    model, corpus = training_jobs.fitted_model(spark, sf001, ModelSpec("length", "text", "linear"))
    scored = model.transform(with_label(corpus.train, model.spec, None))
    rows = scored.select(vector_to_array("features").alias("f"), "label", "prediction").collect()
    X = np.array([[1.0] + list(r.f) for r in rows])
    y = np.array([r.label for r in rows])
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose(X @ coef, [r.prediction for r in rows], rtol=1e-6, atol=1e-4)


def _f1(labels, preds):
    """Weighted F1 by its definition."""
    total = 0.0
    for k in set(labels):
        support, predicted = labels.count(k), preds.count(k)
        tp = sum(1 for a, b in zip(labels, preds) if a == b == k)
        total += support / len(labels) * 2 * tp / (support + predicted)
    return total


def test_tabular_length_error_equals_numpy_least_squares(spark, sf001):
    spec = ModelSpec("length", "tabular", "linear")
    model, corpus = training_jobs.fitted_model(spark, sf001, spec)
    sides = []
    for rows in (corpus.train, corpus.test):
        found = model.transform(with_label(rows, spec, None)).select(vector_to_array("features").alias("f"), "label").collect()
        sides.append((np.array([[1.0, *r.f] for r in found]), np.array([r.label for r in found])))
    (x, y), (test_x, test_y) = sides
    slopes = np.linalg.lstsq(x, y, rcond=None)[0]
    report = training_jobs.length_regression_tabular(spark, sf001).first()
    assert report.value == pytest.approx(np.sqrt(np.mean((test_x @ slopes - test_y) ** 2)), rel=1e-6)
    assert (report.train_rows, report.test_rows) == (len(y), len(test_y))


def test_tabular_classifiers_report_the_f1_of_their_predictions(spark, sf001):
    reported = {}
    for job, kind in ((training_jobs.decision_tree_classifiers, "tree"), (training_jobs.random_forest_classifiers, "forest")):
        reported |= {(r.task, kind): r.value for r in job(spark, sf001).where("features = 'tabular'").collect()}
    for job, task in ((training_jobs.flag_classifier_tabular, "flag"), (training_jobs.channel_classifier_tabular, "channel")):
        reported[task, "logistic"] = job(spark, sf001).first().value
    assert len(reported) == 6
    floor = {r.task: r.value for r in training_jobs.weighted_f1(spark, sf001).collect()}
    with training_jobs.Fits(spark, sf001) as fits:
        for (task, kind), value in reported.items():
            model, corpus = fits.model(ModelSpec(task, "tabular", kind))
            scored = model.transform(with_label(corpus.test, model.spec, model.label_indexer)).select("label", "prediction").collect()
            assert value == pytest.approx(_f1([r.label for r in scored], [r.prediction for r in scored]), abs=1e-9)
            assert value >= floor[task] - 0.01


def test_weighted_f1_recomputed_from_predictions(spark, sf001):
    model, corpus = training_jobs.fitted_model(spark, sf001, ModelSpec("channel", "text", "logistic"))
    scored = model.transform(with_label(corpus.test, model.spec, model.label_indexer)).select("label", "prediction").collect()
    labels = [r.label for r in scored]
    preds = [r.prediction for r in scored]
    n = len(labels)
    value = training_jobs.score_value(model, corpus)
    assert n and abs(value - _f1(labels, preds)) < 1e-12


def test_feature_vector_layout(spark, sf001):
    rows = training_jobs.feature_assemble(spark, sf001)
    widths = rows.groupBy("_id").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("top"))
    assert widths.where("n != 55 OR top != 54").count() == 0
    store = spark.read.parquet(f"{sf001}/post_store.parquet")
    sample = rows.where("position = 5").join(store, "_id").select("value", F.col("post_text_embedding")[0].alias("e0"))
    assert sample.where("value != e0").count() == 0
    votes = rows.where("position = 1").join(store, "_id").where("value != num_votes").count()
    assert votes == 0


def test_saved_models_predict_exactly_like_the_originals(spark, sf001):
    out = training_jobs.model_save_load(spark, sf001)
    assert out.count() > 0
    assert out.where(~F.col("prediction").eqNullSafe(F.col("reloaded"))).count() == 0
    assert {r.model for r in out.select("model").distinct().collect()} == {"length", "flag", "channel"}


def test_classifiers_hold_the_majority_floor(spark, sf001):
    floor = {r.task: r.value for r in training_jobs.weighted_f1(spark, sf001).collect()}
    for r in training_jobs.model_comparison(spark, sf001, "text").collect():
        if r.task != "length":
            assert r.value >= floor[r.task] - 0.01, r
    text_channel = training_jobs.channel_classifier_text(spark, sf001).first()
    assert text_channel.value >= 0.5


def test_decoded_labels_follow_the_category_index(spark, sf001):
    index = {(r.column, r.idx): r.label for r in training_jobs.category_index(spark, sf001).collect()}
    column = {"flag": "is_nsfw", "channel": "subreddit_name"}
    for r in training_jobs.label_decode(spark, sf001).collect():
        assert index[(column[r.task], r.predicted_index)] == r.predicted_label


def test_saving_over_a_model_needs_overwrite(spark, sf001):
    import tempfile

    model, _ = training_jobs.fitted_model(spark, sf001, training_jobs.TEXT_MODELS["flag"])
    path = tempfile.mkdtemp(prefix="postflow-model-") + "/flag"
    model.save(path)
    with pytest.raises(Exception):
        model.save(path)
    model.save(path, overwrite=True)
    loaded = type(model).load(path, model.spec)
    assert loaded.labels == model.labels
