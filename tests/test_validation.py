"""Errors of held-out folds equal those of separate least-squares fits."""

from __future__ import annotations

import numpy as np
import pytest

from postflow.plans import validation_jobs
from postflow.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_held_out_errors_equal_separate_fits(spark, data_dir, which):
    tables = f"{data_dir}/{which}"
    rows = validation_jobs.fold_rows(read_table(spark, tables, "post_store")).collect()
    folds, values = np.array([r.fold for r in rows]), np.array([list(r["values"]) for r in rows])
    found = validation_jobs.grouped_cross_validation(spark, tables).collect()
    assert {(r.features, r.fold) for r in found} == {(name, fold) for name in ("text", "tabular") for fold in set(folds.tolist())}
    for r in found:
        x, y, test = values[:, : 56 if r.features == "text" else 6], values[:, -1], folds == r.fold
        slopes = np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
        assert (r.train_rows, r.test_rows) == ((~test).sum(), test.sum())
        assert r.rmse == pytest.approx(np.sqrt(np.mean((x[test] @ slopes - y[test]) ** 2)), rel=1e-6)


def test_copies_share_a_fold_and_constant_features_are_ignored(spark, sf0001):
    store = read_table(spark, sf0001, "post_store")
    rows = validation_jobs.fold_rows(store.where("subreddit_name = 'AskAnything'").withColumn("num_shares", store.num_shares * 0 + 7))
    products = validation_jobs.fold_products(rows, 57)
    for fold in products:
        error, train, test = validation_jobs.held_out_error(products, fold, 5)
        assert np.isfinite(error) and train + test == rows.count()
    doubled = validation_jobs.fold_products(rows.unionAll(rows), 57)
    assert {f: p[0][0, 0] for f, p in doubled.items()} == {f: 2 * p[0][0, 0] for f, p in products.items()}
