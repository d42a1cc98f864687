"""Least squares: the ten-point golden example, degenerate and shifted data."""

from __future__ import annotations

import math

from postflow.operators import ols

XS = list(range(10))
YS = [1, 3, 2, 5, 7, 8, 8, 9, 10, 12]


def _frame(spark, shift=0.0, name="g"):
    return spark.createDataFrame([(name, float(x) + shift, float(y)) for x, y in zip(XS, YS)], "dataset string, x double, y double")


def test_golden_fit_and_error(spark):
    pts = _frame(spark)
    line = ols.fit_lines(pts).first()
    assert math.isclose(line.intercept, 1.2363636363636363, rel_tol=1e-12)
    assert math.isclose(line.slope, 1.1696969696969697, rel_tol=1e-12)
    assert math.isclose(line.sxx, 82.5) and math.isclose(line.sxy, 96.5)
    sse = ols.residual_sums(pts, ols.fit_lines(pts)).first().sse
    assert math.isclose(sse, 5.624242424242423, rel_tol=1e-9)


def test_shifted_x_keeps_the_slope(spark):
    pts = _frame(spark, shift=1e9)
    line = ols.fit_lines(pts).first()
    assert math.isclose(line.slope, 1.1696969696969697, rel_tol=1e-9)
    assert math.isclose(line.sxx, 82.5, rel_tol=1e-9)


def test_constant_x_and_single_point_give_null_lines(spark):
    pts = spark.createDataFrame(
        [("c", 5.0, 1.0), ("c", 5.0, 2.0), ("one", 1.0, 1.0), ("nul", None, 1.0), ("nul", 2.0, None)],
        "dataset string, x double, y double",
    )
    lines = {r.dataset: r for r in ols.fit_lines(pts).collect()}
    assert lines["c"].slope is None and lines["c"].intercept is None
    assert lines["one"].slope is None and lines["nul"].n == 0
    preds = ols.predict(pts, ols.fit_lines(pts)).collect()
    assert all(r.prediction is None for r in preds)


def test_moments_do_not_depend_on_partitioning(spark):
    pts = _frame(spark, shift=1.7e9)
    a = ols.moments(pts.repartition(1)).first()
    b = ols.moments(pts.repartition(7)).first()
    # Pairwise merging of centred sums keeps about nine significant digits even
    # for a spread of 10 around 1.7e9 (raw power sums would lose all of them).
    assert math.isclose(a.sxx, b.sxx, rel_tol=1e-7) and math.isclose(a.sxy, b.sxy, rel_tol=1e-7)


def test_generated_dataset_recovers_its_slope(spark):
    pts = ols.generate_dataset(spark, 20_000, slope=3.5, noise=0.1, seed=11, partitions=4, name="gen")
    line = ols.fit_lines(pts).first()
    assert line.n == 20_000 and abs(line.slope - 3.5) < 0.01 and abs(line.intercept) < 0.01
    rmse = ols.residual_sums(pts, ols.fit_lines(pts)).first().sse / 20_000
    assert abs(rmse ** 0.5 - 0.1) < 0.01
