"""One-variable ordinary least squares, per dataset.

Spark's ``regr_*`` aggregates keep running means and centred sums of
squares and products, merged pairwise across partitions. They stay exact
where raw power sums fail (x near 1.7e9) and combine map-side, so one huge
dataset never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def moments(points: DataFrame, key: str = "dataset") -> DataFrame:
    """Per dataset, over rows with x and y non-null: n, means, Sxx, Sxy and Syy."""
    y, x = F.col("y"), F.col("x")
    return points.groupBy(key).agg(
        F.regr_count(y, x).alias("n"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_avgy(y, x).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
    )


def fit_lines(points: DataFrame, key: str = "dataset") -> DataFrame:
    """``slope = Sxy / Sxx``, ``intercept = mean(y) - slope * mean(x)``; null for constant x or n < 2."""
    m = moments(points, key)
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return m.select(
        key, "n", "mean_x", "mean_y", "sxx", "sxy", "syy",
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        slope.alias("slope"),
    )


def predict(points: DataFrame, lines: DataFrame, key: str = "dataset") -> DataFrame:
    """Every point with ``prediction = intercept + slope * x`` (null for null x or no line).

    Evaluated in centred form, ``mean_y + slope * (x - mean_x)``, which is
    the same line without the cancellation of a huge intercept. The lines
    table has one row per dataset.
    """
    ln = lines.select(key, "mean_x", "mean_y", "slope")
    pred = F.col("mean_y") + F.col("slope") * (F.col("x") - F.col("mean_x"))
    return points.join(ln, key, "left").select(key, "x", "y", pred.alias("prediction"))


def residual_sums(points: DataFrame, lines: DataFrame, key: str = "dataset") -> DataFrame:
    """Per dataset: n and the sum of squared residuals over rows with x and y non-null."""
    ln = lines.select(key, "mean_x", "mean_y", "slope")
    resid = (F.col("y") - F.col("mean_y")) - F.col("slope") * (F.col("x") - F.col("mean_x"))
    # A residual is null without x, y or a line, and sums skip nulls.
    return points.join(ln, key, "left").groupBy(key).agg(
        F.regr_count("y", "x").alias("n"), F.sum(resid * resid).alias("sse")
    )


def fit_with_error(points: DataFrame, key: str = "dataset") -> DataFrame:
    """Line and error in one pass: ``n, intercept, slope, sse`` per dataset.

    ``sse = Syy - Sxy^2 / Sxx`` from the same centred sums as the line, so
    each fit reads its points once. Centring keeps the cancellation small:
    the relative error grows only with ``Syy / sse``.
    """
    m = fit_lines(points, key)
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return m.select(key, "n", "intercept", "slope", F.when(F.col("slope").isNotNull(), sse).alias("sse"))


def generate_dataset(spark, n: int, slope: float, noise: float = 0.1, seed: int | None = None, partitions: int | None = None, name: str | None = None) -> DataFrame:
    """A one-feature linear dataset: x standard normal, ``y = slope * x + noise * N(0, 1)``.

    Rows are generated on the executors (``spark.range`` plus seeded
    ``randn``), so a dataset of any size never passes through the driver.
    With a ``name`` the rows carry it as ``dataset``, ready to store next to
    other datasets.
    """
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    x = F.randn(seed)
    out = rows.select(x.alias("x")).select(
        "x", (F.lit(float(slope)) * F.col("x") + F.lit(float(noise)) * F.randn(None if seed is None else seed + 1)).alias("y")
    )
    return out.select(F.lit(name).alias("dataset"), "x", "y") if name else out
