"""The least-squares experiment over the stored (x, y) datasets."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.operators import ols
from postflow.sources.tables import read_table
from postflow.workspace import new_run_dir


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "xy_points")


def catalog(points: DataFrame) -> DataFrame:
    """Datasets by size, smallest first (ties by name): ``dataset, row_count, size_rank``.

    The ranking window runs over the per-dataset counts, one row per dataset.
    """
    sizes = points.groupBy("dataset").agg(F.count(F.lit(1)).alias("row_count"))
    rank = F.row_number().over(Window.orderBy("row_count", "dataset"))
    return sizes.select("dataset", "row_count", rank.cast("int").alias("size_rank"))


def store_datasets(points: DataFrame, path: str) -> DataFrame:
    """Write the points partitioned by dataset name and read them back.

    Readers of one dataset then prune to its folder.
    """
    points.write.mode("errorifexists").partitionBy("dataset").parquet(path)
    return points.sparkSession.read.schema("x double, y double, dataset string").parquet(path)


def dataset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored datasets by size, smallest first, as the experiment reads them."""
    stored = store_datasets(_points(spark, tables_dir), f"{new_run_dir(spark, 'dataset_catalog')}/datasets")
    return catalog(stored).orderBy("size_rank")


def ols_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dataset means and centred sums behind the least-squares line."""
    return ols.moments(_points(spark, tables_dir)).select("dataset", "n", "mean_x", "mean_y", "sxx", "sxy")


def ols_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dataset least-squares intercept and slope."""
    return ols.fit_lines(_points(spark, tables_dir)).select("dataset", "n", "intercept", "slope")


def ols_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored point with its dataset line's prediction."""
    pts = _points(spark, tables_dir)
    return ols.predict(pts, ols.fit_lines(pts))


def ols_sse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared residuals of each dataset's line."""
    pts = _points(spark, tables_dir)
    return ols.residual_sums(pts, ols.fit_lines(pts)).select("dataset", "sse")


def regression_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of each dataset's line over its own points."""
    pts = _points(spark, tables_dir)
    r = ols.residual_sums(pts, ols.fit_lines(pts))
    return r.select("dataset", "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))


def least_squares_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the datasets, then fit each one smallest first, timing every fit.

    Each fit is its own Spark job over one pruned dataset folder; its
    coefficients and its wall time are appended to the run folder, and the
    result is read back from there.
    """
    run = new_run_dir(spark, "least_squares_experiment")
    stored = store_datasets(_points(spark, tables_dir), f"{run}/datasets")
    cat = catalog(stored)
    cat.write.parquet(f"{run}/catalog")
    cat = spark.read.parquet(f"{run}/catalog")
    order = [(r["dataset"], r["size_rank"]) for r in cat.orderBy("size_rank").select("dataset", "size_rank").collect()]
    timings = []
    for name, rank in order:
        start = time.perf_counter()
        one = stored.where(F.col("dataset") == name)
        ols.fit_with_error(one).write.mode("append").parquet(f"{run}/fits")
        timings.append((name, int(rank), time.perf_counter() - start))
    spark.createDataFrame(timings, "dataset string, size_rank int, fit_seconds double").write.parquet(f"{run}/timings")
    fits = spark.read.parquet(f"{run}/fits")
    return cat.join(fits, "dataset", "left").select(
        "dataset", "size_rank", "row_count", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "intercept", "slope", "sse",
    ).orderBy("size_rank")


# Reference SQL (DuckDB, over the tables registered as views under their
# names) stating what the jobs above return. The tests compare each job
# with its statement.

_LINES = """
WITH m AS (SELECT dataset, regr_count(y, x) AS n, regr_avgx(y, x) AS mean_x, regr_avgy(y, x) AS mean_y,
                  regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy
           FROM xy_points GROUP BY dataset),
l AS (SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope FROM m)
"""

OLS_MOMENTS_SQL = _LINES + "SELECT dataset, CAST(n AS BIGINT) AS n, mean_x, mean_y, sxx, sxy FROM m"

OLS_FIT_SQL = _LINES + "SELECT dataset, CAST(n AS BIGINT) AS n, mean_y - slope * mean_x AS intercept, slope FROM l"

OLS_PREDICT_SQL = _LINES + """
SELECT p.dataset, p.x, p.y, l.mean_y + l.slope * (p.x - l.mean_x) AS prediction
FROM xy_points p LEFT JOIN l ON l.dataset = p.dataset
"""

_SSE = _LINES + """,
r AS (SELECT p.dataset, sum(((p.y - l.mean_y) - l.slope * (p.x - l.mean_x)) ^ 2) AS sse
      FROM xy_points p JOIN l ON l.dataset = p.dataset
      WHERE p.x IS NOT NULL AND p.y IS NOT NULL GROUP BY p.dataset)
"""

OLS_SSE_SQL = _SSE + """
SELECT l.dataset, CASE WHEN l.slope IS NOT NULL THEN r.sse END AS sse FROM l LEFT JOIN r ON r.dataset = l.dataset
"""

REGRESSION_RMSE_SQL = _SSE + """
SELECT l.dataset, CAST(l.n AS BIGINT) AS n, CASE WHEN l.slope IS NOT NULL THEN sqrt(r.sse / l.n) END AS rmse
FROM l LEFT JOIN r ON r.dataset = l.dataset
"""

DATASET_CATALOG_SQL = """
SELECT dataset, CAST(count(*) AS BIGINT) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*), dataset) AS INTEGER) AS size_rank
FROM xy_points GROUP BY dataset
"""

LEAST_SQUARES_EXPERIMENT_SQL = _SSE + """,
k AS (SELECT dataset, CAST(count(*) AS BIGINT) AS row_count,
             CAST(row_number() OVER (ORDER BY count(*), dataset) AS INTEGER) AS size_rank
      FROM xy_points GROUP BY dataset)
SELECT k.dataset, k.size_rank, k.row_count, CAST(l.n AS BIGINT) AS n, l.mean_y - l.slope * l.mean_x AS intercept,
       l.slope, CASE WHEN l.slope IS NOT NULL THEN r.sse END AS sse
FROM k JOIN l ON l.dataset = k.dataset LEFT JOIN r ON r.dataset = k.dataset
"""
