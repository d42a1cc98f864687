"""Writers for the post store, the metric store, rejects and side outputs.

All writes are Parquet. Appends are partitioned by a date column so that
readers filtering on time prune whole folders. Re-runnable writes (streaming
micro-batches, retried polls) overwrite only their own partition, which
makes a replay idempotent instead of duplicating rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append rows; never rewrites files already in the store."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    Used for writes that may be retried: writing the same batch again
    replaces its partition rather than adding a second copy.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_version(df: DataFrame, store_dir: str) -> str:
    """Write ``df`` as the newest version of a store; returns the version's folder.

    A version counts once it is listed, after all its files are written.
    Readers of an older version, ``df`` itself included, are not disturbed.
    """
    version = f"{time.time_ns():020d}"
    df.write.parquet(f"{store_dir}/{version}")
    listed = df.sparkSession.createDataFrame([(version,)], "version string")
    listed.coalesce(1).write.mode("append").parquet(f"{store_dir}/versions")
    return f"{store_dir}/{version}"


def read_newest_version(spark: SparkSession, store_dir: str, schema) -> DataFrame | None:
    """The newest complete version of a store, or None if it has none yet."""
    newest = read_written(spark, f"{store_dir}/versions", "version string").agg({"version": "max"}).first()[0]
    return spark.read.schema(schema).parquet(f"{store_dir}/{newest}") if newest else None


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected records with their reason; jobs continue past them."""
    rejects.write.mode("append").parquet(path)


def read_written(spark, path: str, schema) -> DataFrame:
    """Read back a folder this run wrote, with its schema; empty when nothing was written.

    A write of zero rows may leave no data files (or no folder) behind, so
    the read falls back to an empty frame of the same schema.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
