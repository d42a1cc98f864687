"""Readers for the landed tables.

Every table lives as ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files). Readers always pass the declared schema, so Spark never infers
types and Parquet reads only the columns a job selects.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postflow.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one landed table with its declared schema."""
    declared = schema or TABLES[name]
    return spark.read.schema(declared).parquet(table_path(tables_dir, name))


def read_stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream: every new part file becomes input.

    A table stored as a folder of part files is watched as that folder. A
    table stored as a single file is watched through the folder that holds
    it, picking up only files named like the table, so several tables can
    land side by side.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
    # A table landed as a folder of part files: watch the folder itself.
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether a table is one file instead of a folder of part files, in any store that Spark reads."""
    try:
        files = spark.read.schema("none string").parquet(path).inputFiles()
    except AnalysisException:  # nothing has landed yet
        return False
    return len(files) == 1 and files[0].endswith("/" + path.rsplit("/", 1)[-1])
