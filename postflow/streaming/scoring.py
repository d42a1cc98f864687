"""Scoring requests as they arrive, with models loaded once per stream."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import scoring
from postflow.operators.models import FittedModel
from postflow.plans.scoring_jobs import score_table
from postflow.plans.training_jobs import load_text_models, saved_text_models
from postflow.sources.stores import overwrite_partitions, read_written
from postflow.sources.tables import read_stream_table, read_table
from postflow.streaming.common import DEFAULT_TRIGGER, StreamPaths, drain, start
from postflow.workspace import new_run_dir

BATCH = "batch_id"


def start_request_scoring(
    spark: SparkSession,
    tables_dir: str,
    models: dict[str, FittedModel],
    paths: StreamPaths,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
):
    """Score each micro-batch of requests with the given (already loaded) models.

    Every scored request, rejected ones with their reason, is written once:
    each micro-batch overwrites its own partition of the sink.
    """
    vocab = read_table(spark, tables_dir, "word_vectors")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_table(scoring.typed_requests(batch), models, vocab).withColumn(BATCH, F.lit(batch_id))
        scored.persist(StorageLevel.MEMORY_AND_DISK)
        overwrite_partitions(scored, paths.sink("scored"), [BATCH])
        overwrite_partitions(scored.where(~F.col("accepted")), paths.rejects, [BATCH])
        scored.unpersist()

    return start(read_stream_table(spark, tables_dir, "score_requests"), write_batch, paths, trigger, available_now)


def stream_request_scoring(spark: SparkSession, tables_dir: str, models_dir: str | None = None, root: str | None = None) -> DataFrame:
    """Score the request table as a stream with the three saved text models; the scored rows."""
    paths = StreamPaths(root or new_run_dir(spark, "stream_request_scoring"))
    if models_dir is None:
        models_dir = saved_text_models(spark, tables_dir)
    models = load_text_models(models_dir)
    drain(start_request_scoring(spark, tables_dir, models, paths, available_now=True))
    schema = "request_id bigint, model string, accepted boolean, reason string, prediction string, batch_id bigint"
    return read_written(spark, paths.sink("scored"), schema).select("request_id", "model", "accepted", "reason", "prediction")
