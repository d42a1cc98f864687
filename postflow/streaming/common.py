"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.sources.stores import read_written

DEFAULT_TRIGGER = "60 seconds"
BATCH = "batch_id"


@dataclass
class StreamPaths:
    """Where a stream keeps its checkpoint, its sinks and its rejects."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"


def start(stream: DataFrame, batch_fn, paths: StreamPaths, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False, output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` writer and a checkpoint.

    ``available_now`` processes everything landed so far and stops;
    otherwise the query runs on a processing-time trigger.
    """
    w = stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn).option("checkpointLocation", paths.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return w.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def state_before(spark: SparkSession, folder: str, batch_id: int, schema) -> DataFrame:
    """The merged state that the preceding micro-batch left in ``folder``, empty for the first one.

    Only that micro-batch's files are listed and read, so the cost of a
    micro-batch does not grow with their number. One that is replayed still
    finds its predecessor's state.
    """
    return read_written(spark, f"{folder}/{BATCH}={batch_id - 1}", schema)
