"""Structured Streaming versions of the ingest, dashboard and scoring jobs.

Each stream has a ``start_*`` function that returns the running
``StreamingQuery`` (by default triggered every 60 seconds, forever) and a
job function of ``(spark, tables_dir)`` that runs the same stream once over
everything landed so far (``availableNow``) and returns what it wrote.

Sinks written from ``foreachBatch`` are partitioned by the micro-batch id and
written with dynamic partition overwrite: a micro-batch replayed after a
failure replaces its own partition, so every row lands exactly once per
sink even though ``foreachBatch`` itself is at-least-once.
"""
