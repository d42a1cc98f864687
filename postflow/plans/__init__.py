"""Whole jobs. Each takes ``(spark, tables_dir, ...)``, reads the landed
tables it needs from ``tables_dir`` and returns its result DataFrame; jobs
that write (stores, rejects, models, checkpoints) write under a fresh run
folder of the session's workspace (see :mod:`postflow.workspace`)."""
