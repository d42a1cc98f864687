"""Where jobs write their outputs and checkpoints.

Every job that writes (stores, rejects, saved models, checkpoints) writes
under one shared root: the folder the cluster names in
``spark.checkpoint.dir``, or else the session's warehouse. Each run takes a fresh sub-folder, so reruns never
overwrite each other and nothing is ever deleted by the library.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_ROOT_CONF = "spark.checkpoint.dir"


def workspace_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and make it the checkpoint dir.

    Without ``spark.checkpoint.dir`` it is a folder of the SQL warehouse, which
    all executors share as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_ROOT_CONF, None) or sc.getConf().get(_ROOT_CONF, None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/postflow"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the workspace root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{workspace_root(spark)}/postflow-runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
