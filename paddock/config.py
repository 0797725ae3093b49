"""Session defaults and the shared output location.

Jobs that must persist something (feature tables, refreshed tables, models,
run records) write below one *warehouse* folder.  The folder comes from the
session: ``paddock.warehouse.dir`` when set, else a ``paddock`` folder below
the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster is shared storage every executor can reach.  Nothing here falls back
to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "paddock.warehouse.dir"

# Settings a job relies on; callers building their own session should keep them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session; raises when the session has none."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (shared storage) "
            "or call sparkContext.setCheckpointDir before running paddock jobs"
        )
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Folder below which jobs write their tables."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/paddock"


def table_location(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def new_run_id() -> str:
    return uuid.uuid4().hex
