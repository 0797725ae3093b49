"""Intermediate tables of one run, on the storage all executors share.

``Scratch`` writes a frame as Parquet below the session's checkpoint folder and
reads it back.  That cuts lineage, survives lost executors, and lets a later
step read only the columns it needs.  ``close`` removes the run's own folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import checkpoint_dir

# A side is broadcast only when a count shows at most this many rows.
BROADCAST_ROWS = 200_000
# Rows that a Python worker gets at once.  Spark's default of 10,000 means tens of megabytes of whole
# texts, held by the executor and the worker at the same time.
ARROW_ROWS = 1000


# Settings while a table is written.  Its shuffle files go as soon as it stands: nothing reads them again.
_WHILE_WRITING = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(ARROW_ROWS),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in _WHILE_WRITING}
    for key, value in _WHILE_WRITING.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


class Scratch:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"

    def table(self, df: DataFrame, name: str, **options: str | int) -> DataFrame:
        """``options`` are those of Spark's Parquet writer."""
        path = f"{self.path}/{name}"
        with writing(self.spark):
            df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Removes one table that this object wrote."""
        self._delete(f"{self.path}/{name}")

    def close(self) -> None:
        self._delete(self.path)

    def _delete(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a stored frame of at most ``max_rows`` narrow rows; larger ones join by shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
