"""Stored tables: reading by name, full replacement, appends and partition overwrites.

Tables are Parquet folders.  ``read_table`` names the columns a caller needs so
the scan's ``ReadSchema`` stays narrow; Catalyst pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_optional(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads a Parquet folder, or an empty frame of ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrites the table at ``path`` and returns it read back (lineage cut).

    Write errors propagate; a failed job never leaves a silently empty table.
    """
    _write(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> None:
    if partition_by:
        # One task holds a partition's rows, so a partition is one file instead of one per task.
        df.repartition(*partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Rewrites only the partitions present in ``df`` (dynamic partition overwrite)."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        _write(df, path, partition_by)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
    return spark.read.schema(df.schema).parquet(path)
