"""Hash partitioning over as many tasks as a table needs.

Without a number, a shuffle has the session's fixed count of partitions or fewer,
so each task's memory grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 200_000


def tasks_for(df: DataFrame) -> int:
    """Enough tasks for the rows of ``df``; a power of two, so that tables of similar size are dealt alike and join as they lie."""
    least = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return 1 << (least - 1).bit_length()


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each key in one task, about ``ROWS_PER_TASK`` rows in a task at most."""
    return df.repartition(tasks_for(df), *keys)
