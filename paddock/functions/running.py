"""Running totals over an ordered key without funnelling a group through one task.

A plain ``sum().over(partitionBy(g).orderBy(k))`` sorts each group ``g`` in a
single task, which breaks when one group holds a large share of the rows.
``running_totals`` splits every group into ordered buckets (the caller supplies
a bucket column that is monotone in the ordering): a small aggregate gives the
totals of all earlier buckets, and a window per (group, bucket) adds the
in-bucket part.  The offset table has at most ``groups x buckets`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group_cols: Sequence[str], bucket_col: str,
                   order_cols: Sequence[Column], value_cols: Sequence[str],
                   descending_buckets: bool = False, prefix: str = "cum_", whole_prefix: str | None = None) -> DataFrame:
    """Adds ``cum_<v>``: inclusive running sum of ``v`` in (bucket, order) order within the group.

    With ``whole_prefix``, also adds the sum of ``v`` over the whole group under that prefix.

    ``order_cols`` must order rows inside a bucket consistently with the bucket
    order (ascending buckets with an ascending order, or both descending).
    """
    group_cols = list(group_cols)
    totals = df.groupBy(*group_cols, bucket_col).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    border = F.col(bucket_col).desc() if descending_buckets else F.col(bucket_col).asc()
    before = Window.partitionBy(*group_cols).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    whole = {} if whole_prefix is None else {
        f"{whole_prefix}{v}": F.sum(f"_tot_{v}").over(Window.partitionBy(*group_cols)) for v in value_cols}
    offsets = totals.select(
        *group_cols, bucket_col, *[total.alias(name) for name, total in whole.items()],
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    inner = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    joined = df.join(offsets, [*group_cols, bucket_col], "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(inner)).alias(f"{prefix}{v}") for v in value_cols],
        *whole,
    )


def score_bucket(score: str, group_cols: Sequence[str], df: DataFrame, buckets: int = 1024) -> DataFrame:
    """Adds ``_bucket``: equal-width bucket of ``score`` between the group's min and max (monotone).

    ``group_cols`` must be non-empty; callers without groups add a constant column.
    """
    bounds = df.groupBy(*group_cols).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    with_bounds = df.join(bounds, list(group_cols), "left")
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width <= 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col(score) - F.col("_lo")) / width * buckets), F.lit(buckets - 1))
    )
    return with_bounds.withColumn("_bucket", b.cast("bigint")).drop("_lo", "_hi")
