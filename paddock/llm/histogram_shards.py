"""Shards of near equal size by histogram sort: find exact splitters first, then move rows once.

Rows are ordered by ``(key, tie)``.  A round counts the bytes below evenly spaced
candidate boundaries inside each interval that still holds a wanted cut.  A cut takes the
nearest boundary once that lies within the tolerance; otherwise the next round probes the
interval between its two neighbours.  Where one key alone outweighs the tolerance, its
rows are cut by ``tie``.  A round returns at most a few thousand sums, whatever the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch

PROBES = 512
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


class _Cut:
    """A wanted cut: ``below`` bytes lie under ``low`` and the cut is in ``[low, high]`` of ``column``."""

    def __init__(self, target: float):
        self.target, self.low, self.high, self.below = target, _LOW, _HIGH, 0
        self.key: int | None = None  # set once the cut runs inside this key
        self.found: tuple[int, int] | None = None


def _probe(rows: DataFrame, cuts: list[_Cut], tolerance: float) -> None:
    """One round: narrows or settles every cut in ``cuts``."""
    spans = sorted({(c.key is not None, c.key or 0, c.low, c.high) for c in cuts})
    column = F.lit(None).cast("struct<span:int,step:bigint>")
    for i, (inside, key, low, high) in enumerate(spans):
        width = -(-(high - low + 1) // PROBES)
        value = F.col("tie") if inside else F.col("key")
        where = (value >= low) & (value <= high)
        if inside:
            where &= F.col("key") == key
        # Half differences keep the distance from overflowing.
        step = F.floor((value.cast("decimal(20,0)") - F.lit(low).cast("decimal(20,0)")) / F.lit(width).cast("decimal(20,0)"))
        column = F.when(where, F.struct(F.lit(i).alias("span"), step.cast("bigint").alias("step"))).otherwise(column)
    counted = rows.select(column.alias("at"), "size").where("at is not null").groupBy("at").agg(F.sum("size").alias("size"))
    sums = {(r.at.span, r.at.step): r["size"] for r in counted.collect()}
    for cut in cuts:
        i = spans.index((cut.key is not None, cut.key or 0, cut.low, cut.high))
        low, width = cut.low, -(-(cut.high - cut.low + 1) // PROBES)
        below = cut.below
        for step in range(PROBES):
            size = sums.get((i, step), 0)
            if below + size >= cut.target or step == PROBES - 1:
                break
            below += size
        start, end = low + step * width, min(low + (step + 1) * width, cut.high + 1)
        nearest, off = (start, cut.target - below) if cut.target - below <= below + size - cut.target else (end, below + size - cut.target)
        if abs(off) <= tolerance or cut.key is not None and width == 1:
            cut.found = (nearest, _LOW) if cut.key is None else (cut.key, nearest)
        elif width == 1:
            cut.key, cut.low, cut.high, cut.below = start, _LOW, _HIGH, below
        else:
            cut.low, cut.high, cut.below = start, end - 1, below


def splitters(rows: DataFrame, shards: int, tolerance: float = 0.002) -> list[tuple[int, int]]:
    """``shards - 1`` boundaries over ``rows(key, tie, size)``; each is off by ``tolerance`` of a shard at most,
    or by half a row where rows are larger."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    cuts = [_Cut(total * i / shards) for i in range(1, shards)]
    while open_cuts := [c for c in cuts if c.found is None]:
        _probe(rows, open_cuts, tolerance * total / shards)
    return sorted(c.found for c in cuts)


def _shard(bounds: list[tuple[int, int]]) -> Column:
    out = F.lit(0)
    for key, tie in bounds:
        after = (F.col("key") > key) | (F.col("key") == key) & (F.col("tie") >= tie)
        out = out + after.cast("int")
    return out


def shard_by_size(rows: DataFrame, key: Column, tie: Column, size: Column, shards: int = 8,
                  tolerance: float = 0.002, scratch: Scratch | None = None) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, .. inside a shard, in order) to ``rows``.

    ``key`` and ``tie`` give bigints, ``size`` a number of bytes.  Rows of equal ``key`` stay together
    unless the key outweighs the tolerance where a cut falls.  NULL keys sort first and NULL sizes count 0.
    ``rows`` must not have columns named ``shard`` or ``slot``; its other columns pass through.
    """
    scratch = scratch or Scratch(rows.sparkSession)
    names = [F.col(f"row.{c}").alias(c) for c in rows.columns]
    packed = rows.select(F.struct(*rows.columns).alias("row"), F.coalesce(key, F.lit(_LOW)).cast("bigint").alias("key"),
                         F.coalesce(tie, F.lit(_LOW)).cast("bigint").alias("tie"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"))
    bounds = splitters(scratch.table(packed.select("key", "tie", "size"), "keys"), shards, tolerance)
    moved = packed.withColumn("shard", _shard(bounds)).repartitionByRange("shard", "key", "tie")
    moved = moved.sortWithinPartitions("shard", "key", "tie").withColumn("place", F.monotonically_increasing_id())
    moved = scratch.table(moved.select("row", "shard", "place"), "moved")
    # Places run on inside a partition; each run of a shard starts where the shard's earlier runs end.
    runs = moved.groupBy("shard", F.shiftright("place", 33).alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    out = moved.withColumn("part", F.shiftright("place", 33)).join(F.broadcast(runs), ["shard", "part"])
    return out.select(*names, "shard", (F.col("place") + F.col("shift")).alias("slot"))
