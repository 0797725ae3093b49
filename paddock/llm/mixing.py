"""Mixing sources to target weights over a tree of domain, language and source.

The token budget flows from the root down.  Siblings share what their parent gets in
proportion to their weights; what a child cannot use goes to its siblings first.  A
parent never asks for more than its leaves hold, so only what no sibling can take
returns to the level above.

Inside a leaf, documents follow each other in a seeded random order that changes with
every epoch, and the leaf takes the first tokens of that sequence up to its budget.
The order is by hash, so a prefix is a cut-off value: documents are kept by comparing
their own hash with the leaf's cut-off, without moving texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch, broadcast_if_small

BUCKET_BITS = 10  # a leaf's order is summed up in 2**10 stretches, each of which one task walks through


def split_budget(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Shares ``budget`` of each parent among its ``nodes(.., capacity, weight)``; adds ``given``.

    Children in order of capacity to weight are filled first; from the first one that can
    take its whole share on, all get the same amount per weight.
    """
    by = Window.partitionBy(*parent)
    order = by.orderBy(F.col("capacity") / F.col("weight"), *[c for c in nodes.columns if c not in ("capacity", "weight", "budget")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("level", left / weight)
    full = F.col("capacity") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~full, F.col("level"))).over(by)
    return nodes.withColumn("given", F.when(full, F.col("capacity")).otherwise(shared * F.col("weight"))).drop("level")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float, epochs: int,
                 weights: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """``levels..., tokens, given``: the tokens each leaf gets of ``budget``; a leaf holds ``epochs`` times its tokens.

    ``weights`` names weights by level and value, 1 where it has none.
    """
    tree = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(epochs)))
    given = None
    for depth, level in enumerate(levels):
        path, parent = list(levels[:depth + 1]), list(levels[:depth])
        nodes = tree.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        weight = F.lit(1.0)
        for value, w in (weights or {}).get(level, {}).items():
            weight = F.when(F.col(level).eqNullSafe(F.lit(value)), float(w)).otherwise(weight)
        nodes = nodes.withColumn("weight", weight)
        if given is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            up = given.select(*[F.col(c).alias(f"up_{c}") for c in parent], F.col("given").alias("budget"))
            same = [F.col(c).eqNullSafe(F.col(f"up_{c}")) for c in parent]
            nodes = nodes.join(up, same).drop(*[f"up_{c}" for c in parent])
        given = split_budget(nodes, parent or [F.lit(0)])
    return given.select(*levels, "given")


def mix_sources(docs: DataFrame, levels: dict[str, Column], share: float = 1.0, epochs: int = 4,
                weights: dict[str, dict[str | None, float]] | None = None, seed: int = 1, id_col: str = "doc_id",
                text_col: str = "text", scratch: Scratch | None = None) -> DataFrame:
    """One row per selected document: ``doc_id``, the levels, ``tokens, epochs, last_tokens``.

    ``levels`` maps level names to expressions over ``docs``, from the root down.  The token budget is
    ``share`` of what ``docs`` holds; a token is a run of characters between white space.  A document is used
    ``epochs`` times; ``last_tokens`` is how much of it the last use takes, less than ``tokens`` only where
    the leaf's budget ends inside it.  NULL levels are a branch of their own.  Documents without tokens are
    never selected, nor is anything from an empty table.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    names = list(levels)
    words = F.size(F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+"), F.lit(0)))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc"), *[c.alias(n) for n, c in levels.items()], words.cast("bigint").alias("tokens"))
    rows = scratch.table(rows.where("tokens > 0"), "documents")
    leaves = scratch.table(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    held = leaves.agg(F.sum("tokens")).first()[0] or 0
    given = leaf_budgets(leaves, names, share * held, epochs, weights)
    plans = _same(leaves, given, names).withColumn("whole", F.floor((F.col("given") + 0.5) / F.col("tokens")))
    plans = plans.withColumn("rest", F.greatest(F.round(F.col("given") - F.col("whole") * F.col("tokens")), F.lit(0)).cast("bigint"))
    plans = scratch.table(plans.select(*names, "whole", "rest"), "plans")
    # The order of the last, partly used epoch: stretches of equal hash prefix, then hashes inside the one where it ends.
    order = F.xxhash64("doc", F.lit(seed), "whole")
    placed = _same(rows, broadcast_if_small(plans), names).withColumn("order", order)
    placed = placed.withColumn("stretch", F.shiftright("order", 64 - BUCKET_BITS))
    before = Window.partitionBy(*names).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*names, "stretch").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
    sums = sums.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("sum") >= F.col("rest")))
    ends = broadcast_if_small(scratch.table(sums.select(*names, F.col("stretch").alias("end"), "before"), "ends"))
    placed = _same(placed, ends, names, "left")
    inside = Window.partitionBy(*names).orderBy("order", "doc").rowsBetween(Window.unboundedPreceding, -1)
    crossing = placed.where(F.col("stretch") == F.col("end"))
    taken = F.col("rest") - F.col("before") - F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    crossing = crossing.withColumn("last", F.least(F.greatest(taken, F.lit(0)), "tokens"))
    others = placed.where(F.col("end").isNull() | (F.col("stretch") != F.col("end")))
    others = others.withColumn("last", F.when(F.col("stretch") < F.col("end"), F.col("tokens")).otherwise(0))
    out = crossing.unionByName(others)
    used = F.col("whole") + (F.col("last") > 0).cast("int")
    return out.where(used > 0).select(
        F.col("doc").alias("doc_id"), *names, "tokens", used.cast("int").alias("epochs"),
        F.when(F.col("last") > 0, F.col("last")).otherwise(F.col("tokens")).alias("last_tokens"))


def _same(left: DataFrame, right: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on columns that may be NULL."""
    right = right.withColumnsRenamed({n: f"right_{n}" for n in names})
    return left.join(right, [F.col(n).eqNullSafe(F.col(f"right_{n}")) for n in names], how).drop(*[f"right_{n}" for n in names])
