"""Near-duplicate documents by a chosen-path similarity join on word shingles.

A document is the set of its distinct k-word shingles.  Documents with equal sets
collapse first.  Every remaining set enters several independent trees: a tree
sends it down branches picked by minwise tokens, so similar sets meet in the same
nodes.  A node with few members is compared exhaustively on full sets; a larger
one branches again by further tokens.  Nodes that stay large, mostly of near copies
of one text, are compared block by block together with a few members that all blocks
share.  That usually joins most of a node; what it leaves apart then meets every block.  A pair at similarity 0.85 is missed by one
tree with probability about 0.03 at most, by all four with about one in a million;
at 0.8 it is 0.06 and about one in 80,000.

Only spanning links leave a comparison, so a large group of similar texts yields
as many rows as it has members, not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.components import connected_components
from paddock.functions.scratch import Scratch, broadcast_if_small

TOKENS = 32  # minwise tokens a document can branch by
TREES = 4
PICKS = 2  # branches a document takes at every node
LEAF = 64  # nodes of at most so many members are compared, larger ones branch
DEPTH = 3
BLOCK = 1000  # members that one comparison holds at most, and ...
BLOCK_SHINGLES = 1 << 22  # ... their shingles, unless one text has more
PIVOTS = 4  # members of a large node that every block holds

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, k: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the k-word shingles; A-Z are lower-cased, words end at ASCII white space.

    Fewer than k words form one shingle, no words an empty set.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(k, len(words))
    rows = len(words) - width + 1
    out = np.full(rows, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i:i + rows]) * _FOLD
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _minwise(shingles: np.ndarray) -> np.ndarray:
    if len(shingles) > 50_000:
        return np.array([(shingles * m).min() for m in _MULTIPLIERS]).view(np.int64)
    return (shingles[None, :] * _MULTIPLIERS[:, None]).min(axis=1).view(np.int64)


def _signatures(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, tokens = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), k)
                digest = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)
                sizes.append(len(shingles))
                high.append(digest[0])
                low.append(digest[1])
                tokens.append(_minwise(shingles) if len(shingles) else np.empty(0, np.int64))
            lengths = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
            flat = np.concatenate(tokens) if tokens else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat))],
                ["doc", "n_shingles", "high", "low", "tokens"])
    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), k).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "shingles"])
    return run


def similar_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first index of its group, groups joined by pairs of at least ``percent`` Jaccard similarity."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(seen > 1)  # a shingle of one set adds to no intersection
    place = np.full(len(seen), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    common = np.zeros((n, n), np.int64)
    width = 4096
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, len(shared), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, min(width, len(shared) - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += (part @ part.T).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        lower = np.where(linked, root[None, :], n).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == root).all():
            return root
        root = lower


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc")
        docs = table.column("doc").to_numpy()
        root = similar_roots([np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")], percent)
        away = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": docs[root[away]], "b": docs[away]})
    return run


def _leaves(distinct: DataFrame, scratch: Scratch) -> DataFrame:
    """``(leaf, members, blocks, doc, n_shingles)``: the nodes in which documents have to be compared, equal nodes once."""
    roots = F.array(*[F.xxhash64(F.lit(i), F.col("tokens")[i]) for i in range(TREES * PICKS)])
    nodes = scratch.table(distinct.select("doc", "n_shingles", F.explode(roots).alias("node")), "nodes-0")
    leaves = []
    for depth in range(DEPTH):
        # Nodes with the same members get the same name, so each set of members is compared once.
        sizes = nodes.groupBy("node").agg(
            F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("doc") % (1 << 40)).alias("total"),
            F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("mixed"), F.sum("n_shingles").alias("weight"))
        sizes = sizes.where("members > 1").withColumn("leaf", F.xxhash64("members", "total", "mixed"))
        blocks = _parts(F.col("members"), F.col("weight")).alias("blocks")
        members = scratch.table(nodes.join(sizes.select("node", "leaf", "members", blocks), "node"), f"members-{depth}")
        last = depth == DEPTH - 1
        leaves.append(members.where(F.lit(last) | (F.col("members") <= LEAF)).select("leaf", "members", "blocks", "doc", "n_shingles"))
        if last:
            break
        picks = [F.pmod(F.xxhash64("node", F.lit(i)), F.lit(TOKENS)).cast("int") for i in range(PICKS)]
        children = F.array(*[F.xxhash64("node", p, F.get("tokens", p)) for p in picks])
        nodes = members.where(F.col("members") > LEAF).select("doc", "node").join(distinct.select("doc", "n_shingles", "tokens"), "doc")
        nodes = scratch.table(nodes.select("doc", "n_shingles", F.explode(children).alias("node")).distinct(), f"nodes-{depth + 1}")
    out = leaves[0]
    for more in leaves[1:]:
        out = out.union(more)
    return out.distinct()


def _block(doc: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(doc, F.lit(3)), blocks).cast("int")


def _in_blocks(leaves: DataFrame) -> DataFrame:
    """``(leaf, doc)`` with large leaves cut into blocks, which share the leaf's pivots."""
    own = F.when(F.col("blocks") == 1, F.col("leaf")).otherwise(F.xxhash64("leaf", _block("doc", F.col("blocks"))))
    lowest = [F.min(F.struct(F.xxhash64("doc", F.lit(10 + i)), "doc")).doc for i in range(PIVOTS)]
    pivots = leaves.where("blocks > 1").groupBy("leaf", "blocks").agg(F.array_distinct(F.array(*lowest)).alias("docs"))
    pivots = pivots.select("leaf", "docs", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pivots = pivots.select(F.xxhash64("leaf", "block").alias("leaf"), F.explode("docs").alias("doc"))
    return leaves.select(own.alias("leaf"), "doc").union(pivots).distinct()


def _parts(members: Column, weight: Column) -> Column:
    """Comparisons that so many members with so many shingles are dealt over."""
    return F.ceil(F.greatest(members / BLOCK, weight / BLOCK_SHINGLES)).cast("int")


def _across_blocks(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """``(leaf, doc)`` for the pairs of large leaves that may still lack a link.

    Members of the component that most of a leaf belongs to need no more links among
    themselves.  All others visit every block, at most ``BLOCK`` of them at once.
    A large group of similar texts fills many leaves with nearly the same members.
    Leaves that share the first of them in a random order are visited as one.
    """
    found = leaves.join(components.withColumnRenamed("vertex", "doc"), "doc", "left")
    found = found.withColumn("component", F.coalesce("component", "doc"))
    sizes = found.groupBy("leaf", "component").agg(F.count(F.lit(1)).alias("n"), F.min(F.xxhash64("doc", F.lit(5))).alias("first"))
    most = sizes.groupBy("leaf").agg(F.max(F.struct("n", "component", "first")).alias("most"), F.sum("n").alias("all"))
    most = most.where("all > most.n").select("leaf", F.xxhash64("most.component", "most.first").alias("group"), "most.component")
    found = found.withColumnRenamed("component", "own").join(most, "leaf")
    found = found.select("group", "doc", "n_shingles", (F.col("own") != F.col("component")).alias("guest")).distinct()
    guests = [F.sum(F.when(F.col("guest"), n).otherwise(0)) for n in (F.lit(1), F.col("n_shingles"))]
    dealt = found.groupBy("group").agg(_parts(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks"), _parts(*guests).alias("visits"))
    found = found.join(dealt, "group")
    visit = F.pmod(F.xxhash64("doc", F.lit(4)), F.col("visits")).cast("int")
    hosts = found.select("group", _block("doc", F.col("blocks")).alias("block"), F.explode(F.sequence(F.lit(0), F.col("visits") - 1)).alias("visit"), "doc")
    guests = found.where("guest").select("group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), visit.alias("visit"), "doc")
    return hosts.union(guests).select(F.xxhash64("group", "block", "visit").alias("leaf"), "doc").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
                          percent: int = 85, scratch: Scratch | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents whose shingle sets have a Jaccard similarity of at least ``percent``
    are linked; ``component_id`` is the smallest id reachable over links and ``kept``
    marks the document that carries it.  NULL, empty and blank texts have no
    shingles, link with nothing and are kept.  Ids are integers, unique and not NULL.
    An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    signed = scratch.table(
        docs.mapInArrow(_signatures(k), "doc bigint, n_shingles bigint, high bigint, low bigint, tokens array<bigint>"),
        "signatures")
    distinct = scratch.table(
        signed.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens")),
        "distinct")
    leaves = scratch.table(_leaves(distinct, scratch), "leaves")
    wanted = scratch.table(leaves.select("doc").distinct(), "wanted")
    texts = docs.join(broadcast_if_small(wanted), "doc", "left_semi")
    sets = scratch.table(texts.mapInArrow(_sets(k), "doc bigint, shingles binary"), "sets")

    def compared(groups: DataFrame, name: str) -> DataFrame:
        groups = broadcast_if_small(scratch.table(groups, f"{name}-groups"))
        return scratch.table(sets.join(groups, "doc").groupBy("leaf").applyInArrow(_links(percent), "a bigint, b bigint"), name)

    links = compared(_in_blocks(leaves), "links")
    components = connected_components(links, scratch)
    large = leaves.where("blocks > 1")
    if not large.isEmpty():
        more = compared(_across_blocks(large, components), "more-links")
        components = connected_components(components.select(F.col("vertex").alias("a"), F.col("component").alias("b")).union(more), scratch, "all")
    groups = distinct.select("high", "low", "doc").join(components.withColumnRenamed("vertex", "doc"), "doc", "left")
    groups = groups.select("high", "low", F.coalesce("component", "doc").alias("component"))
    out = signed.select("doc", "n_shingles", "high", "low").join(groups, ["high", "low"], "left")
    component = F.coalesce("component", "doc")
    return out.select(F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"),
                      (component == F.col("doc")).alias("kept"))
