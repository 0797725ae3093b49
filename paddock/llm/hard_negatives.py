"""Hard negatives for contrastive training, searched exactly with an inverted multi-index.

For an anchor, the nearest vectors of its own class are positives.  Good negatives are vectors
of other classes that score nearly as high as a positive, but clearly below it.

Vectors are dealt into blocks, and each block is indexed by itself: one codebook for the first
half of the dimensions and one for the second cut it into cells.  A cell's score for an anchor
is bounded by the sum of two half scores, each with the radius around its codeword added.  A
heap walks through the cells in falling order of that bound, and an anchor is done with the
block once no further cell can change any of its results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch

BLOCK_ROWS = 8192  # vectors in one index
GROUP_ANCHORS = 16384  # anchors that a task looks up at once
CODEWORDS = 16  # per half
STEP = 1024  # vectors scored together

_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def _codebook(half: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords, each vector's codeword and the radius around every codeword, by a few k-means steps."""
    centres = half[np.linspace(0, len(half) - 1, min(words, len(half))).astype(int)]
    for _ in range(4):
        code = np.argmin((centres ** 2).sum(1) - 2 * half @ centres.T, axis=1)
        centres = np.stack([half[code == c].mean(0) if (code == c).any() else centres[c] for c in range(len(centres))])
    code = np.argmin((centres ** 2).sum(1) - 2 * half @ centres.T, axis=1)
    radius = np.zeros(len(centres))
    np.maximum.at(radius, code, np.sqrt(((half - centres[code]) ** 2).sum(1)))
    return centres, code, radius


class MultiIndex:
    """Cells of one block; ``rows`` holds whole numbers."""

    def __init__(self, rows: np.ndarray):
        self.half = rows.shape[1] // 2
        halves = rows[:, :self.half], rows[:, self.half:]
        (self.first, one, self.first_radius), (self.second, two, self.second_radius) = (_codebook(h, CODEWORDS) for h in halves)
        cell = one * len(self.second) + two
        self.order = np.argsort(cell, kind="stable")
        self.bounds = np.searchsorted(cell[self.order], np.arange(len(self.first) * len(self.second) + 1))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """``(bound, rows)`` of every filled cell; no row scores above its bound, and bounds never rise."""
        parts = query[:self.half], query[self.half:]
        one = self.first @ parts[0] + self.first_radius * np.sqrt((parts[0] ** 2).sum())
        two = self.second @ parts[1] + self.second_radius * np.sqrt((parts[1] ** 2).sum())
        by_one, by_two = np.argsort(-one), np.argsort(-two)
        slack = 1 + 1e-9 * (np.abs(one).max() + np.abs(two).max())  # scores are whole numbers, bounds are rounded
        heap, seen = [(-one[by_one[0]] - two[by_two[0]], 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = by_one[i] * len(by_two) + by_two[j]
            begin, end = self.bounds[cell], self.bounds[cell + 1]
            if end > begin:
                yield slack - bound, self.order[begin:end]
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(by_one) and b < len(by_two) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-one[by_one[a]] - two[by_two[b]], a, b))


def search(index: MultiIndex, rows: np.ndarray, ids: np.ndarray, fits: np.ndarray, query: np.ndarray,
           windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores its ``k`` best fitting rows as ids and scores; ties go to the smaller id."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
    open_ = set(range(len(windows)))
    waiting, size = [], 0

    def score() -> None:
        members = np.concatenate(waiting)
        members = members[fits[members]]
        scores = (rows[members] @ query).astype(np.int64)
        for w in open_:
            low, high = windows[w]
            inside = (scores >= low) & (scores <= high)
            i = np.concatenate([best[w][0], ids[members][inside]])
            s = np.concatenate([best[w][1], scores[inside]])
            top = np.lexsort((i, -s))[:k]
            best[w] = i[top], s[top]

    for bound, members in index.cells(query):
        done = {w for w in open_ if bound < windows[w][0] or (len(best[w][1]) == k and bound < best[w][1][-1])}
        if done and waiting:
            score()
            waiting, size = [], 0
        open_ -= done
        if not open_:
            return best
        waiting.append(members)
        size += len(members)
        if size >= STEP:
            score()
            waiting, size = [], 0
    if waiting:
        score()
    return best


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, short ones filled up with zeros."""
    out = np.zeros((len(column), width))
    for i, cell in enumerate(column):
        vector = cell.values.to_numpy()
        out[i, :len(vector)] = vector
    return out


def _look_up(k: int, negatives: bool, low: int, high: int):
    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(anchors):
            block, anchors = block.sort_by("id"), anchors.sort_by("anchor_id")
            width = max(2, *[len(v) for t in (block, anchors) for v in t.column("vector")])
            rows, queries = _matrix(block.column("vector"), width), _matrix(anchors.column("vector"), width)
            ids, labels = block.column("id").to_numpy(), block.column("label").to_numpy()
            index = MultiIndex(rows)
            for i, anchor in enumerate(anchors.drop_columns("vector").to_pylist()):
                same = labels == anchor["label"]
                positives = anchor["positives"] if negatives else [{"id": None, "score": None}]
                windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives] if negatives else [(-np.inf, np.inf)]
                fits = ~same if negatives else same & (ids != anchor["anchor_id"])
                for positive, (found, scores) in zip(positives, search(index, rows, ids, fits, queries[i], windows, k)):
                    out += [(anchor["anchor_id"], positive["id"], positive["score"], *row) for row in zip(found.tolist(), scores.tolist())]
        names = [field.split()[0] for field in _FOUND.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * len(names))], names)
    return run


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        scale: int = 256, scratch: Scratch | None = None) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down, and a score is the inner product of these
    whole numbers, so ties are exact; they go to the smaller id.  An anchor's positives are its best
    ``positives`` other rows of the same label.  For each of them the best ``negatives`` rows of other
    labels are returned whose score is ``low`` to ``high`` percent of the positive's.  The search is exact.

    ``anchors`` holds ids from ``vectors``.  Rows with a NULL id, label, vector or component, or a component
    that is not finite, take no part.  Vectors of different lengths are compared as if the shorter one
    ended in zeros.  Scores must stay below 2^53.  Ids are integers and unique.  Empty tables give an
    empty result; other columns are ignored.
    """
    scratch = scratch or Scratch(vectors.sparkSession)
    part = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = scratch.table(rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.transform(part, lambda x: F.floor(x * scale).cast("double")).alias("vector")), "vectors")
    queries = rows.join(anchors.select(F.col(id_col).cast("bigint").alias("id")).distinct(), "id", "left_semi")
    queries = scratch.table(queries.withColumnRenamed("id", "anchor_id"), "anchors")
    blocks, groups = rows.count() // BLOCK_ROWS + 1, queries.count() // GROUP_ANCHORS + 1

    def numbered(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    indexed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("group", numbered(groups))

    def look_up(asked: DataFrame, k: int, others: bool) -> DataFrame:
        asked = asked.withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int")).withColumn("block", numbered(blocks))
        pairs = indexed.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
        return pairs.applyInArrow(_look_up(k, others, low, high), _FOUND)

    near = _best(look_up(queries, positives, False), ["anchor_id"], positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = scratch.table(queries.join(near, "anchor_id"), "positives")
    found = _best(look_up(asked, negatives, True), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
