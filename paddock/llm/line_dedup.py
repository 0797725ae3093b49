"""Removes lines that an earlier document or line already has, up to one edited character.

Two texts are one edit apart exactly if deleting one character from one or both gives
the same string.  So every line emits its deletion variants as hashed keys and equal keys
join; the edit distance of what meets is then checked on the lines themselves.

Exact repeats collapse first, at every length.  One edit leaves the first or the last half of a line as it was,
so only lines that share a half with another line emit variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch, broadcast_if_small

MIN_CHARS = 30  # shorter lines are often one edit apart by chance, so only their exact repeats go
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _halves(line: Column, longer: Column) -> list[Column]:
    """Keys of the two halves of ``line`` as it looks beside a partner, ``longer`` being the greater length of both."""
    half = F.floor(longer / 2).cast("int")
    rest = longer - half
    return [F.xxhash64(longer, F.lit("first"), F.substring(line, F.lit(1), half)),
            F.xxhash64(longer, F.lit("last"), F.substring(line, F.length(line) - rest + 1, rest))]


def deletion_keys(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the text and of each text with one character deleted; and for each deletion a key that also has its place.

    Lines that share a key of the second kind differ in one replaced character.
    """
    with np.errstate(over="ignore"):
        code = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        code = (code + np.uint64(1)) * _MIX
        code ^= code >> np.uint64(31)
        power = np.full(len(code), _BASE, np.uint64).cumprod() * np.uint64(_INVERSE)
        below = np.append(np.uint64(0), (code * power).cumsum())
        cut = below[:-1] + (below[-1] - below[1:]) * np.uint64(_INVERSE)
        place = (np.arange(1, len(code) + 1, dtype=np.uint64) * _MIX) ^ np.uint64(len(code))
        placed = (cut ^ place) * _MIX
    return np.concatenate([below[-1:], cut]).view(np.int64), placed.view(np.int64)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            cut, placed = deletion_keys(text)
            whole = np.zeros(len(cut) + len(placed), bool)
            whole[0] = True
            replaced = np.arange(len(whole)) >= len(cut)
            keys = np.concatenate([cut, placed])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(replaced), pa.array(whole), pa.array(np.full(len(keys), place["doc"])),
                 pa.array(np.full(len(keys), place["no"], np.int32))], ["key", "replaced", "whole", "doc", "no"])


def _near_repeats(texts: DataFrame) -> DataFrame:
    """Places of the lines in ``texts(place, line)`` that are one edit away from an earlier one."""
    keys = texts.mapInArrow(_variants, "key bigint, replaced boolean, whole boolean, doc bigint, no int")
    keys = keys.withColumn("place", F.struct("doc", "no"))
    # A key has at most one line for each character and position, however often lines repeat.
    group = Window.partitionBy("key", "replaced")
    first = F.min("place").over(group)
    whole = F.min(F.when(F.col("whole"), F.col("place"))).over(group)
    cut = F.min(F.when(~F.col("whole"), F.col("place"))).over(group)
    partner = F.when(F.col("replaced"), first).when(F.col("whole"), cut).otherwise(whole)
    pairs = keys.select("place", partner.alias("earlier")).where(F.col("earlier") < F.col("place")).distinct()
    earlier = texts.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line"))
    pairs = pairs.join(texts, "place").join(earlier, "earlier")
    return pairs.where(F.levenshtein("line", "earlier_line", 1) == 1).select("place").distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                        scratch: Scratch | None = None) -> DataFrame:
    """One row per document: ``doc_id, text, n_lines, n_removed``.

    A line goes if an earlier one, by ``(doc_id, line number)``, equals it; lines of white space stay.  Of lines of at
    least ``min_chars`` characters, one also goes if an earlier one is one inserted, deleted or replaced character
    away; that earlier line need not have stayed itself.
    NULL texts stay NULL with 0 lines; a text without any line left is empty.  Ids are unique integers.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("no", "line")).where(F.col("line").rlike(r"\S"))
    size = F.length("line")
    # The first two keys tell equal lines; the other two find a longer partner, which short lines do not look for.
    longer = [F.when(size >= min_chars, k) for k in _halves(F.col("line"), size + 1)]
    halves = [k.alias(f"half{i}") for i, k in enumerate(_halves(F.col("line"), size) + longer)]
    same, names = ["half0", "half1"], ["half0", "half1", "half2", "half3"]
    places = scratch.table(lines.select(F.struct("doc", "no").alias("place"), *halves), "places")
    distinct = places.groupBy(*names).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    distinct = scratch.table(distinct, "distinct")
    sides = distinct.where("half2 is not null").select("first", F.explode(F.array(*names)).alias("half"))
    shared = sides.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    alike = scratch.table(sides.join(shared, "half", "left_semi").select(F.col("first").alias("place")).distinct(), "alike")
    texts = lines.select(F.struct("doc", "no").alias("place"), "line").join(broadcast_if_small(alike), "place", "left_semi")
    near = _near_repeats(scratch.table(texts, "texts")).select(F.col("place").alias("first"), F.lit(True).alias("near"))
    repeated = distinct.join(near, "first", "left").where("near or n > 1")
    gone = places.join(repeated.select(*same, "first", "near"), same).where(F.col("near").isNotNull() | (F.col("place") != F.col("first")))
    gone = gone.groupBy("place.doc").agg(F.collect_set("place.no").alias("gone"))
    every = F.split("text", "\n")
    kept = F.array_join(F.filter(every, lambda _, i: ~F.array_contains("gone", i)), "\n")
    return docs.join(gone, "doc", "left").select(
        F.col("doc").alias("doc_id"), F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size(every), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
