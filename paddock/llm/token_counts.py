"""Document lengths from flat token files that have no index.

Such a file is nothing but fixed-width little-endian token ids with an end-of-document id
after every document.  Files are cut into blocks; one vectorised comparison finds the end
ids of a block.  A document may begin blocks earlier, so a running maximum over the blocks
of a file carries the last end id forward, and a running sum numbers the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def write_flat_tokens(tokens: DataFrame, folder: str, end_id: int, width: int = 2) -> None:
    """Writes one binary column of ids, a row for each document, as flat files with ``end_id`` after every row.

    Spark's text writer puts down the bytes of a string as they are and the line separator after
    each, which here is the end id; its bytes must be ASCII.
    """
    end = end_id.to_bytes(width, "little").decode("ascii")
    tokens.select(F.col(tokens.columns[0]).cast("string")).write.option("lineSep", end).text(folder)


def _ends(end_id: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, sizes = [], []
            for block in batch.column(2):
                ids = np.frombuffer(block.as_buffer(), f"<u{width}")
                ends.append(np.flatnonzero(ids == end_id))
                sizes.append(len(ids))
            bounds = np.cumsum([0, *map(len, ends)], dtype=np.int32)
            flat = pa.array(np.concatenate(ends) if ends else np.empty(0, np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), flat)],
                ["file", "block", "size", "ends"])
    return run


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the flat files in ``folder``: ``file, document, start, n_tokens, closed``.

    ``document`` numbers the documents of a file from 0, ``start`` is the place of its first id, and ``n_tokens``
    leaves the end id out.  Ids after the last end id are a document that is not ``closed``.  Empty files
    have no rows.  A task holds one file, so writers should keep files to some hundred MB.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length", "content")
    step = block_tokens * width
    blocks = F.transform(F.sequence(F.lit(0), F.ceil(F.col("length") / step).cast("int") - 1),
                         lambda i: F.struct(i.alias("block"), F.substring(F.col("content"), i * step + 1, F.lit(step)).alias("ids")))
    cut = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), F.explode(blocks).alias("at"))
    found = cut.select("file", "at.block", "at.ids").mapInArrow(
        _ends(end_id, width), "file string, block int, size bigint, ends array<bigint>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("block").cast("bigint") * block_tokens
    last = F.max(offset + F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(earlier)
    count = F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0))
    final = F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()
    found = found.select("file", offset.alias("offset"), "size", "ends", F.coalesce(last, F.lit(-1)).alias("last"), count.alias("count"),
                         final.alias("final"))
    # Every end id closes the document that starts after the end id before it; ids left over at the end of a file follow.
    ends = F.transform("ends", lambda e: e + F.col("offset"))
    stop = F.col("offset") + F.col("size")
    open_end = F.col("final") & (F.coalesce(F.element_at(F.when(F.size("ends") > 0, ends), -1), F.col("last")) < stop - 1)
    ends = F.when(open_end, F.concat(ends, F.array(stop))).otherwise(ends)
    befores = F.concat(F.array("last"), ends)
    rows = found.select("file", "count", stop.alias("stop"), F.posexplode(F.arrays_zip(befores.alias("before"), ends.alias("end"))).alias("i", "at"))
    rows = rows.where("at.end is not null")
    return rows.select("file", (F.col("count") + F.col("i")).alias("document"), (F.col("at.before") + 1).alias("start"),
                       (F.col("at.end") - F.col("at.before") - 1).alias("n_tokens"), (F.col("at.end") < F.col("stop")).alias("closed"))
