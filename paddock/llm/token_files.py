"""Token files: documents as ranked ids in byte-aligned variable-length coding.

Ids are replaced by their frequency rank over the whole corpus, so common tokens
take one byte.  A block holds consecutive documents as two byte strings: control
bytes with four 2-bit lengths each, and the ids' bytes without gaps.  A decoder
looks a control byte up in a table of 256 byte masks and places all bytes of a
block at once, without a branch per id.

Blocks are rows of a Parquet folder in ascending document order, so the format
works on any storage Spark writes to and a failed task leaves no partial file.

    blocks/      first_row, doc_ids, lengths, control, data
    vocabulary/  rank, token
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch, writing

BLOCK_TOKENS = 1 << 18
CACHED_PIECES = 800_000  # a worker forgets its pieces beyond this number; results do not depend on it
# For each control byte which of 4 x 4 bytes are present: a 2-bit field f stands for f + 1 bytes.
_PRESENT = np.array([[b <= (c >> 2 * i & 3) for i in range(4) for b in range(4)] for c in range(256)])


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The pre-tokenizer always starts a new token at a single space or line end between two
    other characters, and at a full stop or comma after a letter, so the ids of a text are
    those of its pieces in order.  Texts with other white space next to these are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.marks = {mark: self._whole(mark) for mark in "\n.,"}
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how the vocabulary writes a space
        # Ids by piece, without and with a space before it; None stands for a piece that can't be encoded alone.
        self.first: dict[str, bytes | None] = {}
        self.later: dict[str, bytes | None] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_words(self, words: list[str], known: dict[str, bytes | None], lead: str) -> None:
        """Many words go in one text: after a space each, or a line each, as a line end is a token of its own."""
        line_end, gap = np.frombuffer(self.marks["\n"], "<u4")[0], 0 if lead else 4
        for at in range(0, len(words), 500):
            group = words[at:at + 500]
            text = lead + (lead or "\n").join(group)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.after_space[ids])[1:] if lead else np.flatnonzero(ids == line_end)
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, [*(4 * ends).tolist(), len(raw)], strict=True):
                known[word] = raw[start:end]
                start = end + gap

    def _learn(self, pieces: set[str], known: dict[str, bytes | None], lead: str) -> None:
        if len(known) > CACHED_PIECES:
            known.clear()
        words, marked = set(), []
        for piece in pieces.difference(known):
            if not piece or piece[0].isspace() or piece[-1].isspace() or "\n" in piece:
                known[piece] = None
            elif piece[-1] in ".," and piece[-2:-1].isalpha():
                marked.append(piece)
                if piece[:-1] not in known:
                    words.add(piece[:-1])
            else:
                words.add(piece)
        self._encode_words(list(words), known, lead)
        for piece in marked:
            known[piece] = known[piece[:-1]] + self.marks[piece[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        lines = [[line.split(" ") for line in text.split("\n")] for text in texts]
        self._learn({line[0] for text in lines for line in text}, self.first, "")
        self._learn(set(chain.from_iterable(line[1:] for text in lines for line in text)), self.later, " ")
        first, later, line_end, out = self.first, self.later.__getitem__, self.marks["\n"], []
        for text, parts in zip(texts, lines, strict=True):
            try:
                out.append(line_end.join([first[line[0]] + b"".join(map(later, line[1:])) for line in parts]))
            except TypeError:
                out.append(self._whole(text))
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    """Shared by the tasks that one Python worker runs after each other."""
    return PieceEncoder(tokenizer_file)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit numbers; the last group of four is filled with zeros."""
    filled = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    filled[:len(ranks)] = ranks
    extra = (filled > 0xFF).astype(np.uint8) + (filled > 0xFFFF) + (filled > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    return control.tobytes(), filled.view(np.uint8)[_PRESENT[control].ravel()].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    present = _PRESENT[np.frombuffer(control, np.uint8)].ravel()
    out = np.zeros(len(present), np.uint8)
    out[present] = np.frombuffer(data, np.uint8)
    return out.view("<u4")[:count]


def _tokenize(tokenizer_file: str, end_id: int, width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end = np.array([end_id], width).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                encoded = encoder.encode([t or "" for t in batch.column(2).to_pylist()])
                ids = [np.frombuffer(x, "<u4").astype(width).tobytes() + end for x in encoded]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(ids, pa.binary())], ["row", "doc", "ids"])
    return run


def _count(width: str, vocabulary: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids = b"".join(batch.slice(at, 1000).column(0).to_pylist())
                counts += np.bincount(np.frombuffer(ids, width), minlength=vocabulary)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])
    return run


def _pack(rank: np.ndarray, width: str):
    def block(rows: list[int], docs: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
        control, data = encode_ranks(rank[np.concatenate(ids)])
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[:1]), pa.array([docs], pa.list_(pa.int64())), pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
             pa.array([control]), pa.array([data])], ["first_row", "doc_ids", "lengths", "control", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, docs, ids, size = [], [], [], 0
        for batch in batches:
            for row, doc, raw in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if rows and (size >= BLOCK_TOKENS or row != rows[-1] + 1):
                    yield block(rows, docs, ids)
                    rows, docs, ids, size = [], [], [], 0
                rows.append(row)
                docs.append(doc)
                ids.append(np.frombuffer(raw, width))
                size += len(ids[-1])
        if rows:
            yield block(rows, docs, ids)
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", scratch: Scratch | None = None) -> None:
    """Writes every whole text of ``docs`` as token ids plus ``end_id`` to ``folder``, in ascending ``id_col`` order.

    NULL and empty texts have the end id alone.  Rows with equal ids follow each other in
    the order of their texts.  ``folder`` must not exist yet.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    own = scratch or Scratch(spark)
    vocabulary = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    ordered = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc").sortWithinPartitions("doc", "text")
    ordered = ordered.select(F.monotonically_increasing_id().alias("row"), "doc", "text")
    tokens = ordered.mapInArrow(_tokenize(tokenizer_file, end_id, width), "row bigint, doc bigint, ids binary")
    with writing(spark):
        tokens.write.option("compression", "zstd").parquet(f"{own.path}/tokens")
    tokens = spark.read.parquet(f"{own.path}/tokens")
    counts = tokens.select("ids").mapInArrow(_count(width, vocabulary), "token bigint, n bigint")
    # At most one row for each id of the vocabulary.
    with writing(spark):
        ranked = [r.token for r in counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").collect()]
    rank = np.zeros(vocabulary, "<u4")
    rank[ranked] = np.arange(len(ranked))
    spark.createDataFrame(list(enumerate(ranked)), "rank int, token int").coalesce(1).write.parquet(f"{folder}/vocabulary")
    blocks = tokens.mapInArrow(
        _pack(rank, width), "first_row bigint, doc_ids array<bigint>, lengths array<bigint>, control binary, data binary")
    with writing(spark):
        blocks.write.option("compression", "none").parquet(f"{folder}/blocks")
    own.drop("tokens")


def _unpack(tokens: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, docs, lengths, control, data in zip(*(batch.column(i) for i in range(5)), strict=True):
                lengths = np.array(lengths.as_py())
                ids = tokens[decode_ranks(control.as_py(), data.as_py(), lengths.sum())]
                ends = np.cumsum(lengths)
                parts = [ids[e - n:e].tobytes() for e, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lengths), first.as_py())), docs.values, pa.array(ends - lengths),
                     pa.array(lengths), pa.array([zlib.crc32(p) for p in parts], pa.int64()), pa.array(parts)],
                    ["first_row", "doc_id", "at", "n_tokens", "ids_crc32", "ids"])
    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit numbers.
    """
    ranked = spark.read.parquet(f"{folder}/vocabulary").orderBy("rank").collect()
    blocks = spark.read.parquet(f"{folder}/blocks")
    docs = blocks.select("first_row", "doc_ids", "lengths", "control", "data").mapInArrow(
        _unpack(np.array([r.token for r in ranked], "<u4")),
        "first_row bigint, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint, ids binary")
    # Row numbers carry the writer's partition above bit 33: totals of partitions first, then blocks inside each.
    sizes = blocks.select("first_row", F.shiftright("first_row", 33).alias("part"),
                          F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before.orderBy("part")), F.lit(0)).alias("offset"))
    inside = F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("first_row")), F.lit(0))
    starts = sizes.withColumn("inside", inside).join(parts, "part")
    starts = starts.select("first_row", (F.col("offset") + F.col("inside")).alias("before"))
    return docs.join(starts, "first_row").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "ids")
