"""Removes passages that stand in a corpus more than once, by blockwise suffix sorting with a difference cover.

Two suffixes *tie* when their first ``length`` bytes agree; every byte of such a tie goes.
Sorting all suffixes of a corpus would take many times its size, so the work is split:

1. *Cover sample.*  In every text the offsets that fall into a difference cover modulo 133
   are sampled, one byte in eleven.  Whatever the distance between two equal passages, within
   133 bytes both have a sampled offset at the same place.  A passage without a sample whose
   following bytes recur cannot recur itself and is never sorted.
2. *Ranks for long ties.*  Sampled suffixes that agree for 132 bytes more than ``length`` share a
   rank.  All suffixes up to the next aligned sample then tie as well, which settles long copies
   without sorting their suffixes.  The first holder of a rank still stands in for the others.
3. *Buckets.*  The suffixes left, mostly at the ends of copied passages, are dealt into buckets by
   content.  A task sorts one bucket at a time, and the number of buckets follows the corpus.

Keys that a piece of the corpus holds several times leave it once, so a passage found in a
third of all documents does not fill a bucket.  Keys are 64-bit hashes of the bytes compared,
within buckets that another hash picks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch

PERIOD = 133
COVER = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109])  # its differences give every number below PERIOD
PIECE = 4 << 20  # bytes of text that a task looks at together
SLICE = 1 << 20  # suffixes hashed together
BUCKET_BYTES = 8 << 20  # text per bucket

SAMPLED, FIRST, COPY, TIED = range(4)  # what a recorded offset is, see _KINDS
_DEALT = "bucket bigint, docs binary, places binary, high binary, low binary, marks binary"
_FOUND = "home bigint, kind int, docs binary, places binary"
_KINDS = ("sampled", "first", "copy", "tied")
_MANY, _QUIET = 1, 2


def hashes(text: bytes, at: np.ndarray, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of the ``size`` (at least 8) bytes from each offset; ``text`` ends with 8 spare bytes."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    one = np.zeros(len(at), np.uint64) + np.asarray(size, np.uint64)
    two = ~one
    last = size - 8
    for k in range(0, int(np.max(size, initial=8)), 8):
        word = words[at + np.minimum(k, last)]
        one = (one ^ word) * np.uint64(0x9E3779B97F4A7C15)
        one ^= one >> np.uint64(32)
        two = (two + word) * np.uint64(0xC2B2AE3D27D4EB4F)
        two ^= two >> np.uint64(29)
    return one, two


def _pack(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary cell for each run of ``values`` up to the next of ``ends``, its bytes by rank so that they compress."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return pa.array([planes[a:b].T.tobytes() for a, b in zip([0, *ends[:-1]], ends)], pa.binary())


def _unpack(cells: list[bytes], dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    parts = [np.frombuffer(c, np.uint8).reshape(size, -1).T for c in cells if c]
    return np.concatenate([np.empty((0, size), np.uint8), *parts]).view(dtype).ravel()


def _ends(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values ends."""
    return np.append(np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, len(sorted_values))


def _deal(docs: np.ndarray, places: np.ndarray, keys: tuple[np.ndarray, np.ndarray], quiet: np.ndarray, buckets: int,
          short: bool) -> Iterator[pa.RecordBatch]:
    """Rows for the buckets: each key once, with its first holder; the other holders are known to be copies.

    ``quiet`` holders stand for a key but need no answer.  ``short`` keys have 32 bits, enough for a filter.
    """
    one, two = keys
    order = np.argsort(one, kind="stable")
    again = one[order][1:] == one[order][:-1]
    start, many = np.ones(len(one), bool), np.zeros(len(one), bool)
    start[order[1:]] = ~again
    many[order[:-1]] = again
    marks = (many * _MANY | quiet * _QUIET).astype(np.uint8)
    bucket = (two % np.uint64(buckets)).astype(np.int64)
    high, low = (one >> np.uint64(32)).astype(np.uint32), one.astype(np.uint32)
    docs, places = np.where(quiet, 0, docs), np.where(quiet, 0, places).astype(np.int32)
    for chosen, to, keyed in ((~start & ~quiet, docs % buckets, False), (start, bucket, True)):
        chosen = np.flatnonzero(chosen)
        if len(chosen):
            chosen = chosen[np.argsort(to[chosen], kind="stable")]
            to = to[chosen]
            ends = _ends(to)
            empty = pa.array([b""] * len(ends), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(to[ends - 1]), _pack(docs[chosen], ends), _pack(places[chosen], ends), _pack(high[chosen], ends) if keyed else empty,
                 _pack(low[chosen], ends) if keyed and not short else empty, _pack(marks[chosen], ends) if keyed else empty],
                ["bucket", "docs", "places", "high", "low", "marks"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[bytes]]]:
    """Batches cut where their text passes ``PIECE`` bytes, documents in order of id."""
    for batch in batches:
        batch = batch.sort_by("doc")
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        piece = np.cumsum([len(t) for t in texts], dtype=np.int64) // PIECE
        begin = 0
        for end in _ends(piece) if len(piece) else []:
            yield batch.slice(begin, end - begin), batch.column("doc").to_numpy()[begin:end], texts[begin:end]
            begin = end


def _offsets(cell: pa.Scalar) -> np.ndarray:
    return _unpack([cell.as_py()], np.int32).astype(np.int64)


def covered(n: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the intervals; bounds outside are cut."""
    begin, end = np.clip(begin, 0, n), np.clip(end, 0, n)
    return np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def _suffixes(choose: Callable, sizes: Callable, buckets: int, short: bool):
    """Deals the suffixes that ``choose(row, n)`` picks in every text, keyed by ``sizes(n, places)`` bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, docs, texts in _pieces(batches):
            chosen = [choose(piece, i, len(t)) for i, t in enumerate(texts)]
            counts = [len(places) for places, _ in chosen]
            if not sum(counts):
                continue
            length = np.array([len(t) for t in texts])
            begin, owner = np.cumsum(length) - length, np.repeat(np.arange(len(texts)), counts)
            places, quiet = (np.concatenate(part) for part in zip(*chosen))
            text = b"".join([*texts, bytes(8)])
            for s in range(0, len(places), SLICE):
                own, place = owner[s:s + SLICE], places[s:s + SLICE]
                key = hashes(text, begin[own] + place, sizes(length[own], place))
                yield from _deal(docs[own], place, key, quiet[s:s + SLICE], buckets, short)
    return run


def _sort_bucket(first: int, copy: int, buckets: int):
    """Offsets whose key has another holder: the first holder as ``first``, all others as ``copy``."""
    def run(table: pa.Table) -> pa.Table:
        def column(name: str, dtype: type, keyed: bool = True) -> np.ndarray:
            return _unpack(table.filter(pc.equal(pc.greater(pc.binary_length(table["high"]), 0), keyed))[name].to_pylist(), dtype)

        doc, place, marks = column("docs", np.int64), column("places", np.int32), column("marks", np.uint8)
        key, low = column("high", np.uint32).astype(np.uint64) << np.uint64(32), column("low", np.uint32)
        if len(low):
            key |= low
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        tied = np.append(same, False) | np.append(False, same) | (marks[order] & _MANY > 0)
        order = order[tied[:len(order)]]  # few: only these need their holders in order
        order = order[np.lexsort((place[order], doc[order], marks[order] & _QUIET, key[order]))]
        key, doc, place, marks = key[order], doc[order], place[order], marks[order]
        start = np.append(True, key[1:] != key[:-1])[:len(key)]
        told = marks & _QUIET == 0
        known_doc, known_place = column("docs", np.int64, False), column("places", np.int32, False)
        doc = np.concatenate([doc[told], known_doc])
        place = np.concatenate([place[told], known_place])
        kind = np.concatenate([np.where(start[told], first, copy), np.full(len(known_doc), copy)]).astype(np.int32)
        home = doc % buckets
        order = np.lexsort((kind, home))
        home, kind = home[order], kind[order]
        ends = _ends(home * len(_KINDS) + kind) if len(home) else np.empty(0, np.int64)
        return pa.table([pa.array(home[ends - 1]), pa.array(kind[ends - 1]), _pack(doc[order], ends), _pack(place[order], ends)],
                        ["home", "kind", "docs", "places"])
    return run


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document of a home bucket, with its packed offsets of every kind."""
    doc, place = _unpack(table["docs"].to_pylist(), np.int64), _unpack(table["places"].to_pylist(), np.int32)
    kind = np.repeat(table["kind"].to_numpy(), [len(c) // 8 for c in table["docs"].to_pylist()])
    names = np.unique(doc)
    columns = [pa.array(names)]
    for k in range(len(_KINDS)):
        chosen = np.flatnonzero(kind == k)
        chosen = chosen[np.lexsort((place[chosen], doc[chosen]))]
        columns.append(_pack(place[chosen], np.searchsorted(doc[chosen], names, "right")))
    return pa.table(columns, ["doc", *_KINDS])


def _with_offsets(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Texts with their recorded offsets."""
    offsets = found.groupBy("home").applyInArrow(_by_document, "doc bigint, " + ", ".join(f"{kind} binary" for kind in _KINDS))
    return docs.join(offsets, "doc", how)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, docs, texts in _pieces(batches):
            spans, kept = [], []
            for i, text in enumerate(texts):
                long = np.concatenate([_offsets(piece.column(name)[i]) for name in ("first", "copy")])
                tied = _offsets(piece.column("tied")[i])
                begin = np.concatenate([long, tied])
                if not len(begin):
                    spans.append([])
                    kept.append(text)
                    continue
                end = np.minimum(np.concatenate([long + length + PERIOD - 1, tied + length]), len(text))
                order = np.argsort(begin)
                begin, end = begin[order], np.maximum.accumulate(end[order])
                new = np.append(True, begin[1:] > end[:-1])
                runs = np.stack([begin[new], end[np.append(new[1:], True)]], axis=1).tolist()
                spans.append([{"start": a, "length": b - a} for a, b in runs])
                borders = [0, *[x for run in runs for x in run], len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                             scratch: Scratch | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, removed, kept``.

    A byte goes when it lies in a string of ``length`` bytes (141 or more) that also starts
    elsewhere in ``docs``, in the same text included; occurrences may overlap, and all of them
    go.  Strings do not cross texts.  ``removed`` lists the runs taken out as start and length in
    UTF-8 bytes, in order; ``kept`` holds the remaining bytes, which can begin or end inside a character.

    NULL and empty texts give zero bytes and an empty ``kept``.  Ids are integers, unique and not NULL.
    An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    window = length - PERIOD + 1
    if window < 8:
        raise ValueError(f"length must be at least {PERIOD + 7}")
    scratch = scratch or Scratch(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    tail = length + PERIOD - 1

    def sample(piece: pa.RecordBatch, i: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n < length:
            return np.empty(0, np.int64), np.empty(0, bool)
        places = (np.arange(0, n, PERIOD)[:, None] + COVER).ravel()
        places = places[:np.searchsorted(places, n - window, "right")]
        return places, np.zeros(len(places), bool)

    def ranked(piece: pa.RecordBatch, i: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        places = _offsets(piece.column("sampled")[i])
        places = places[places <= n - length]
        return places, np.zeros(len(places), bool)

    def unsettled(piece: pa.RecordBatch, i: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        sampled, first, copy = (_offsets(piece.column(name)[i]) for name in ("sampled", "first", "copy"))
        n = n - length + 1
        places = np.flatnonzero(covered(n, sampled - PERIOD + 1, sampled + 1) & ~covered(n, copy, copy + PERIOD))
        return places, covered(n, first, first + PERIOD)[places]

    def recurring(texts: DataFrame, choose: Callable, sizes: Callable, first: int, copy: int, short: bool = False) -> DataFrame:
        dealt = texts.mapInArrow(_suffixes(choose, sizes, buckets, short), _DEALT)
        return scratch.table(dealt.groupBy("bucket").applyInArrow(_sort_bucket(first, copy, buckets), _FOUND), f"found-{copy}")

    sampled = recurring(docs, sample, lambda n, at: window, SAMPLED, SAMPLED, short=True)
    long = recurring(_with_offsets(docs, sampled), ranked, lambda n, at: np.minimum(tail, n - at), FIRST, COPY)
    known = _with_offsets(docs, sampled.union(long))
    tied = recurring(known, unsettled, lambda n, at: length, TIED, TIED)
    final = _with_offsets(docs, long.union(tied), "left")
    return final.mapInArrow(_cut(length), "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, length: bigint>>, kept binary")
