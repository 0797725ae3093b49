"""Rearranges documents so that a model learns to fill in their middle.

Two cuts split a text into prefix, middle and suffix, and marks before each part tell the
model which one follows.  Cuts are counted in code points, texts are stored as UTF-8.  A
*sparse exception index* converts between the two: it records only the characters of more
than one byte, by position and by the excess bytes up to there, and a binary search in it
turns a place in code points into one in bytes or back.  Spans of ASCII cost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class ExceptionIndex:
    """Multibyte characters of a UTF-8 text."""

    def __init__(self, text: bytes):
        raw = np.frombuffer(text, np.uint8)
        self.at_byte = np.flatnonzero(raw >= 0xC0)
        lead = raw[self.at_byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self.at_char = self.at_byte - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """Byte offsets of places given in code points."""
        return chars + self.excess[np.searchsorted(self.at_char, chars)]

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        """Code points before byte offsets at which a character starts or the text ends."""
        return offsets - self.excess[np.searchsorted(self.at_byte, offsets)]


def _draws(seed: int, doc: int) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{doc}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def _rearrange(seed: int, plain_percent: int, suffix_first_percent: int):
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_pylist()
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            index = ExceptionIndex(b"".join(texts))
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            first = index.to_chars(begins)
            sizes = index.to_chars(ends) - first
            draws = np.array([_draws(seed, doc) for doc in docs], np.int64).reshape(-1, 4)
            cuts = np.sort(draws[:, :2] % (sizes[:, None] + 1), axis=1)
            at = index.to_bytes(cuts + first[:, None]) - begins[:, None]
            forms, outputs = [], []
            for text, (a, b), draw in zip(texts, at.tolist(), draws):
                if not text or draw[2] % 100 >= 100 - plain_percent or p in text or s in text or m in text:
                    forms.append("plain")
                    outputs.append(text)
                elif draw[3] % 100 < suffix_first_percent:
                    forms.append("spm")
                    outputs.append(b"".join([s, text[b:], p, text[:a], m, text[a:b]]))
                else:
                    forms.append("psm")
                    outputs.append(b"".join([p, text[:a], s, text[b:], m, text[a:b]]))
            plain = np.array([form == "plain" for form in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()), pa.array(forms, pa.string()),
                 pa.array(cuts[:, 0], pa.int64(), mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain),
                 pa.array(outputs, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) for
    ``suffix_first_percent`` of the rearranged texts, or ``plain`` for ``plain_percent`` of all, which
    stay as they are and have NULL in the two lengths.  Cuts and forms depend on ``seed`` and the id alone.

    Empty texts and texts that contain a mark stay plain; NULL texts count as empty.  Ids are
    integers, not NULL; repeated ids give a row each.  An empty table gives an empty result, and
    other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    return docs.mapInArrow(
        _rearrange(seed, plain_percent, suffix_first_percent),
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)

    def between(last: str) -> Column:  # the first part without its mark
        return F.substring(F.substring_index(parts, last, 1), 4, 2**31 - 1)

    return (F.when(form == "psm", F.concat(between(SUFFIX), middle, F.substring_index(parts, SUFFIX, -1)))
            .when(form == "spm", F.concat(F.substring_index(parts, PREFIX, -1), middle, between(PREFIX)))
            .otherwise(output))
