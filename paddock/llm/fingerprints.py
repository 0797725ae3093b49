"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed, and of each ``WINDOW`` neighbouring hashes the
smallest is kept, the rightmost of equal ones.  Two texts that share a passage of
``GRAM + WINDOW - 1`` words therefore share at least one kept hash, wherever the passage
stands, and the kept word positions tell where.  Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.llm.lambdas import let

GRAM = 5
WINDOW = 16
WORD = r"\S{1,24}"  # longer runs without white space count as several words
_PLACE_BITS = 22  # low bits of a kept value: the word position; the hash fills the bits above


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Kept grams of ``text`` in text order, as bigints of hash and position.

    A text of fewer than ``gram`` words is one gram; NULL, empty and blank texts keep nothing.
    Positions beyond 2**22 words start again at 0.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    last = (1 << _PLACE_BITS) - 1

    def keep(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - gram, F.lit(0)))

        # The position is stored as its distance from the top, so that the smaller of two equal hashes is the rightmost.
        def value(i: Column) -> Column:
            mixed = F.xxhash64(*[F.get(h, i + j) for j in range(gram)])
            return F.shiftleft(F.shiftright(mixed, _PLACE_BITS), _PLACE_BITS).bitwiseOR(F.lit(last) - i.bitwiseAND(last))
        return let(F.transform(starts, value), minima)

    def minima(g: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(g) - window + 1, F.lit(1)))
        return F.array_distinct(F.transform(firsts, lambda i: F.array_min(F.slice(g, i, window))))

    return let(hashes, lambda h: F.when(F.size(h) > 0, keep(h)).otherwise(F.array().cast("array<bigint>")))


def kept_hashes(kept: Column) -> Column:
    return F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, _PLACE_BITS)))


def kept_positions(kept: Column) -> Column:
    """Word position, from 0, at which each kept gram starts."""
    last = (1 << _PLACE_BITS) - 1
    return F.transform(kept, lambda v: F.lit(last) - v.bitwiseAND(last))


def as_text(kept: Column) -> Column:
    """``hash:position`` of every kept gram in hexadecimal, joined by blanks."""
    last = (1 << _PLACE_BITS) - 1
    return F.array_join(F.transform(kept, lambda v: F.concat_ws(
        ":", F.hex(F.shiftrightunsigned(v, _PLACE_BITS)), F.hex(F.lit(last) - v.bitwiseAND(last)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared kept hashes over all kept hashes of two fingerprints; 1 for two empty ones."""
    def ratio(x: Column, y: Column) -> Column:
        common = F.size(F.array_intersect(x, y))
        every = F.size(x) + F.size(y) - common
        return F.when(every == 0, 1.0).otherwise(common / every)
    return let(kept_hashes(a), lambda x: let(kept_hashes(b), lambda y: ratio(x, y)))
