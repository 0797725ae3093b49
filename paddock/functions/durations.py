"""Race-data text fields as numbers.

Lap, race, gap, qualifying and pit-stop times arrive as text: ``h:mm:ss.sss``,
``m:ss.sss`` or ``ss.sss``.  ``duration_ms`` turns them into whole
milliseconds (rounded half up, computed in decimal so no binary rounding
creeps in).  The absent marker ``'0'``, blanks, NULL and anything else give
NULL.  All of it is built-in expressions: it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HMS = r"^(\d+):([0-5]?\d):([0-5]?\d(?:\.\d+)?)$"
_MS = r"^(\d+):([0-5]?\d(?:\.\d+)?)$"
_S = r"^(\d+(?:\.\d+)?)$"


def _dec(text: Column) -> Column:
    return text.try_cast("decimal(24,6)")


def duration_ms(text: Column) -> Column:
    t = F.trim(text)
    hms = F.regexp_extract(t, _HMS, 1) != ""
    ms = F.regexp_extract(t, _MS, 1) != ""
    s = F.regexp_extract(t, _S, 1) != ""
    total = (
        F.when(hms, _dec(F.regexp_extract(t, _HMS, 1)) * 3600 + _dec(F.regexp_extract(t, _HMS, 2)) * 60
               + _dec(F.regexp_extract(t, _HMS, 3)))
        .when(ms, _dec(F.regexp_extract(t, _MS, 1)) * 60 + _dec(F.regexp_extract(t, _MS, 2)))
        .when(s, _dec(F.regexp_extract(t, _S, 1)))
    )
    value = F.round(total * 1000, 0).cast("bigint")
    return F.when(text.isNull() | (t == "0") | (t == ""), F.lit(None).cast("bigint")).otherwise(value)


def gap_ms(text: Column) -> Column:
    """``+ss.sss`` (or ``+m:ss.sss``) gap to the winner in milliseconds; other text gives NULL."""
    t = F.trim(text)
    return F.when(t.startswith("+"), duration_ms(F.substring(t, 2, 1 << 20)))


def number_or_null(text: Column, dtype: str = "double", zero_is_absent: bool = True) -> Column:
    v = F.trim(text).try_cast(dtype)
    return F.when(v != 0, v) if zero_is_absent else v


_HMS_SQL = r"'^(\d+):([0-5]?\d):([0-5]?\d(?:\.\d+)?)$'"
_MS_SQL = r"'^(\d+):([0-5]?\d(?:\.\d+)?)$'"
_S_SQL = r"'^(\d+(?:\.\d+)?)$'"


def duration_ms_sql(expr: str) -> str:
    """The same parsing as a SQL expression over ``expr`` (used by the checking statements)."""
    t = f"trim({expr})"

    def part(rx: str, i: int) -> str:
        return f"CAST(regexp_extract({t}, {rx}, {i}) AS DECIMAL(24,6))"

    return (
        f"(CASE WHEN {expr} IS NULL OR {t} IN ('0', '') THEN NULL "
        f"WHEN regexp_matches({t}, {_HMS_SQL}) THEN CAST(round(({part(_HMS_SQL, 1)} * 3600 + {part(_HMS_SQL, 2)} * 60 "
        f"+ {part(_HMS_SQL, 3)}) * 1000, 0) AS BIGINT) "
        f"WHEN regexp_matches({t}, {_MS_SQL}) THEN CAST(round(({part(_MS_SQL, 1)} * 60 + {part(_MS_SQL, 2)}) * 1000, 0) AS BIGINT) "
        f"WHEN regexp_matches({t}, {_S_SQL}) THEN CAST(round(CAST({t} AS DECIMAL(24,6)) * 1000, 0) AS BIGINT) END)"
    )
