"""Compare a Spark frame with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, rel: float = 1e-6) -> int:
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            elif hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                assert pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) if pd.Timestamp(b).tzinfo else pd.Timestamp(a) == pd.Timestamp(b), (g, w)
            else:
                assert a == b, (g, w)
    return len(got)
