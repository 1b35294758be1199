"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def rows_of_spark(df, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in row) for row in df.collect()), key=repr)


def rows_of_sql(con, sql: str, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, con, sql: str, places: int = 6, key: list[int] | None = None):
    """Same rows (as a multiset). With ``key`` (column positions), rows are
    matched by key and numbers compared with a relative tolerance."""
    if key is None:
        got = rows_of_spark(df, places)
        want = rows_of_sql(con, sql, places)
        assert len(got) == len(want), (len(got), len(want))
        assert got == want
        return
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: repr([r[i] for i in key]))
    want = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=lambda r: repr([r[i] for i in key]))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert _close(a, b), (g, w)
