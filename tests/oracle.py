"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "measurements",
    "outcomes",
    "measurement_pushes",
    "scoring_spine",
    "score_requests",
    "prediction_log",
    "model_registry",
    "intake_csv",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return repr(_norm(row, 4))


def _match_with_tolerance(got: Counter, want: Counter, rel: float) -> bool:
    """Rows equal up to a relative tolerance on floats, after sorting both sides
    by their values rounded to 4 digits."""
    a = sorted(got.elements(), key=_sort_key)
    b = sorted(want.elements(), key=_sort_key)
    return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))


def assert_same(df, con, sql: str, digits: int = 9, rel: float = 1e-9):
    got = rows_of_spark(df, 15)
    want = rows_of_duck(con, sql, 15)
    if got != want and not _match_with_tolerance(got, want, max(rel, 10.0 ** (1 - digits))):
        got = rows_of_spark(df, digits)
        want = rows_of_duck(con, sql, digits)
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
            f"only in Spark: {extra}\nonly in DuckDB: {missing}"
        )
