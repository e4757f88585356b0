"""Helpers of the tests: table folders, and comparison with SQL on DuckDB.

The folder that holds the sf0.001, sf0.01 and sf0.1 table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["dept_sales", "store_features", "stores"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, datetime):
        return v.date()
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in map(_norm, row))


def _close(a, b, rel=1e-7, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime) or isinstance(b, datetime):
        a = a.date() if isinstance(a, datetime) else a
        b = b.date() if isinstance(b, datetime) else b
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_rows_match(got, want, rel=1e-7, abs_tol=1e-6):
    """Order-insensitive comparison of two row lists with float tolerance."""
    got = sorted((tuple(r) for r in got), key=_sort_key)
    want = sorted((tuple(r) for r in want), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), f"\n got {g}\nwant {w}"


def check_against_sql(df, sql: str, folder: str, rel=1e-7, abs_tol=1e-6):
    """Run ``sql`` on DuckDB over ``folder`` and compare with ``df``."""
    con = duck_for(folder)
    want_cur = con.execute(sql)
    want_cols = [d[0] for d in want_cur.description]
    want = want_cur.fetchall()
    assert df.columns == want_cols, f"{df.columns} != {want_cols}"
    assert_rows_match(df.collect(), want, rel, abs_tol)
