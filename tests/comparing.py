"""Comparing query results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return 0.0 if v == 0 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(actual, expected, rel=1e-12):
    """Multiset equality; doubles compare with a tiny relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                if math.isinf(x) or math.isinf(y):
                    assert x == y, (i, a, e)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-300), (i, a, e)
            else:
                assert x == y, (i, a, e)


def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


def scale_dir(name: str) -> str:
    path = data_dir() / name
    if not path.exists():
        pytest.skip(f"{path} is missing")
    return str(path)
