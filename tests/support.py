"""Shared test helpers: data location, DuckDB views and frame comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per parquet table of ``base_dir``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(cols)].itertuples(index=False)]


def sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else
                  (str(x) if isinstance(x, list) else x)) for x in row)


def assert_frames_match(spark_df, expected: pd.DataFrame, keys=None, tol: float = 1e-6):
    """Same column names, same row multiset; floats compared with tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    order = [cols.index(k) for k in (keys or cols)]

    def keyed(rows):
        return sorted(rows, key=lambda r: sort_key([r[i] for i in order] + list(r)))

    g, e = keyed(rows_of(got, cols)), keyed(rows_of(expected, cols))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert all(_same(x, y, tol) for x, y in zip(a, b)), f"{a} != {b}"


def assert_matches_sql(spark_df, base_dir: str, sql: str, keys=None, tol: float = 1e-6):
    expected = duck(base_dir).execute(sql).fetchdf()
    assert_frames_match(spark_df, expected, keys, tol)
