"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from footfall.sources.raw import RAW_TABLES


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or (not isinstance(v, (list, tuple, str)) and not hasattr(v, "tolist") and pd.isna(v)):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(records, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in records]


def assert_same(spark_df, sql: str, root: str, key: list[str] | None = None, tol: float = 1e-6):
    """Spark rows equal the DuckDB rows, as multisets, columns and names included."""
    con = duckdb_over(root)
    exp = con.execute(sql).fetchdf()
    got = spark_df.toPandas()
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    cols = list(got.columns)
    g = rows_of(got.to_dict("records"), cols)
    e = rows_of(exp.to_dict("records"), cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    idx = [cols.index(k) for k in key] if key else range(len(cols))

    def sk(r):
        return tuple((r[i] is None, str(r[i]) if not isinstance(r[i], (int, float)) else round(float(r[i]), 4))
                     for i in idx)

    g.sort(key=sk)
    e.sort(key=sk)
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
