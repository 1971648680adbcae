"""Comparing a Spark result with DuckDB running the plain-SQL statement of a job."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ("order_log", "returning_labels", "order_export_lines")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("string")
        elif s.dtype == object:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
        out[c] = s
    return out


def assert_same(spark_df, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> None:
    """Same columns (in order) and the same multiset of rows, floats within
    tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g, e = _norm(got), _norm(expected)
    floats = [c for c in g.columns
              if pd.api.types.is_float_dtype(g[c]) or pd.api.types.is_float_dtype(e[c])]
    others = [c for c in g.columns if c not in floats]

    def keyed(df):
        k = df[others].astype("string").fillna("<null>") if others else pd.DataFrame(index=df.index)
        rounded = df[floats].apply(lambda s: pd.to_numeric(s, errors="coerce").round(4)).astype("string").fillna("<null>")
        order = pd.concat([k, rounded], axis=1)
        return df.iloc[np.lexsort([order[c].to_numpy() for c in reversed(order.columns)])].reset_index(drop=True) \
            if len(order.columns) else df.reset_index(drop=True)

    g, e = keyed(g), keyed(e)
    for c in others:
        a = g[c].astype("string").fillna("<null>").to_numpy()
        b = e[c].astype("string").fillna("<null>").to_numpy()
        bad = np.nonzero(a != b)[0]
        assert len(bad) == 0, f"column {c} differs at {len(bad)} rows, e.g. {a[bad[0]]!r} vs {b[bad[0]]!r}"
    for c in floats:
        a = pd.to_numeric(g[c], errors="coerce").to_numpy(dtype=float)
        b = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype=float)
        ok = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
        bad = np.nonzero(~ok)[0]
        assert len(bad) == 0, f"column {c} differs at {len(bad)} rows, e.g. {a[bad[0]]} vs {b[bad[0]]}"
