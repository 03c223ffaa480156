"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("tracking_frames", "prospects", "position_sheets", "score_sheet", "practice_sessions")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame, columns) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in columns:
        s = df[c]
        first = s.dropna().iloc[0] if s.notna().any() else None
        if isinstance(first, datetime.date):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s)
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        out[c] = s.astype(object).where(s.notna(), None)
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (float, np.floating)):
        return (1, f"{round(float(v), 6):.6f}")
    if isinstance(v, (bool, np.bool_)):
        return (2, str(bool(v)))
    if isinstance(v, (int, np.integer)):
        return (1, f"{float(v):.6f}")
    return (3, str(v))


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    na = a is None or (isinstance(a, float) and math.isnan(a))
    nb = b is None or (isinstance(b, float) and math.isnan(b))
    if na or nb:
        return na and nb
    if isinstance(a, (float, int, np.floating, np.integer)) and not isinstance(a, (bool, np.bool_)) \
            and isinstance(b, (float, int, np.floating, np.integer)) and not isinstance(b, (bool, np.bool_)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None):
    """Row multisets equal, floats within 1e-9."""
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"statement lacks columns {missing}"
    g, e = _normal(got, columns), _normal(expected, columns)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs sql {len(e)}"
    gs = sorted(g.itertuples(index=False, name=None), key=lambda r: [_key(v) for v in r])
    es = sorted(e.itertuples(index=False, name=None), key=lambda r: [_key(v) for v in r])
    for i, (rg, re_) in enumerate(zip(gs, es)):
        for c, x, y in zip(columns, rg, re_):
            assert same(x, y), f"row {i} column {c}: spark {x!r} vs sql {y!r}\n{rg}\n{re_}"
