"""Comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ("pair_lines", "backfill_jobs", "candle_pages", "ticker_frames", "trade_prints",
          "candle_store", "store_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if s.dtype == object and len(s.dropna()) and s.dropna().map(
                lambda v: type(v) is datetime.date).all():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            s = s.astype("Int64")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.dropna().map(
                lambda v: isinstance(v, (bool, np.bool_))).all() and len(s.dropna()):
            s = s.astype("boolean")
        elif pd.api.types.is_integer_dtype(s):
            s = s.astype("Int64")
        elif pd.api.types.is_float_dtype(s):
            s = s.astype("float64")
        out[c] = s
    return out


def assert_same(spark_df, con, sql: str, ordered: bool = False, rtol: float = 1e-9) -> None:
    """Equal multisets of rows (or equal sequences when ``ordered``)."""
    got = _normal(spark_df.toPandas())
    want = _normal(con.sql(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, want {len(want)}"
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c])]
    keys = [c for c in got.columns if c not in floats]
    if not ordered:
        by = keys or list(got.columns)
        got = got.sort_values(by, na_position="first", kind="mergesort").reset_index(drop=True)
        want = want.sort_values(by, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        a, b = got[c].astype(object), want[c].astype(object)
        bad = ~((a == b) | (a.isna() & b.isna()))
        assert not bad.any(), f"column {c}: {a[bad].head(3).tolist()} vs {b[bad].head(3).tolist()}"
    for c in floats:
        a, b = got[c].to_numpy(), want[c].astype("float64").to_numpy()
        ok = np.isclose(a, b, rtol=rtol, atol=1e-12, equal_nan=True)
        assert ok.all(), f"column {c}: {a[~ok][:3]} vs {b[~ok][:3]}"
