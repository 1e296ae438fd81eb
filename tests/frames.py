"""Helpers that compare query results as multisets of rows."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: v.decode("utf-8", "replace") if isinstance(v, (bytes, bytearray)) else v)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_float_dtype(s):
            out[c] = s.astype(float)
    return out


def sorted_rows(df: pd.DataFrame) -> pd.DataFrame:
    df = normalise(df)
    keyed = df.astype(str)
    order = keyed.sort_values(list(keyed.columns)).index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted_rows(actual)
    e = sorted_rows(expected)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            ok = np.isclose(x.to_numpy(), y.to_numpy(), rtol=rel, atol=1e-9, equal_nan=True)
            assert ok.all(), (c, a[~ok].head(), e[~ok].head())
        else:
            bad = ~((x == y) | (x.isna() & y.isna()))
            assert not bad.any(), (c, a[bad].head().to_dict("records"), e[bad].head().to_dict("records"))


def duckdb_result(data_dir: str, sql: str, tables=("trade_history", "trade_messages", "bar_store")) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def spark_result(df) -> pd.DataFrame:
    return df.toPandas()
