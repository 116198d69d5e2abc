"""Compare a Spark result with the same question asked in SQL to DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

from moneyflow.sources.tables import SCHEMAS


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.isdir(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.notna().any():
            first = s.dropna().iloc[0]
            if isinstance(first, (list, np.ndarray)):
                df[c] = s.map(lambda v: None if v is None else tuple(v))
            elif isinstance(first, datetime.date):
                df[c] = pd.to_datetime(s).astype("datetime64[us]")
    return df


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9,
                abs_tol: float = 1e-6) -> None:
    """Same rows (matched on ``key``), same columns, numbers within tolerance."""
    actual, expected = _normalise(actual), _normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if key:
        assert not actual.duplicated(key).any(), "duplicate keys in result"
        a = actual.sort_values(key).reset_index(drop=True)
        e = expected.sort_values(key).reset_index(drop=True)
    else:
        a, e = actual.reset_index(drop=True), expected.reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv = x.astype("float64").to_numpy()
            yv = y.astype("float64").to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=abs_tol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows\n{a.iloc[bad[:5]]}\n{e.iloc[bad[:5]]}"
        else:
            xs = x.astype(object).where(x.notna(), None)
            ys = y.astype(object).where(y.notna(), None)
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if not (p == q or (p is None and q is None))]
            assert not bad, f"column {c}: {len(bad)} mismatches, first rows\n{a.iloc[bad[:5]]}\n{e.iloc[bad[:5]]}"


def check_query(spark_df, sql: str, data_dir: str, key: list[str], **tol) -> pd.DataFrame:
    actual = spark_df.toPandas()
    expected = duckdb_frame(sql, data_dir)
    assert_same(actual, expected, key, **tol)
    return actual
