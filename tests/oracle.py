"""Compare a Spark result with a DuckDB query over the same raw Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("country_daily", "global_daily", "country_profile", "province_daily",
              "county_reports", "country_latest", "report_lines")


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    table = con.execute(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, 0) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, sql: str, root: str, rel: float = 1e-9) -> int:
    """Assert equal multisets of rows (column names must match); returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=_sort_key)
    w = sorted(_rows(want, cols), key=_sort_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} duckdb {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(g)
