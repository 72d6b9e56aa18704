"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = (
    "trade_prints quote_landing listings venues audit_requests mad_summary "
    "trading_calendar events lineitem orders customer documents"
).split()


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """A comparable, hashable form of one cell."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        # pandas turns NULL doubles into NaN, so NULL and NaN compare equal here.
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, bool):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    return tuple(
        (1, 0, "") if x is None else (0, round(float(x), 5), "") if isinstance(x, (int, float)) and not isinstance(x, bool) else (0, 0, str(x))
        for x in row
    )


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(x) for x in rec) for rec in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9) -> tuple[bool, str]:
    """True when both sides hold the same rows (as multisets), floats within tolerance."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = rows_of(got), rows_of(want)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            return False, f"first difference: {a} vs {b}"
    return True, f"{len(g)} rows agree"
