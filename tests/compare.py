"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

LANDED_TABLES = ("stations", "weather_obs", "air_obs", "air_responses", "holidays", "report_files")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each landed table as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm_value(x) for x in v]
    return v


def rows_of(df: pd.DataFrame) -> list[dict]:
    return [{k: _norm_value(v) for k, v in rec.items()} for rec in df.to_dict("records")]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def differences(spark_rows: list[dict], duck_rows: list[dict], key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Rows missing on either side and cells that differ, keyed by ``key``."""
    def k(r):
        return tuple(str(r[c]) for c in key)

    left = {k(r): r for r in spark_rows}
    right = {k(r): r for r in duck_rows}
    problems = []
    if len(left) != len(spark_rows):
        problems.append(("duplicate keys in spark result", len(spark_rows) - len(left)))
    if len(right) != len(duck_rows):
        problems.append(("duplicate keys in duckdb result", len(duck_rows) - len(right)))
    for key_ in sorted(set(left) - set(right))[:5]:
        problems.append(("only in spark", key_))
    for key_ in sorted(set(right) - set(left))[:5]:
        problems.append(("only in duckdb", key_))
    for key_ in sorted(set(left) & set(right)):
        a, b = left[key_], right[key_]
        for c in a:
            if c in b and not _close(a[c], b[c], rel, abs_):
                problems.append(("differs", key_, c, a[c], b[c]))
                if len(problems) > 20:
                    return problems
    return problems
