"""DuckDB over the same Parquet tables, and row comparison helpers."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ["feed_runs", "feed_landings", "member_feed", "member_status", "status_history", "sponsors", "orders"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows(df: pd.DataFrame) -> list:
    out = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return rows(df.toPandas())
