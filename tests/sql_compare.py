"""Run reference SQL in DuckDB over a folder of tables and compare row sets with a job's output."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["kline_archive", "kline_archive_2024", "poll_responses", "payload_archive", "feed_files"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return "None"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v.is_integer() and abs(v) < 2**53:
            return str(int(v))
        return f"{v:.9g}"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (bool,)):
        return str(v)
    try:
        if pd.isna(v):
            return "None"
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return f"{v:.9g}"
    return str(v)


def rows(df: pd.DataFrame):
    df = df.astype(object).where(pd.notna(df), None)
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_canon(x if not (isinstance(x, float) and math.isnan(x)) else float("nan")) for x in rec))
    return sorted(out)


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame):
    if list(spark_df.columns) != list(duck_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"
    a, b = rows(spark_df), rows(duck_df)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return f"row counts {len(a)} vs {len(b)}; only spark {list(sa - sb)[:3]}; only sql {list(sb - sa)[:3]}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    if diffs:
        return f"{len(diffs)} rows differ, e.g. {diffs[:2]}"
    return None
