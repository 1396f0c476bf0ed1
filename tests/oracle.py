"""Compare a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("deals", "deal_history", "contacts", "invoiced_deals", "owners", "pipelines",
          "property_catalog", "postcode_areas", "package_names")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _cell(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, pd.Timestamp):
        return ("ts", v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat())
    if hasattr(v, "isoformat"):
        return ("ts", pd.Timestamp(v).isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_cell(x) for x in v))
    if hasattr(v, "tolist"):
        return ("list", tuple(_cell(x) for x in v.tolist()))
    return ("str", str(v))


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return sorted(tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None))


def differences(spark_df: pd.DataFrame, ref_df: pd.DataFrame, limit: int = 5) -> list[str]:
    """Empty when both hold the same rows (any order, floats to 1e-6)."""
    out = []
    if list(spark_df.columns) != list(ref_df.columns):
        return [f"columns {list(spark_df.columns)} != {list(ref_df.columns)}"]
    a, b = _rows(spark_df), _rows(ref_df)
    if len(a) != len(b):
        out.append(f"row counts {len(a)} != {len(b)}")
    sa, sb = set(a), set(b)
    for r in [r for r in a if r not in sb][:limit]:
        out.append(f"only in spark: {r}")
    for r in [r for r in b if r not in sa][:limit]:
        out.append(f"only in reference: {r}")
    return out
