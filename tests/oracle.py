"""Comparing a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("invoices", "bills", "products", "api_pages", "catalog_pages")


def duckdb_result(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    if type(v).__name__.startswith("float"):
        return None if math.isnan(float(v)) else round(float(v), 6)
    if type(v).__name__ == "bool_":
        return bool(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            try:
                if v is not None and not isinstance(v, (list, tuple, str)) and pd.isna(v):
                    v = None
            except (TypeError, ValueError):
                pass
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=repr)


def compare(spark_df, tables: str, sql: str) -> tuple[list, list]:
    """Rows only in Spark's result and rows only in the reference result."""
    got = spark_df.toPandas()
    want = duckdb_result(tables, sql)
    cols = list(got.columns)
    want.columns = cols if len(want.columns) == len(cols) else want.columns
    a, b = rows_of(got, cols), rows_of(want, cols)
    only_a = list((Counter(a) - Counter(b)).elements())
    only_b = list((Counter(b) - Counter(a)).elements())
    return only_a, only_b
