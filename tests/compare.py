"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

from termsight.sources.schemas import SOURCE_TABLES


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every raw table as a view under its own name."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 10) -> Counter:
    out = Counter()
    for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def diff_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, digits: int = 10) -> tuple[Counter, Counter]:
    """Rows only in the Spark result, and rows only in the DuckDB result."""
    a, b = rows_of(spark_pdf, digits), rows_of(duck_pdf, digits)
    return a - b, b - a


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 10) -> None:
    """Assert equal multisets of rows; doubles are compared to ``digits`` significant digits."""
    left = spark_df.toPandas()
    right = con.sql(sql).df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    only_spark, only_duck = diff_rows(left, right, digits)
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
