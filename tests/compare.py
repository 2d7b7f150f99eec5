"""Row-set comparison between Spark results and results of equivalent DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEED_TABLES = (
    "catalog_exports",
    "pos_orders",
    "pos_order_lines",
    "ingested_files",
    "export_listing",
)


def duck_connection(root: str, tables=FEED_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize_rows(rows, digits: int = 9):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_rows, digits: int = 9, columns=None):
    """Assert equal multisets of rows; floats compared to ``digits`` significant digits."""
    if columns is not None:
        assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    got = normalize_rows([tuple(r) for r in spark_df.collect()], digits)
    want = normalize_rows(duck_rows, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"row sets differ: {sum(got.values())} vs {sum(want.values())} rows\n"
            f"only in spark: {extra}\nonly in SQL result: {missing}"
        )
