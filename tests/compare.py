"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("invoice_lines", "upload_files", "report_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows(records, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9,
                ignore: tuple[str, ...] = ()) -> None:
    """The Spark DataFrame and the statement return the same multiset of rows."""
    cols = [c for c in spark_df.columns if c not in ignore]
    got = rows([tuple(r[c] for c in cols) for r in spark_df.collect()], digits)
    rel = con.sql(sql)
    want_cols = rel.columns
    assert [c for c in want_cols if c not in ignore] == cols, (want_cols, cols)
    idx = [want_cols.index(c) for c in cols]
    want = rows([tuple(r[i] for i in idx) for r in rel.fetchall()], digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
