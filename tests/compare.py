"""Row-set comparison of Spark results with reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

from martwright.sources.schemas import RAW_EXTRACTS


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw extract as a view under its name."""
    con = duckdb.connect()
    for name in RAW_EXTRACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _rounded(row, digits=6):
    return tuple(round(v, digits) if isinstance(v, float) else v for v in row)


def rows_of(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> None:
    """Same column names and the same multiset of rows (floats compared
    with a small tolerance)."""
    acols, arows = actual
    ecols, erows = expected
    assert [c.lower() for c in acols] == [c.lower() for c in ecols], (acols, ecols)
    assert len(arows) == len(erows), f"{len(arows)} rows, expected {len(erows)}"
    a_sorted = sorted(arows, key=lambda r: _key(_rounded(r)))
    e_sorted = sorted(erows, key=lambda r: _key(_rounded(r)))
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e)
        assert all(_close(x, y) for x, y in zip(a, e)), f"row differs:\n  got      {a}\n  expected {e}"
