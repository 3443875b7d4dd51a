"""Comparing a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = (
    "invoice_lines",
    "telco_subscribers",
    "media_subscribers",
    "email_campaign",
    "source_files",
    "return_lines",
    "subscription_periods",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def _key(row):
    return repr(tuple((x is None, str(type(x)), x if x is not None else 0) for x in row))


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def same_rows(spark_df, folder: str, sql: str, digits: int = 4, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of rows, floats equal within ``rel``; returns (ok, detail).

    Rows are paired after sorting on values rounded to ``digits`` places, then
    compared exactly except for floats.
    """
    cols, expected = duck_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != list(cols):
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    if len(got) != len(expected):
        return False, f"row counts differ: {len(got)} vs {len(expected)}"
    full = lambda rows: [tuple(_norm(v, 12) for v in r) for r in rows]
    order = lambda rows: sorted(rows, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    a, b = order(full(got)), order(full(expected))
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"first difference: {x} vs {y}"
    return True, f"{len(a)} rows equal"
