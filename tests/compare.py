"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SHOP = ("purchases", "purchase_lines", "purchase_payments", "products", "category_names",
        "api_responses", "holiday_calendar")


def duck(folder: str):
    con = duckdb.connect()
    for t in SHOP:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(x, y, digits):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b, digits) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=10.0**-digits, abs_tol=1e-9)
    return x == y


def rows_equal(spark_rows, duck_rows, digits=6):
    """Whether both hold the same rows; numbers may differ by one part in 10**digits."""
    # rows are sorted by rounded values and compared by nearly whole ones
    a, b = ([tuple(_norm(x, 15) for x in r) for r in sorted(rows, key=lambda r: _key(tuple(_norm(x, digits) for x in r)))]
            for rows in (spark_rows, duck_rows))
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not _same(x, y, digits):
            return False, f"first difference at sorted row {i}: {x} != {y}"
    return True, ""
