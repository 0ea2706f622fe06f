"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def rows_of(records, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=_key)


def compare(df, sql: str, base: str, tol: float = 1e-7) -> tuple[bool, str]:
    cols = df.columns
    got_rows = [r.asDict(recursive=True) for r in df.collect()]
    con = duck(base)
    rel = con.sql(sql)
    names = rel.columns
    want_rows = [dict(zip(names, r)) for r in rel.fetchall()]
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"columns missing from SQL: {missing}"
    g, w = rows_of(got_rows, cols), rows_of(want_rows, cols)
    if len(g) != len(w):
        return False, f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(y)):
                    return False, f"value {a} != {b}"
            elif x != y:
                return False, f"row {a} != {b}"
    return True, f"{len(g)} rows match"
