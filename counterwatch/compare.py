"""Row-set comparison of a Spark result with a DuckDB result, for tests."""

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

from counterwatch.plans.monitor import INPUTS


def duckdb_rows(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every input table as a view of its Parquet file."""
    con = duckdb.connect()
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, int)):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 4)) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def differences(spark_rows, spark_cols, sql_rows, sql_cols, limit=5):
    """Mismatches between two row multisets (columns matched by name), as text."""
    idx = [sql_cols.index(c) for c in spark_cols]
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(r[i]) for i in idx) for r in sql_rows), key=_key)
    out = []
    if len(left) != len(right):
        out.append(f"row counts differ: spark {len(left)} sql {len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            out.append(f"spark {a}\n  sql {b}")
            if len(out) >= limit:
                break
    return out
