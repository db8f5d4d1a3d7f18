"""Compare a Spark DataFrame with DuckDB running reference SQL over the same
Parquet tables (each registered as a view under its table name)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_result(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(root)):
        name = entry[: -len(".parquet")] if entry.endswith(".parquet") else entry
        path = f"{root}/{entry}"
        source = f"read_parquet('{path}')" if entry.endswith(".parquet") else \
            f"read_parquet('{path}/**/*.parquet', hive_partitioning = true)"
        con.execute(f'CREATE VIEW "{name}" AS SELECT * FROM {source}')
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}" if math.isfinite(v) else str(v)))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            if math.isnan(a) and math.isnan(b):
                return True
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, duck_rows, ordered: bool = False):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            if not ordered:
                return _match_greedy(left, right)
            return False, f"row {i} differs: spark {a} vs duckdb {b}"
    return True, ""


def _match_greedy(left, right):
    remaining = list(right)
    for a in left:
        for j, b in enumerate(remaining):
            if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
                del remaining[j]
                break
        else:
            return False, f"spark row {a} has no match in duckdb"
    return True, ""


def assert_matches(df, sql: str, root: str, ordered: bool = False, allow_empty: bool = False):
    cols, duck_rows = duckdb_result(sql, root)
    spark_rows = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    ok, why = rows_match(spark_rows, duck_rows, ordered=ordered)
    assert ok, why
    if not allow_empty:
        assert spark_rows, "empty result proves nothing"
