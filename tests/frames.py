"""Comparison of result tables as multisets of rows, with a tolerance for doubles.

Rows are compared as collected tuples, so null and NaN stay distinct.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from crashlens.sources.tables import table_path

TABLES = ["rider_crashes", "fatal_persons", "crash_reports", "road_function_classes", "collision_partners"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (dt.datetime, dt.date)):
        v = v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(got: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> str | None:
    """None when both hold the same rows in any order, else the first difference."""
    cols, rows = got
    ecols, erows = expected
    if cols != ecols:
        if sorted(cols) != sorted(ecols):
            return f"columns differ: {cols} vs {ecols}"
        order = [ecols.index(c) for c in cols]
        erows = [tuple(r[i] for i in order) for r in erows]
    if len(rows) != len(erows):
        return f"row count {len(rows)} vs {len(erows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in erows), key=_key)
    for ra, rb in zip(a, b):
        if not all(same_value(x, y) for x, y in zip(ra, rb)):
            return f"row differs:\n  spark  {ra}\n  duckdb {rb}"
    return None
