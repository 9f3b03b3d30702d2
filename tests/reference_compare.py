"""Run reference SQL with DuckDB over the delivered tables and compare with Spark results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("cdn_log_lines", "storage_access_lines", "lake_access_lines", "audit_log_files",
          "landing_notifications", "lake_objects")


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalised(rows, cols):
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, sql: str, source_dir: str, float_tol: float = 1e-6) -> None:
    cols, expected = duckdb_rows(sql, source_dir)
    actual_rows = [r.asDict() for r in spark_df.select(*cols).collect()]
    actual = normalised(actual_rows, cols)
    expected = normalised([dict(zip(cols, r)) for r in expected], cols)
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs reference {len(expected)}"
    for a, e in zip(actual, expected):
        for c, x, y in zip(cols, a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (c, a, e)
            else:
                assert x == y, (c, a, e)
