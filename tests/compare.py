"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("article_files", "token_lines", "lexicon", "marker_lists")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return ("f", round(v, 9)) if math.isfinite(v) else ("f", str(v))
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple(repr(x) for x in row)


def assert_same_rows(spark_rows, duck: list[tuple], columns: list[str], rel_tol: float = 1e-9):
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b, rel_tol), f"rows differ:\n spark  {a}\n duckdb {b}"


def _close(a, b, tol) -> bool:
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f" and isinstance(b, tuple) and b[0] == "f":
        if isinstance(a[1], str) or isinstance(b[1], str):
            return a == b
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b
