"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from pulselake.schemas import ALL_TABLES


def duckdb_rows(location: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ALL_TABLES:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, location: str, sql: str, ordered_by: list[str] | None = None):
    got = normalise(spark_df.collect())
    want = normalise(duckdb_rows(location, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if Counter(got) != Counter(want):
        for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
            assert _close(g, w), f"Spark row {g} != SQL row {w}"
    if ordered_by:
        cols = spark_df.columns
        idx = [cols.index(c.lstrip("-")) for c in ordered_by]
        keys = [tuple(r[i] for i in idx) for r in got]
        for a, b in zip(keys, keys[1:]):
            for i, c in enumerate(ordered_by):
                x, y = a[i], b[i]
                if x == y:
                    continue
                if x is None or y is None:
                    break
                assert (x >= y) if c.startswith("-") else (x <= y), f"order broken on {c}: {a} then {b}"
                break
