"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    # Floats are sorted on a coarse value; equal rows are then compared with a tolerance.
    return repr(tuple(("f", round(v[1], 3)) if v[0] == "f" and math.isfinite(v[1]) else v for v in row))


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == "f" and y[0] == "f":
            if not (x[1] == y[1] or math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9)):
                return False
        elif x[0] in ("f", "n") and y[0] in ("f", "n"):
            if not math.isclose(float(x[1]), float(y[1]), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, sql: str, data_dir: str, con=None) -> None:
    con = con or duck(data_dir)
    rel = con.sql(sql)
    want_cols = list(rel.columns)
    want = rel.fetchall()
    got_cols = spark_df.columns
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    g, w = normalise(got), normalise(want)
    diff = [(a, b) for a, b in zip(g, w) if not _same(a, b)][:5]
    if diff:
        raise AssertionError(f"rows differ, first: {diff}")
