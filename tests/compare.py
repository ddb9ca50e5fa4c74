"""Multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("track_rows", "award_rows", "award_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def assert_same(df, con, sql: str) -> None:
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    want = ref.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert df.columns == ref_cols
    a, b = as_bag(got), as_bag(want)
    assert a == b, f"spark-only {list((a - b).elements())[:3]} reference-only {list((b - a).elements())[:3]}"
