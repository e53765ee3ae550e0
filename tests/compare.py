"""Compare a Spark result with the same result stated in SQL over DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = ["search_requests", "web_pages", "gp_listings", "surgery_details", "surgery_reviews"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(base: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, base: str, sql: str) -> None:
    got = normalise(spark_df.collect())
    want = normalise(duckdb_rows(base, sql))
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
