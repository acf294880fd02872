"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["businesses", "reviews", "review_feed", "ratings", "movies", "item_vectors", "score_requests"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    return value


def canonical(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(normalize(v, digits) for v in r) for r in rows), key=repr)


def compare(spark_df, data_dir: str, sql: str, digits: int = 6) -> tuple[bool, str]:
    got_rows = spark_df.collect()
    names, want_rows = duckdb_rows(data_dir, sql)
    if list(spark_df.columns) != names:
        return False, f"columns differ: {spark_df.columns} vs {names}"
    got, want = canonical(got_rows, digits), canonical(want_rows, digits)
    if got == want:
        return True, f"{len(got)} rows"
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return False, f"{len(got)} vs {len(want)} rows; spark-only {extra}; duckdb-only {missing}"
