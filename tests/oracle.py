"""Compare a Spark result with a DuckDB query as a bag of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(location, "crm_*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(location: str, sql: str, views: dict | None = None) -> tuple[list[str], Counter]:
    con = duck(location)
    for name, df in (views or {}).items():
        con.register(name, df.toArrow())
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same_rows(df, location: str, sql: str, **views) -> None:
    """`views` are further tables for the query, as Spark DataFrames."""
    cols, expected = rows_of_sql(location, sql, views)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(expected.values())} expected rows, {sum(got.values())} from Spark; "
        f"missing {sorted(missing.items(), key=str)[:5]} extra {sorted(extra.items(), key=str)[:5]}"
    )
