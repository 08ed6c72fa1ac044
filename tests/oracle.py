"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "order_lines",
    "corpus_lines",
    "sample_requests",
    "route_requests",
    "route_questions",
    "register_updates",
    "register_reads",
    "stop_words",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    cols = rel.columns
    assert list(cols) == list(columns), f"SQL columns {cols} != {columns}"
    return Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
