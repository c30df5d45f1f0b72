"""Run reference SQL in DuckDB over table views and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = [
    "companies", "persons", "person_links", "shareholders", "listed_filings", "company_tags", "officers",
    "disclosed_controllers", "topic_records", "tenders", "patents", "user_actions", "orders", "lineitem",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, columns: list[str]) -> list:
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return sorted((tuple(norm(x) for x in r) for r in res), key=repr)


def assert_same(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    missing = [r for r in want if r not in set(got)][:5]
    extra = [r for r in got if r not in set(want)][:5]
    assert not missing and not extra, {"missing": missing, "extra": extra}
