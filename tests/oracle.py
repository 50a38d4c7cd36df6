"""Run a job and its reference SQL (DuckDB over the same Parquet files) and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from meterwise.plans.params import sql_params
from meterwise.sources.schemas import SCHEMAS


def render(sql: str) -> str:
    for key, value in sql_params().items():
        sql = sql.replace("{" + key + "}", value)
    return sql


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck(folder: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def compare(df, con, sql: str, ordered: bool = False):
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    want = [tuple(norm(x) for x in r) for r in con.execute(render(sql)).fetchall()]
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    return got, want
