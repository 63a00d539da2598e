"""Comparing a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, tables: dict[str, str]) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = Counter(tuple(normalize(v) for v in row) for row in cur.fetchall())
    return names, rows


def table_views(folder: str) -> dict[str, str]:
    names = ["raw_patients", "raw_visits", "patient_inserts", "visit_inserts", "source_columns"]
    return {n: f"{folder}/{n}.parquet" for n in names}


def diff_summary(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only in spark: {only_l}\nonly in sql: {only_r}"
