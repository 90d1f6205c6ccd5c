"""Multiset comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import json
from collections import Counter

import duckdb

TABLES = ("app_log_lines", "risk_topic", "change_topic", "documents")


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, json_text: bool):
    if value is None:
        return None
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if json_text and isinstance(value, str):
        return tuple(json.loads(value, object_pairs_hook=lambda pairs: tuple(pairs)))
    return value


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(rows, json_cols: set[int] = frozenset()) -> Counter:
    return Counter(tuple(_norm(v, i in json_cols) for i, v in enumerate(r)) for r in rows)


def diff(spark_rows, duck_rows, json_cols: set[int] = frozenset(), limit: int = 5) -> str:
    a, b = multiset(spark_rows, json_cols), multiset(duck_rows, json_cols)
    if a == b:
        return ""
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nduckdb-only {sum((b - a).values())}: {only_b}"
