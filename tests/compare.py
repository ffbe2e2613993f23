"""Helpers that compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["staff_source", "staff_target", "staff_rejects", "customer_feed", "customer_history",
          "person_docs", "landing_lines", "dept_lookup", "code_mappings", "dq_rules"]


def norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if hasattr(value, "asDict"):
        return tuple((k, norm(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, norm(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(norm(v) for v in row) for row in df.collect()]


def bag_diff(left, right, limit=5):
    a, b = Counter(left), Counter(right)
    return list((a - b).elements())[:limit], list((b - a).elements())[:limit]


def scale_dir(root, scale: str) -> str:
    """The tables folder of one scale; skips the test when that folder is absent."""
    import pytest
    path = root / scale
    if not path.exists():
        pytest.skip(f"no {scale} tables under {root}")
    return str(path)
