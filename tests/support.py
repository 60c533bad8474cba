"""Helpers for comparing Spark results with DuckDB reference SQL or brute-force answers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "customers",
    "products",
    "shop_orders",
    "sensor_messages",
    "api_requests",
    "metric_samples",
    "order_batches",
    "customer_dim",
    "datasets",
    "lineage_edges",
    "source_inserts",
)


def duck(data_dir: str, sql: str):
    """Run reference SQL with each raw table registered as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "toArray"):
        return tuple(norm(float(v)) for v in value.toArray())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def same_rows(actual, expected, ordered=False):
    a = [tuple(norm(v) for v in r) for r in actual]
    e = [tuple(norm(v) for v in r) for r in expected]
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    return a, e


def assert_matches_sql(df, data_dir, sql, ordered=False):
    names, expected = duck(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    actual = df.collect()
    a, e = same_rows([tuple(r) for r in actual], expected, ordered)
    assert len(a) == len(e), (len(a), len(e))
    for x, y in zip(a, e):
        assert x == y, (x, y)
