"""Compare a Spark result with DuckDB SQL stating it, over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ("client_log", "usage_stats", "web_log", "web_orders", "member_snapshots",
          "sub_orders", "order_lines", "billing", "order_channels", "customer_shards",
          "installer_log", "products", "code_lookup")


def data_dir(name: str) -> str:
    """Folder ``name`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__ if v is not None else "", str(v)) for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def sql_rows(base_dir: str, sql: str) -> list[tuple]:
    return normalize(duck(base_dir).execute(sql).fetchall())


def assert_same(df, base_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(base_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert len(a) == len(b), f"width {len(a)} != {len(b)}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-9 * max(1.0, abs(y)), f"row {i}: {a} != {b}"
            else:
                assert x == y, f"row {i}: {a} != {b}"
