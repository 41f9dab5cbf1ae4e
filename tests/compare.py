"""Row comparison between a Spark result and a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

VIEWS = ("topic_records", "topic_history", "feed_lines", "archive_cells", "namespace_labels")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``data_dir`` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v)) if not (isinstance(v, float) and math.isnan(v)) else ("nan",)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    got = normalize(spark_df.collect())
    want = normalize(con.execute(sql).fetchall())
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    if got == want:
        return True, f"{len(got)} rows"
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:3]
    missing = [r for r in want if r not in gs][:3]
    return False, f"got {len(got)} want {len(want)}; extra {extra}; missing {missing}"
