"""Helpers to compare a Spark result with a DuckDB result over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from carestar.sources.schemas import SOURCE_SCHEMAS


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return [f"rows spark={len(a)} duckdb={len(b)}", f"only spark: {only_a}", f"only duckdb: {only_b}"]


def same_order_key(rows, cols: list[str], order: list[str]) -> list[tuple]:
    idx = [cols.index(c) for c in order]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]
