"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "payment_messages", "text_lines", "app_events", "state_transitions", "merchants",
    "account_changes", "account_snapshots", "lineage_events", "table_files", "customer",
    "supplier", "part", "orders", "lineitem", "nation", "region",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(norm(x) for x in v))
    return ("s", str(v))


def _sort_key(row: tuple) -> str:
    """Order rows by their values with doubles cut to 6 digits, so rows
    whose doubles differ only in the last bits sort alike."""
    def coarse(v):
        if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" and isinstance(v[1], float):
            return ("f", float(f"{v[1]:.6g}"))
        if isinstance(v, tuple) and len(v) == 2 and v[0] in ("l", "m"):
            return (v[0], tuple(coarse(x) for x in v[1]))
        return v
    return repr(tuple(coarse(v) for v in row))


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_sort_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) == 2 and a[0] == b[0] == "f":
        x, y = a[1], b[1]
        if isinstance(x, float) and isinstance(y, float):
            return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
        return x == y
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same(spark_rows: list[tuple], duck_rows: list[tuple]) -> bool:
    """Equal bags of rows, doubles equal to a relative 1e-9."""
    return len(spark_rows) == len(duck_rows) and all(
        _close(a, b) for a, b in zip(spark_rows, duck_rows)
    )


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
