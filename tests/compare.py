"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("requests", "topic_messages", "raw_archive", "messages", "errors", "publishes")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, Decimal):
        return ("n", float(value)) if value != value.to_integral_value() else ("i", int(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan", 0)
        return ("n", value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("y", bytes(value))
    if value is None:
        return ("0", 0)
    return ("s", str(value))


def _key(row):
    # Floats are rounded for sorting only; equality is checked with a tolerance.
    return tuple((k, round(v, 6) if k == "n" and math.isfinite(v) else v) if k == "n" else (k, v) for k, v in row)


def same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: repr(_key(r)))
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b):
            return False, f"widths differ: {a} {b}"
        for (ka, va), (kb, vb) in zip(a, b):
            if ka == "n" and kb in ("n", "i") or ka == "i" and kb == "n":
                if not (va == vb or math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9)):
                    return False, f"value differs: {a} vs {b}"
            elif (ka, va) != (kb, vb):
                return False, f"value differs: {a} vs {b}"
    return True, ""
