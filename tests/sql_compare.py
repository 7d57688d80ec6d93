"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["landed_lines", "landing_files", "task_ledger", "stored_orders", "upload_bodies"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if isinstance(v, float) else (2, str(v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_equal(spark_rows, duck_rows, float_cols: set[int]) -> tuple[bool, str]:
    def prep(rows):
        out = [tuple(_norm(v) for v in r) for r in rows]
        return sorted(out, key=lambda r: _key(tuple(None if i in float_cols else v for i, v in enumerate(r))))
    a, b = prep(spark_rows), prep(duck_rows)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""


def compare(df, con, sql: str) -> tuple[bool, str]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    if names != df.columns:
        return False, f"columns differ: spark {df.columns} vs sql {names}"
    float_cols = {i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() in ("double", "float")}
    return rows_equal([tuple(r) for r in df.collect()], duck_rows, float_cols)
