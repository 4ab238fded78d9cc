"""Run reference SQL in DuckDB over the landed tables and compare it with a Spark result.

DuckDB is an optional dependency used only here, for verification.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("raw_log_records", "log_file_lines", "result_records")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def normalize(table: pa.Table) -> list[tuple]:
    cols = table.column_names
    rows = [tuple(_norm_value(r[c]) for c in cols) for r in table.to_pylist()]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df: DataFrame) -> pa.Table:
    return df.toArrow()


def diff(spark_df: DataFrame, sql: str, data_dir: str, float_tol: float = 1e-6) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows, else a description."""
    got = spark_rows(spark_df)
    want = run_sql(sql, data_dir)
    if got.column_names != want.column_names:
        return f"columns differ: {got.column_names} vs {want.column_names}"
    g, w = normalize(got), normalize(want)
    if len(g) != len(w):
        return f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for a, b in zip(g, w):
        if a == b:
            continue
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and abs(x - y) <= float_tol * max(1, abs(y)):
                continue
            if x != y:
                return f"first differing row: spark {a} vs sql {b}"
    return None
