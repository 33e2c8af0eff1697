"""Compare a Spark DataFrame with the result of reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = [
    "bank", "branch", "accounts", "gateway", "gateway_txn", "transaction_log", "gateway_logs", "reconciliation",
    "reconciliation_jobs", "transfer_requests",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f") if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    a, b = set(spark_rows), set(sql_rows)
    if spark_rows == sql_rows:
        return ""
    return (
        f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows; only spark: {sorted(a - b, key=repr)[:limit]}; "
        f"only sql: {sorted(b - a, key=repr)[:limit]}"
    )
