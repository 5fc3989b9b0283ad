"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["chat_envelopes", "export_records", "server_members", "stop_word_lines", "batch_emissions"]


def duckdb_connection(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if isinstance(value, float):
        return ("num", None if math.isnan(value) else round(value, 9))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", value)
    return value


def spark_rows(df) -> list[tuple]:
    """Collect in UTC: timestamps become naive UTC datetimes."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        return [tuple(r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def diff(spark_result: list[tuple], duck_result: list[tuple], limit: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short description of the difference."""
    a = Counter(tuple(_norm(v) for v in r) for r in spark_result)
    b = Counter(tuple(_norm(v) for v in r) for r in duck_result)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
