"""Order-insensitive comparison of a Spark DataFrame with a DuckDB query result."""

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["card_payments", "payment_messages", "geocode_replies", "country_shapes"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [_norm(r) for r in df.collect()]


def compare(df: DataFrame, folder: str, sql: str) -> str | None:
    """None when equal as multisets (doubles to 10 significant digits), else a message."""
    cols, expected = duckdb_rows(folder, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = Counter(spark_rows(df))
    want = Counter(_norm(tuple(r)) for r in expected)
    if got == want:
        return None
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; only in spark {extra}; only in sql {missing}"
