"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

PROJECT_TABLES = ["raw_listings", "listing_pages", "listing_exports", "budget_requests", "chat_turns"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v + 0.0:.{digits}g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def compare(spark_df, con, sql: str, digits: int = 9) -> list[str]:
    """Return a list of differences (empty when equal)."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark={scols} duck={dcols}")
        return problems
    a = sorted((tuple(_norm(v, digits) for v in r) for r in srows), key=repr)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in drows), key=repr)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark={len(a)} duck={len(b)}")
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_s = [r for r in a if repr(r) not in sb][:5]
    only_d = [r for r in b if repr(r) not in sa][:5]
    if only_s or only_d:
        problems.append(f"only in spark: {only_s}\nonly in duck: {only_d}")
    return problems
