"""Compare a Spark result with the result of a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("buildings", "meter_readings", "meter_requests", "weather_train", "weather_test")


# Spark type names and the DuckDB type names of the same values.
SPARK_TO_DUCKDB = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "smallint": "SMALLINT",
    "tinyint": "TINYINT",
    "double": "DOUBLE",
    "float": "FLOAT",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    types = [str(t) for t in rel.types]
    cols = list(rel.columns)
    return cols, rel.fetchall(), types


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.5g}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, data_dir: str, sql: str, rel: float = 1e-7, abs_: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    cols, ref, types = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    for (name, spark_type), sql_type in zip(spark_df.dtypes, types):
        if SPARK_TO_DUCKDB.get(spark_type, spark_type) != sql_type:
            problems.append(f"type of {name}: spark {spark_type} sql {sql_type}")
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in ref]
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} sql {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            problems.append(f"row differs:\n  spark {g}\n  sql   {w}")
            if len(problems) > 5:
                break
    return problems


def same_rows(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    """True when two row lists hold the same rows, in any order, floats within tolerance."""
    x = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    y = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    return len(x) == len(y) and all(all(_close(p, q, rel, abs_) for p, q in zip(r, s)) for r, s in zip(x, y))
