"""Bag comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "paddock" / "plans" / "sql"


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = set(re.findall(r"\b(?:FROM|JOIN)\s+([a-z_]+)", sql, flags=re.I))
    for p in Path(root).glob("*.parquet"):
        if p.stem in names:
            con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, root: str, sql: str):
    cols, expected = duck(root, sql)
    got = spark_df.select(*cols).collect()
    b_got, b_exp = bag(got), bag(expected)
    missing = b_exp - b_got
    extra = b_got - b_exp
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]} (got {len(got)}, expected {len(expected)})"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
