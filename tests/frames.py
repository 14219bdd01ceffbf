"""Helpers for tests: load tables into DuckDB and compare result multisets."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb

TABLES = [
    "teams", "post_templates", "handle_stems", "standings_snapshot", "drop_files", "tweets",
    "inbox_lines", "text_lines", "documents",
]


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over the tables of ``folder``; column names and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Collect a Spark result as plain tuples (timestamps as naive UTC)."""
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def same_multiset(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Compare two row multisets; a short description of the first differences."""
    a = Counter(tuple(_norm(v) for v in r) for r in left)
    b = Counter(tuple(_norm(v) for v in r) for r in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; only left: {only_a}; only right: {only_b}"


def plan_text(df) -> str:
    """The formatted physical plan of a DataFrame, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)
