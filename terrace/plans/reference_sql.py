"""Reference SQL (DuckDB dialect) stating what each batch job returns.

Each ``sql/<name>.sql`` file computes the same result as the job of that name
over the tables registered as views under their own names. The files serve as
independent, brute-force statements of the jobs' semantics for testing.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text for ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
