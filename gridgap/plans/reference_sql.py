"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file in plans/sql is named for the query it restates and reads the landed
tables as views under their own names. They serve as independent checks of
the Spark plans, with the standard run's parameters written in.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
