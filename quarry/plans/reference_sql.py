"""Reference SQL for reports whose answer SQL can state.

Each ``sql/<name>.sql`` file computes the rows of the report of the same
name over tables registered as views under their table names. The test
suite runs them on DuckDB and compares the answers with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
