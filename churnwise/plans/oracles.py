"""Reference SQL kept beside the queries as an independent statement of what
each one returns.

The files in ``sql/`` are written for DuckDB over views named after the
tables; the test suite runs them against the same Parquet files and compares
the answers with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
