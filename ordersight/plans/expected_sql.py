"""DuckDB SQL that states the result of a query, used to test the Spark plans.

The statements live beside the plans as ``sql/<query>.sql`` and run over views
named after the tables (``order_lines``, ``order_lines_yearly``, ``order_messages``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """The SQL text for one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_expected_sql() -> dict[str, str]:
    """Every query that has an SQL statement, by name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
