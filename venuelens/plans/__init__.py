"""DataFrame plans of every analysis, grouped by theme.

Queries that can be stated in SQL also ship a DuckDB statement under ``sql/``,
named after the query, which the test suite runs over the same raw feeds to
check the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
