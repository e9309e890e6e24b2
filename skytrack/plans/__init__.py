"""The analyses. Each public job is a function of (spark, tables_dir) returning a DataFrame.

``sql/`` holds, for many of them, a plain SQL statement of what the job computes,
written for DuckDB over the same tables; the test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL statement stating what the named job returns."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
