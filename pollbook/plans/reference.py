"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``sql/<query>.sql`` file reads the feed and reference tables as views named like the
tables. The tests run it next to the Spark query and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
