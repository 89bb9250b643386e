"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file recomputes one job's result from the raw tables, registered as views
under their table names. The test suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name → reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
