"""DuckDB statements of what some jobs return, one ``<job>.sql`` file per job.

They are a second, independent statement of each job's result over the warehouse
tables (registered as views under their table names), used to test the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    """Job name to SQL text, for every statement in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
