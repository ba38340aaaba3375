"""Reference SQL kept beside the jobs.

Each ``<job>.sql`` file in this package states, in DuckDB SQL over the same
tables (as views named after them), what the job of that name returns.
Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL for job ``name``."""
    return (_HERE / f"{name}.sql").read_text()
