"""DuckDB SQL that states what a job returns, for testing the Spark jobs.

Each ``<job>.sql`` file sits beside the module holding the job.  The SQL reads
the input tables as views named after them.  Jobs whose output depends on a
run time, a random sample or an approximation have no SQL.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = ("plans", "streaming")


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every job with reference SQL."""
    root = Path(__file__).parent
    found: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((root / folder).glob("*.sql")):
            found[path.stem] = path.read_text()
    return found
