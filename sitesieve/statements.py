"""Reference SQL for each job's expected output, run in DuckDB with the input tables as views.

Each statement is in the ``sql`` folder next to its job, and ``$name`` expands to ``terms/name.sql``. The
statements use no spatial grids and different formulas from the jobs, so the tests can cross-check the two.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {file.stem: file for file in _PACKAGE_DIR.glob("*/sql/*.sql")}


def _expand_terms(sql: str) -> str:
    terms_dir = _PACKAGE_DIR / "plans" / "sql" / "terms"
    return re.sub(
        r"\$(\w+)",
        lambda match: _expand_terms(
            (terms_dir / f"{match[1]}.sql").read_text().rstrip()
        ),
        sql,
    )


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference statement."""
    return sorted(_files())


def with_shared_tables(query: str) -> str:
    """Prepend the CTEs from ``terms/shared_tables.sql`` to a query and expand its ``$name`` placeholders."""
    return _expand_terms(f"WITH $shared_tables\nSELECT * FROM (\n{query})")


def load_statement(name: str) -> str:
    """Load a job's reference statement as executable SQL, with the job's default parameters."""
    return with_shared_tables(_files()[name].read_text())
