"""DuckDB SQL reference implementations of the jobs that produce exact results.

The statements live in the ``sql`` directory next to each job. They share no code with the jobs and
are not optimized for scale, so they serve as readable specifications and independent test oracles.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_VIEWS_DIR = _PACKAGE_DIR / "sources" / "sql"


def statement_names() -> set[str]:
    """Return all statement names. A statement for a job's full result is named after the job."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def duckdb_statement(name: str) -> str:
    """Load the SQL statement ``name``, which queries views named after the snapshot's tables."""
    [path] = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    query = path.read_text(encoding="utf-8")
    ctes = [
        f"{view} AS (\n{view_sql})" for view, view_sql in _views_used_by(query).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _views_used_by(statement: str) -> dict[str, str]:
    """Recursively resolve the shared views a statement references, in dependency order."""
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        path = _VIEWS_DIR / f"{name}.sql"
        if path.exists():
            view_sql = path.read_text(encoding="utf-8")
            views |= {**_views_used_by(view_sql), name: view_sql}
    return views
