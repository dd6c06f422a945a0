"""Reference implementations of the jobs in plain DuckDB SQL.

``<job>.sql`` defines the exact result of the job with that name and is not optimized for speed or
scale. The tests compare each job's output against it. Statements reference input tables by name
and may use the common table expressions (CTEs) in ``shared/``.
"""

from __future__ import annotations

import re
from importlib import resources
from importlib.resources.abc import Traversable


def get_statement(job: str) -> str:
    """Return a job's SQL statement, including the shared CTEs it references."""
    folder = resources.files(__name__)
    return _prepend_ctes(
        (folder / f"{job}.sql").read_text(encoding="utf-8"),
        _read_sql_files(folder / "shared"),
    )


def get_statements() -> dict[str, str]:
    """Return all SQL statements, keyed by job name."""
    return {
        job: get_statement(job) for job in _read_sql_files(resources.files(__name__))
    }


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")), key=str
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _prepend_ctes(sql: str, ctes: dict[str, str]) -> str:
    referenced = [name for name in ctes if re.search(rf"\b(FROM|JOIN) {name}\b", sql)]
    if not referenced:
        return sql
    definitions = ",\n".join(
        f"{name} AS (\n{_prepend_ctes(ctes[name], ctes)})" for name in referenced
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})\n"
