"""Reference SQL (DuckDB dialect) defining each job's expected output over views of the inputs.

The queries favour clarity over speed and use different approaches from the Spark code, which is
tested against them. Each query is named after its job and stored in a `sql` directory next to it.
Use ${name} to include another query or a shared fragment.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_JOB_SQL_DIRS = ("plans/sql", "streaming/sql")
_SQL_FRAGMENTS_DIR = "plans/sql/parts"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_sql_jobs() -> list[str]:
    """Return the sorted names of jobs that have a reference query."""
    return sorted(_find_sql_files(*_JOB_SQL_DIRS))


def load_sql(name: str) -> str:
    """Load the SQL for a job or shared fragment, expanding includes recursively."""
    sql = _find_sql_files(*_JOB_SQL_DIRS, _SQL_FRAGMENTS_DIR)[name].read_text(
        encoding="utf-8"
    )
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", sql)


def _find_sql_files(*directories: str) -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for directory in directories
        for file in files("ratechart").joinpath(directory).iterdir()
        if file.name.endswith(".sql")
    }
