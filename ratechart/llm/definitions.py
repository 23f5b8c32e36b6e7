"""Reference SQL (DuckDB dialect) for the corpus jobs whose output can be expressed in SQL."""

from __future__ import annotations

from importlib.resources import files


def load_sql_definitions() -> dict[str, str]:
    """Load the reference queries, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__package__).joinpath("sql").iterdir()
    }
