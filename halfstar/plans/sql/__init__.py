"""DuckDB statements that state what a job returns, one file per job.

Each file is plain SQL over views named after the tables (``ratings``,
``movies``, ``catalog_lines``, ``rating_lines``, ``rating_feed``).  The test
suite runs them next to the Spark jobs and compares the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
