"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job it describes and reads the input tables as
views under their own names.  The test suite runs these statements on DuckDB
and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
