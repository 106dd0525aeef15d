"""Reference SQL (DuckDB dialect) stating what named jobs return.

One file per job, named after it; the landed tables are views under their
own names.  Tests run each file and compare its rows with the job's.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """Text of one job's reference SQL."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
