"""Reference SQL (DuckDB dialect) stating what the relational jobs return.

Each ``<job>.sql`` file reads the warehouse tables as views named after them
and computes, with plain joins and aggregates, the result of the job of the
same name in ``vellum.jobs``. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
