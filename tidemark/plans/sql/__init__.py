"""Reference SQL (DuckDB dialect) that states what some queries return, used to test them.

Each file computes one query's result directly over the project's tables, registered as views
under their names (``trips``, ``trip_changes``, ``trip_history``, ``trip_snapshots``,
``corrections``), with plain per-key windows instead of the skew-safe plans of the library.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
