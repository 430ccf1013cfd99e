"""Runnable jobs over a table folder, and the SQL statements that restate
what some of them return (used by the test suite as an independent check)."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored beside the jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
