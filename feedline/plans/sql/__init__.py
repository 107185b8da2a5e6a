"""Reference SQL (DuckDB) stating what each job returns; used by the tests.

Each ``<job>.sql`` file runs over the feed tables registered as views under
their table names and returns the rows its job should return.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have a reference SQL file."""
    return sorted(p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
