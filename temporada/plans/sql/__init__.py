"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` file computes the report of the same name directly from
the raw tables, in the plain join / EXISTS / GROUP BY form, with no attention
to scale. The tests run these statements with DuckDB over the same Parquet
tables and compare them with the Spark plans, which are restructured for
scale and therefore need an independent statement of the result.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files(__name__)
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
