"""Named reports, each a DataFrame -> DataFrame plan.

Some reports ship an independent SQL statement (``<report>.sql`` beside the
module) that states the same result for DuckDB over the input tables; the
test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states report ``name`` over the input tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
