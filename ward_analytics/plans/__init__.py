"""Views, reports and analyses over the hospital tables.

``sql/<name>.sql`` holds, for analyses whose answer SQL can state, the same
result written as plain SQL over the raw tables (DuckDB dialect).  It serves
as an independent statement of each result for testing.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the analyses that have a SQL statement of their result."""
    folder = resources.files(__name__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL statement of one analysis' result."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text()
