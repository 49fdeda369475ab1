"""Reference SQL kept beside the operators: plain DuckDB statements over the raw tables.

Each `<report>.sql` file in this folder states, in SQL over views named like
the raw tables, what one report returns.  The tests run them in DuckDB and
compare with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
