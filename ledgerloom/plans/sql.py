"""Reference SQL kept beside the queries it restates.

Some reports have a plain-SQL statement of what they return, written for
DuckDB over the same tables registered as views under their names. The
library does not run them; the test suite compares each query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored as ``ledgerloom/plans/<name>.sql``."""
    return resources.files("ledgerloom.plans").joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("ledgerloom.plans").iterdir() if p.name.endswith(".sql"))
