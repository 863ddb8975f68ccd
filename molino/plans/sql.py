"""Access to the SQL statements kept beside the queries.

Some queries have a plain SQL statement of what they return, written for
DuckDB over the same Parquet tables (registered as views under their table
names).  The tests run both and compare; the statements are kept as ``.sql``
files next to the query code, named after the query.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """The statement ``<name>.sql`` stored in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available_sql(package: str) -> dict[str, str]:
    """Every ``.sql`` statement in ``package``, by name."""
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
