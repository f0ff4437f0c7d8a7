"""Reference SQL (DuckDB dialect) stating what some register queries return.

Each ``<query>.sql`` file reads the tables as views named after them. The tests run the SQL and
the Spark job on the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
