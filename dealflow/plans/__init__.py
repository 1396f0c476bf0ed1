"""The report jobs, one module per report.

Some queries also have a reference SQL statement (DuckDB dialect) in a
``<query>.sql`` file beside these modules. Each states the query's result over
the landed tables, registered as views under their table names, and the tests
compare the Spark job with it on small tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
