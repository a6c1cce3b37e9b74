"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each `plans/sql/<query>.sql` file computes the named query over the
delivered tables registered as views under their own names.  The test-suite
runs these with DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every expected-result SQL file in the package."""
    folder = resources.files("regiostat.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
