"""SQL statements that state what a report returns, for checking the Spark plans.

Each ``<report>.sql`` file sits beside the module that builds the report.  The
statements are written for DuckDB over the input tables registered as views
under their own names; they express results, not the Spark execution.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("tallyweave.plans", "tallyweave.streaming")


def oracle_statements() -> dict[str, str]:
    """Report name to SQL text, for every report that has a statement."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                found[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return found
