"""Reference SQL for the study's queries, one file per query, run by DuckDB in the tests.

Each file states what its query returns over the source tables registered as views under their
own names, written independently of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
