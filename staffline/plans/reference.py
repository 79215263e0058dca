"""Reference SQL (DuckDB dialect) stating what a job returns, for checking the Spark plans.

Each ``sql/<job>.sql`` file reads the landing tables registered as views under
their own names and returns the same rows as the job of that name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files("staffline.plans").joinpath("sql")
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
