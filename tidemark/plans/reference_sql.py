"""Reference SQL for the jobs, as DuckDB text over the tables as views.

Each ``sql/<job>.sql`` file states, independently of the Spark plan, what
the job of the same name returns.  Tests run both and compare.  Jobs whose
result cannot be stated exactly (sketches, streams, written layouts) have
no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    folder = resources.files("tidemark.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
