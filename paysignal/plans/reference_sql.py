"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes a query's result in DuckDB over the
project's tables registered as views under their own names. Tests run both
engines on small inputs and compare; the files double as readable
specifications of what the Spark jobs compute.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("paysignal.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
