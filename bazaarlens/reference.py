"""Reference SQL of the named results, for checking them against another engine.

Each ``sql/{name}.sql`` file beside the module that computes ``name`` states
the result in plain SQL (DuckDB dialect) over views named after the tables.
Randomised and approximate results have no such file.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ["bazaarlens.operators", "bazaarlens.plans", "bazaarlens.sources",
            "bazaarlens.streaming"]


def reference_sql() -> dict[str, str]:
    """Map of result name to its reference SQL text."""
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        folder = resources.files(pkg) / "sql"
        if not folder.is_dir():
            continue
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
