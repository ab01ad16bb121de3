"""Reference SQL of the queries, one DuckDB-dialect file per query in ``sql/``.

Each file states a query's result directly over the input tables (views
named track_catalog, listening_events, event_increments and
filter_selections), independently of the Spark code; the tests compare the
two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    folder = resources.files("playstats.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
