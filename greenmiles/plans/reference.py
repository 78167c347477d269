"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL over
the raw feeds can state.  Each ``<query>.sql`` file sits beside the plans and
reads views named after the feeds; tests run it in DuckDB and compare it with
the Spark job."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> its reference SQL."""
    out = {}
    for item in resources.files("greenmiles.plans").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
