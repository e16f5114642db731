"""Reference SQL kept beside the queries, as ``<query>.sql`` files.

Each file states in plain SQL (DuckDB dialect, tables as views named after
them) what a query returns; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_ROOT = Path(__file__).resolve().parent


def all_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(PACKAGE_ROOT.rglob("*.sql"))}
