"""DuckDB SQL that states what some queries return, used to test them.

Each ``<query>.sql`` file sits beside the module that implements the query and reads the
landed tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent


def query_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE.rglob("*.sql"))}
