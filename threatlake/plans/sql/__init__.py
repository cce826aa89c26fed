"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file here reads the stored tables as views named
after them. Tests run the SQL and the Spark job on the same tables and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
