"""Cross-check SQL for queries whose result plain SQL can state.

Each ``NAME.sql`` file computes the same result as the job of that name, over
views named after the tables (``rx_bronze``, ``rx_landed_docs``,
``rx_fetch_log``).  It is written for DuckDB and serves as an independent check
of the Spark job in the tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
