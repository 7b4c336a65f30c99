"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file in this folder reads the input tables as views under their own names
and returns the query's columns.  The tests compare the Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
