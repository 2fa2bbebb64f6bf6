"""Reference SQL beside the jobs.

Each ``<query>.sql`` file in this folder states, in plain SQL over the raw tables,
what the job of the same name returns. The statements are written for DuckDB and
serve as an independent check of the DataFrame jobs; they are not used to run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
