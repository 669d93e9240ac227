"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<name>.sql`` computes what the job of that name returns, over
views named after the tables.  The SQL is written for DuckDB and serves as
an independent statement of the job's result in tests.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
