"""Independent DuckDB SQL reference implementations of the queries, used by the tests to verify results."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_duckdb_sql(name: str) -> str:
    """Load `sql/<name>.sql` and expand its subqueries. The statement expects views named after the input tables."""
    return expand_subqueries((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Replace each `${name}` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", statement
    )
