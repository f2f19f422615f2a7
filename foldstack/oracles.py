"""DuckDB SQL stating the expected result of queries.

Each ``plans/sql/<query>.sql`` file computes, over the stored tables registered
as views under their own names, what the query of the same name returns.  The
tests compare each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
