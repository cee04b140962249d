"""Reference SQL of the jobs whose result plain SQL over the stored tables can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over the input tables registered as
views under their table names. Tests run it next to the Spark job and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = load_sql()
