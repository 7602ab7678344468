"""Reference SQL for the jobs whose result plain SQL can state, run by tests in DuckDB.

Each file in ``sql/`` is named after the job it checks and reads the input tables as views under their
own names. Jobs whose result depends on decoding payloads have no entry; their tests compare against an
independent per-row decoder instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / (name + ".sql")).read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
