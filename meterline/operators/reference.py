"""Reference SQL, one file per query in ``sql/``, stating what each query returns.

Each file is plain SQL over views named after the raw tables (accounts, deals,
usage_snapshots, deal_changes, rulebook, ...). It is written from the
definition of the query rather than from the Spark plan, so comparing the two
checks the Spark implementation independently.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
