"""Plain SQL statements (DuckDB dialect) of what some jobs compute.

Each ``sql/<name>.sql`` file states one job's result over the bronze tables,
registered as views under their entity names.  ``{silver_*}`` placeholders
insert the shared silver derivations.  They document the jobs and let tests
check the Spark plans against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("silver_transactions", "silver_customers", "silver_accounts", "silver_cards")


def load_sql(name: str) -> str:
    """The SQL of ``name`` with the shared silver derivations inlined."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for shared in SHARED:
        token = "{" + shared + "}"
        if token in text:
            text = text.replace(token, (SQL_DIR / f"{shared}.sql").read_text(encoding="utf-8"))
    return text
