"""SQL fragments (DuckDB dialect) shared by the statements in ``plans.duckdb_sql``.

Each ``.sql`` file here is a fragment named for what it computes; ``compose``
joins the fragments a statement needs and appends its final SELECT. The tests run these
statements over the same Parquet tables and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def fragment(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8")


def compose(*fragments: str, select: str) -> str:
    return "\n".join(fragment(f) for f in fragments) + "\n" + select
