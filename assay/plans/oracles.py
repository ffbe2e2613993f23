"""Oracle SQL for the queries, one ``.sql`` file per query in ``sql/``.

Each statement is standard SQL over the tables registered as views under their
names. They state what a query returns in the plainest way (scalar subqueries,
EXCEPT ALL, window functions), independently of the Spark plan, and serve as test
oracles.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Query name to SQL text, for every query that has oracle SQL."""
    folder = resources.files("assay.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
