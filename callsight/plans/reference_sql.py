"""Reference SQL (DuckDB dialect) for the batch jobs, as an independent check.

Each file in ``sql/`` states, over the raw tables registered as views under
their own names, what one job returns. A file whose first line is
``-- uses: <name>`` builds on the common table expressions of ``<name>.sql``;
the loader prefixes them. Test suites run the SQL in DuckDB and compare it
with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDES = {"enriched_transcripts"}


def _load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def query_sql(name: str) -> str:
    """Complete SQL text of one job."""
    body = _load(name)
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses:"):
        prelude = first.split(":", 1)[1].strip()
        rest = body.split("\n", 1)[1]
        return f"WITH\n{_load(prelude)}\n{rest}"
    return body


def reference_sql() -> dict[str, str]:
    """SQL text per job name, for every job that has reference SQL."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in PRELUDES)
    return {name: query_sql(name) for name in names}
