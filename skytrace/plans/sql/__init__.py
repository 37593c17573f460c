"""Reference SQL (DuckDB dialect) stating what a job returns, one file per job, used by the
tests to check the Spark plans on real tables."""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_sql() -> dict[str, str]:
    """{job name: SQL text} for every .sql file beside this module."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
