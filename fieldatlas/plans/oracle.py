"""DuckDB statements that state what some jobs return, used as tests of the jobs.

Each statement runs over the catalog tables registered as views under their
own names.  The SQL files live beside this module, one per job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Jobs that return exactly what another job's statement states.
SAME_AS = {"stream_fetch_progress": "fetch_outcomes_per_run"}


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    if not SQL_DIR.exists():
        return {}
    found = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
    return {**found, **{job: found[other] for job, other in SAME_AS.items() if other in found}}
