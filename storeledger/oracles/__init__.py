"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file in this folder is named for the job it describes and runs
over the landed tables registered as views under their own names, with the
same data-derived default parameters as the job.  Tests compare the Spark
jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
