"""Reference SQL, one file per query, stating what the query returns.

Each file is DuckDB SQL over the raw input tables registered as views under
their own names. The test suite runs it next to the Spark job and compares
the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
