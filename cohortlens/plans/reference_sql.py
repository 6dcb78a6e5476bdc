"""Reference SQL: DuckDB statements that state what a query returns.

Each ``<query>.sql`` file sits beside the code that computes the query and
reads the staged tables as views named after them (``name_counts``,
``state_text_lines``, ...).  Tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parents[1]


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every ``.sql`` file in the package."""
    return {path.stem: path.read_text() for path in sorted(_PACKAGE.rglob("*.sql"))}
