"""DuckDB statements stating what some queries return, kept as .sql files beside the plans.

Each ``<query>.sql`` file reads the tables as views named after them
(``ngram_counts``, ``reviews``, ...).  Tests run them on DuckDB and compare
the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """Query name -> DuckDB SQL, one per .sql file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
