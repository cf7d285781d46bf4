"""Reference SQL kept beside the jobs, as an independent statement of what
some of them return.

Each ``<name>.sql`` file in this folder is DuckDB SQL over the input tables
registered as views under their own names (``text_lines``, ``languages``,
...).  The test suite runs it and compares the rows with the Spark job of
the same name.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
