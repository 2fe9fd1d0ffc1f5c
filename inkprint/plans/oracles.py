"""DuckDB statements of what some jobs return, kept beside the jobs as `sql/<job>.sql`.

They read views named after the input tables (article_files, token_lines, lexicon,
marker_lists) and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every `sql/<name>.sql` file."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
