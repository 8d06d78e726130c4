"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file reads the project tables as views under their own
names.  Tests run the SQL with DuckDB and compare it with the Spark job.
Batch jobs keep their SQL here; streaming jobs keep theirs in
``babeltide/streaming/sql``.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent, Path(__file__).parents[2] / "streaming" / "sql"]


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}
