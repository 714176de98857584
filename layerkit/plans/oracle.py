"""Reference SQL for the report queries, runnable in DuckDB.

Each ``sql/<name>.sql`` file states what the query of the same name returns,
over views named after the tables. ``@clean_rows@`` and ``@aggregate_rows@``
stand for the clean and aggregate layers' rows, and ``@run_date@`` for the
run date. The files serve as an independent check of the Spark plans.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from layerkit.plans import presets

SQL_DIR = Path(__file__).with_name("sql")
_FRAGMENTS = (
    "clean_all_rows",
    "clean_rows",
    "aggregate_rows",
    "usable_attempts",
    "walked_pages",
    "usable_elements",
    "run_progress",
    "raw_records",
    "load_values",
    "golden_rows",
    "quality_history_rows",
    "drift_rows",
)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _FRAGMENTS)


def sql_for(name: str, run_date: _dt.date = presets.PRESET_RUN_DATE) -> str:
    """The SQL text of ``name`` with fragments and the run date filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for _ in range(5):
        for frag in _FRAGMENTS:
            marker = f"@{frag}@"
            if marker in text:
                text = text.replace(marker, (SQL_DIR / f"{frag}.sql").read_text().strip())
    return text.replace("@run_date@", run_date.isoformat())
