"""What the jobs return, stated a second time in plain SQL for DuckDB.

Each statement lies in the ``sql`` folder beside the code it describes, is named after its job, reads the input tables
under their own names and uses the parameters of ``plans.march_2023``. The tests compare the two.
"""

from __future__ import annotations

from pathlib import Path


def sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def equivalent_sql(job_name: str) -> str:
    return sql_files()[job_name].read_text(encoding="utf-8")
