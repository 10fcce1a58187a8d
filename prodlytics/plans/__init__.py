"""Runnable jobs.

Each job takes a session and the folder holding the input tables, plus its
own parameters with defaults, reads the tables with their declared schemas,
applies operators, writes what the job writes, and returns the result as a
DataFrame. Jobs that write take target paths as arguments; when none is given
they write under a fresh folder of the shared checkpoint root.

SQL stating a job's result, where SQL can state it, sits beside
the job's module as ``<job>.sql`` (DuckDB dialect, over views named after the
input tables) and is loaded with :func:`result_sql`.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HERE = Path(__file__).parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")


def result_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns."""
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p.read_text()
    raise FileNotFoundError(name)


def result_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def latest_day(df: DataFrame, column: str = "day") -> date:
    """Greatest value of a date column: the default run date of daily jobs."""
    return df.agg(F.max(column)).first()[0]
