"""Jobs that keep daily device summaries and report from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prodlytics.operators import reach as rc
from prodlytics.session import work_path
from prodlytics.sources.tables import load_table, scan_days
from prodlytics.sources.warehouse import overwrite_partition, overwrite_table


def add_daily_summary(spark: SparkSession, base_dir: str, day: date, summary_path: str) -> None:
    """Store the summaries of ``day``; those of other days are neither read nor written."""
    log = scan_days(spark, base_dir, "client_log", day, day)
    overwrite_partition(rc.daily_summaries(log), summary_path, "day", day)


def rolling_active_devices(spark: SparkSession, base_dir: str, start: date = date(2024, 1, 1),
                           end: date = date(2024, 3, 31), summary_path: str | None = None) -> DataFrame:
    """Weekly and four-weekly active devices for every day.

    Reads the summaries at ``summary_path``; without one they are first built from the whole log.
    """
    path = summary_path or work_path(spark, "device_summaries")
    if summary_path is None:
        overwrite_table(rc.daily_summaries(load_table(spark, base_dir, "client_log")), path, partition_by="day")
    return rc.rolling_devices(spark.read.parquet(path), start, end)
