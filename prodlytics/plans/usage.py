"""Jobs on the use of the client: monthly usage, crash rates and installer outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prodlytics.operators import prepare
from prodlytics.operators import usage as us
from prodlytics.session import work_path
from prodlytics.sources.tables import load_table
from prodlytics.sources.warehouse import overwrite_partition, read_partition

USAGE_MONTH = date(2024, 3, 1)


def monthly_usage_build(spark: SparkSession, base_dir: str, month: date = USAGE_MONTH,
                        usage_path: str | None = None) -> DataFrame:
    """Build partition ``month`` of the usage table from the client log and replace it."""
    path = usage_path or work_path(spark, "monthly_usage")
    overwrite_partition(us.monthly_usage(load_table(spark, base_dir, "client_log"), month),
                        path, "day", month)
    return read_partition(spark, path, "day", month)


def version_crash_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crash rate of every app version, to judge releases."""
    return us.version_crash_rates(load_table(spark, base_dir, "client_log"))


def installer_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Download and install outcome of every installer run that has a token."""
    return prepare.installer_events(load_table(spark, base_dir, "installer_log"))
