"""Jobs that keep the cleaned client log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from prodlytics.operators import cleaning as cl
from prodlytics.session import work_path
from prodlytics.sources.tables import SCHEMAS, load_table, scan_days
from prodlytics.sources.warehouse import (
    overwrite_partition, overwrite_table, read_table, replace_named_partitions,
)

# Arrival days lie below event days, so that one arrival day can be replaced alone.
PARTITIONS = ["event_day", "arrival_day"]


def read_clean_log(spark: SparkSession, clean_path: str) -> DataFrame:
    """The cleaned log with all its params."""
    empty = cl.clean_events(spark.createDataFrame([], SCHEMAS["client_log"]))
    return read_table(spark, clean_path, empty.schema)


def add_arrival_day(spark: SparkSession, base_dir: str, day: date, clean_path: str,
                    quarantine_path: str) -> None:
    """Take the rows that arrived on ``day`` into both tables.

    Only that day of the raw log is read. What an earlier run stored for it is replaced.
    """
    log = scan_days(spark, base_dir, "client_log", day, day)
    reached = [(day - timedelta(days=n), day) for n in range(cl.LATE_DAYS + 1)]
    replace_named_partitions(cl.clean_events(log), clean_path, PARTITIONS, reached)
    overwrite_partition(cl.unusable_events(log), quarantine_path, "arrival_day", day)


def client_log_cleaning(spark: SparkSession, base_dir: str, clean_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Build the cleaned log and the quarantine table from the whole raw log.

    Returns the cleaned log with the client's version in place of all params.
    """
    clean_path = clean_path or work_path(spark, "clean_log")
    log = load_table(spark, base_dir, "client_log")
    overwrite_table(cl.clean_events(log), clean_path, partition_by=PARTITIONS)
    overwrite_table(cl.unusable_events(log), quarantine_path or work_path(spark, "unusable_log"),
                    partition_by="arrival_day")
    return read_clean_log(spark, clean_path).selectExpr(
        "event_day", "arrival_day", "devid", "wsid", "logtype", "logitem", "product", "platform",
        "params['app_version'] AS app_version", "log_time")
