"""The cleaned client log: copies removed, late rows under the day they happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlytics.functions.timecols import timestamp_utc_day

LATE_DAYS = 30

NAMED = "(coalesce(devid, '') != '' or coalesce(wsid, '') != '')"


def event_day(late_days: int = LATE_DAYS) -> Column:
    """UTC date of the client clock if it is at most ``late_days`` before arrival, else the arrival day."""
    day = timestamp_utc_day("log_time")
    return F.when(day.between(F.date_sub("day", late_days), F.col("day")), day).otherwise(F.col("day"))


def distinct_events(log: DataFrame) -> DataFrame:
    """``log`` with one of every set of equal rows.

    ``params`` are equal when the same keys have the same values, in any order. Copies
    share their arrival day, so cleaning a day never needs another one.
    """
    entries = log.withColumn("params", F.array_sort(F.map_entries("params")))
    return entries.distinct().withColumn("params", F.map_from_entries("params"))


def clean_events(log: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Distinct rows that name a device or an account, with ``event_day`` and ``arrival_day``."""
    return (distinct_events(log.where(NAMED)).withColumn("event_day", event_day(late_days))
            .withColumnRenamed("day", "arrival_day"))


def unusable_events(log: DataFrame) -> DataFrame:
    """Distinct rows that name neither a device nor an account."""
    return distinct_events(log.where(f"not {NAMED}")).withColumnRenamed("day", "arrival_day")
