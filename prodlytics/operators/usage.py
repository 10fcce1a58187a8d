"""Use of the client derived from event times: sessions, monthly usage and crash rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlytics.functions.timecols import timestamp_utc_day
from prodlytics.operators.devices import dev_type

SESSION_GAP_SECONDS = 30 * 60


def _joined_spans(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Spans ``first``..``last`` (microseconds) of each key, joined where the pause between
    them is at most ``gap_seconds``."""
    w = Window.partitionBy(*keys).orderBy("first", "last")
    pause = F.col("first") - F.lag("last").over(w)
    return (spans.withColumn("starts", F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1))
            .withColumn("session", F.sum("starts").over(w))
            .groupBy(*keys, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("session"))


def sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each account and platform: ``first`` and ``last`` event in microseconds.

    Events are joined within each UTC day first, and the resulting spans across days, so
    that no task has to order every event of a very busy account.
    """
    keys = ["wsid", "platform"]
    events = (log.where(F.col("wsid").isNotNull() & F.col("log_time").isNotNull())
              .select(*keys, timestamp_utc_day("log_time").alias("event_day"),
                      F.unix_micros("log_time").alias("first"))
              .distinct().withColumn("last", F.col("first")))
    daily = _joined_spans(events, [*keys, "event_day"], gap_seconds)
    return _joined_spans(daily.drop("event_day"), keys, gap_seconds)


def monthly_usage(log: DataFrame, month: date) -> DataFrame:
    """Sessions and seconds of use per account and platform in the month that begins on
    ``month``, and sessions of the three months up to it. A session counts in the month of
    its first event."""
    begun = F.trunc(timestamp_utc_day(F.timestamp_micros("first")), "month").cast("date")
    this = F.col("begun") == F.lit(month)
    seconds = F.floor((F.col("last") - F.col("first")) / 1_000_000)
    return (sessions(log).withColumn("begun", begun)
            .where(F.col("begun").between(F.add_months(F.lit(month), -2), F.lit(month)))
            .groupBy("wsid", "platform")
            .agg(F.sum(F.when(this, seconds).otherwise(0)).cast("long").alias("last_1m_duration"),
                 F.count(F.when(this, 1)).alias("last_1m_use_counts"),
                 F.count("*").alias("last_3m_use_counts"))
            .withColumn("day", F.lit(month)))


def version_crash_rates(log: DataFrame) -> DataFrame:
    """Launches, crashes and crashed devices per device type and app version.

    A crash counts for the version of the device's latest launch up to that moment. It is
    looked for among the launches of the same day, then in the last version of each earlier
    day, so a device with very many rows is split by day.
    """
    device = ["dev_type", "devid"]
    crash = F.col("logitem") == "crash_report"
    events = (log.where(F.col("devid").isNotNull() & F.col("log_time").isNotNull()
                        & F.col("logitem").isin("app_launch", "crash_report"))
              .select(dev_type().alias("dev_type"), "devid", "log_time", crash.alias("crash"),
                      F.when(~crash, F.col("params")["app_version"]).alias("version"),
                      timestamp_utc_day("log_time").alias("event_day"))
              .distinct())
    # Of launches at the same moment, the greatest version comes last; crashes follow them.
    in_day = Window.partitionBy(*device, "event_day").orderBy("log_time", "crash", "version")
    earlier = Window.partitionBy(*device).orderBy("event_day").rowsBetween(
        Window.unboundedPreceding, -1)
    days = (events.groupBy(*device, "event_day")
            .agg(F.max(F.when(F.col("version").isNotNull(), F.struct("log_time", "version")))["version"]
                 .alias("last_version"))
            .withColumn("before", F.last("last_version", True).over(earlier)).drop("last_version"))
    running = F.when(F.col("crash"), F.coalesce("so_far", "before")).otherwise(F.col("version"))
    per_device = (events.withColumn("so_far", F.last("version", True).over(
                      in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                  .join(days, [*device, "event_day"])
                  .groupBy("dev_type", running.alias("app_version"), "devid")
                  .agg(F.count(F.when(~F.col("crash"), 1)).alias("launches"),
                       F.count(F.when(F.col("crash"), 1)).alias("crashes")))
    return (per_device.groupBy("dev_type", "app_version")
            .agg(F.sum("launches").alias("launches"), F.sum("crashes").alias("crashes"),
                 F.count(F.when(F.col("crashes") > 0, 1)).alias("crashed_devices"))
            .withColumn("crash_rate", F.when(F.col("launches") > 0, F.col("crashes") / F.col("launches"))))
