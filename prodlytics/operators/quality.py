"""Data-quality and distribution summaries of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlytics.functions.timecols import timestamp_utc_day

QUALITY_COLUMNS = ["day", "rows", "repeated_rows", "null_devid", "null_wsid", "late_rows",
                   "bad_clock_rows", "launch_rows", "hot_device_share"]


def client_log_quality(log: DataFrame, late_window_days: int = 30) -> DataFrame:
    """Per-day counts of repeats, missing ids, late and wrong-clock rows, and the share of
    the busiest device.

    The log is reduced to distinct rows with their multiplicity (maps are compared as sorted
    key-value arrays), from which all measures but the last follow. Whole rows hardly repeat
    within a task of the scan, so they are exchanged first and counted then: a task holds the
    rows of one shuffle partition, not those of a split of the log. The busiest device is
    counted in a scan of its own that reads two columns and shuffles one row per task and device.
    """
    cols = [c for c in log.columns if c != "params"]
    rows = log.select(*cols, F.array_sort(F.map_entries("params")).alias("params_kv"))
    distinct_rows = rows.repartition(*cols, "params_kv").groupBy(*cols, "params_kv").agg(F.count(F.lit(1)).alias("n"))
    ev = timestamp_utc_day("log_time")
    lag = F.datediff(F.col("day"), ev)
    n = F.col("n")
    per_day = distinct_rows.groupBy("day").agg(
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("devid").isNull(), n).otherwise(0)).alias("null_devid"),
        F.sum(F.when(F.col("wsid").isNull(), n).otherwise(0)).alias("null_wsid"),
        F.sum(F.when(lag.between(1, late_window_days), n).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("log_time").isNull() | (lag < 0) | (lag > late_window_days), n)
              .otherwise(0)).alias("bad_clock_rows"),
        F.sum(F.when(F.col("logitem") == "app_launch", n).otherwise(0)).alias("launch_rows"))
    hot = (log.where(F.col("devid").isNotNull())
           .groupBy("day", "devid").agg(F.count(F.lit(1)).alias("dn"))
           .groupBy("day").agg(F.max("dn").alias("hot")))
    return (per_day.join(hot, "day", "left")
            .select("day", *[F.col(c).cast("long").alias(c) for c in QUALITY_COLUMNS[1:8]],
                    (F.coalesce(F.col("hot"), F.lit(0)) / F.col("rows")).alias("hot_device_share")))


def duration_quantiles(usage: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile of monthly usage duration per month and platform.

    ``percentile_approx`` keeps a bounded sketch per group, so a group of any
    size is summarised in fixed memory; its rank error is at most
    ``n / accuracy``.
    """
    d = F.col("last_1m_duration")
    return (usage.where(d.isNotNull())
            .groupBy("day", "platform")
            .agg(F.count(d).alias("n"),
                 F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("day", "platform", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
