"""Distinct active devices over any range of days, from one small summary per day.

A summary is a HyperLogLog sketch: a few kilobytes however many devices it has seen.
Sketches of several days unite into that of the whole range, in which a device
active on many days counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECISION = 13  # 2**13 registers: a standard error of about 1.1%


def daily_summaries(log: DataFrame, precision: int = PRECISION) -> DataFrame:
    """``day``, ``dev_type`` and the ``summary`` of the devices launched on that day."""
    launches = log.where("logitem = 'app_launch' and devid is not null")
    return launches.groupBy("day", F.concat("product", F.lit("_"), "platform").alias("dev_type")).agg(
        F.hll_sketch_agg("devid", precision).alias("summary"))


def _devices() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("devices")


def devices_between(summaries: DataFrame, start: date, end: date) -> DataFrame:
    """Estimated distinct devices by type from ``start`` to ``end``, both included."""
    return summaries.where(F.col("day").between(F.lit(start), F.lit(end))).groupBy("dev_type").agg(_devices())


def rolling_devices(summaries: DataFrame, start: date, end: date, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Estimated distinct devices in the ``window_days`` days up to each day from ``start`` to ``end``.

    Days before ``start`` count in the first windows; windows without a launch have no row.
    """
    reach = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    first, last = F.greatest("day", F.lit(start)), F.least(F.date_add("day", F.col("window_days") - 1), F.lit(end))
    return (summaries.select("day", "dev_type", "summary", reach).where(first <= last)
            .select(F.explode(F.sequence(first, last)).alias("day"), "dev_type", "window_days", "summary")
            .groupBy("day", "dev_type", "window_days").agg(_devices()))
