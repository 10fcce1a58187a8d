"""Data-quality, distribution and period jobs over the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.functions.periods import (
    PERIOD_KINDS, period_bounds_columns, period_label, period_start,
)
from prodlytics.operators import volumes
from prodlytics.operators.quality import client_log_quality, duration_quantiles
from prodlytics.sources.tables import load_table, scan_days

# (grain, week_shift) pairs of the period labels.
LABEL_SPECS = (("day", 0), ("week", 0), ("week", 1), ("month", 0))


def client_log_quality_report(spark: SparkSession, base_dir: str, start=None,
                              end=None) -> DataFrame:
    """Per-day data-quality counts of the raw client log, for days ``start..end`` (default:
    every day). Scheduled runs pass one day, so each run reads one partition."""
    return client_log_quality(scan_days(spark, base_dir, "client_log", start, end))


def usage_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and tail of monthly usage duration per platform and month."""
    return duration_quantiles(load_table(spark, base_dir, "usage_stats"))


def _run_dates_containing(day, kind: str):
    """The run dates whose period ``kind`` contains ``day`` (a short date range)."""
    if kind == "day":
        return day, day
    if kind == "week_from":
        return F.date_sub(day, 6), day
    if kind == "month_from":
        return F.trunc(day, "month").cast("date"), day
    if kind == "previous_day":
        return F.date_add(day, 1), F.date_add(day, 1)
    if kind == "previous_week":
        return F.date_add(day, 1), F.date_add(day, 7)
    if kind == "previous_month":
        nxt = F.add_months(F.trunc(day, "month"), 1)
        return nxt, F.last_day(nxt)
    if kind == "trailing_week":
        return day, F.date_add(day, 6)
    if kind == "month_to_date":
        return day, F.last_day(day)
    raise ValueError(kind)


def period_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each of the eight reporting periods of every run date in the log.

    Daily row counts are fanned out to the (few) run dates whose period holds
    each day, then joined to the run dates: an equi-join, no pairing of every
    run date with every day.
    """
    log = load_table(spark, base_dir, "client_log")
    daily = log.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    fan = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"),
                 F.sequence(*_run_dates_containing(F.col("day"), k)).alias("dates"))
        for k in PERIOD_KINDS]))
    spread = (daily.select("n", fan.alias("f"))
              .select("n", F.col("f.kind").alias("kind"), F.explode("f.dates").alias("run_date"))
              .groupBy("run_date", "kind").agg(F.sum("n").alias("rows")))
    runs = daily.select(F.col("day").alias("run_date"))
    skeleton = runs.select("run_date", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), *[c.alias(a) for c, a in zip(
            period_bounds_columns(F.col("run_date"), k), ("start_date", "end_date"))])
        for k in PERIOD_KINDS])).alias("p"))
    skeleton = skeleton.select("run_date", "p.kind", "p.start_date", "p.end_date")
    return (skeleton.join(spread, ["run_date", "kind"], "left")
            .select("run_date", "kind", "start_date", "end_date",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def period_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period start and display label of each log day for day, week, shifted week and month."""
    days = load_table(spark, base_dir, "client_log").select("day").distinct()
    specs = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), F.lit(s).alias("week_shift"),
                 period_start(F.col("day"), g, s).alias("stat_date"))
        for g, s in LABEL_SPECS]))
    out = days.select("day", specs.alias("s")).select("day", "s.*")
    label = (F.when(F.col("grain") == "day", period_label(F.col("stat_date"), "day"))
             .when(F.col("grain") == "week", period_label(F.col("stat_date"), "week"))
             .otherwise(period_label(F.col("stat_date"), "month")))
    return out.select("day", "grain", F.col("week_shift").cast("int").alias("week_shift"),
                      "stat_date", label.alias("show_date"))


def source_volume_alerts(spark: SparkSession, base_dir: str, start: date = date(2024, 1, 1),
                         end: date = date(2024, 3, 31)) -> DataFrame:
    """Rows that each source delivered per day, with unusual days flagged."""
    counts = volumes.daily_rows(*(load_table(spark, base_dir, t)
                                  for t in ("client_log", "web_log", "web_orders", "member_snapshots")))
    return volumes.unusual_volumes(counts, start, end)
