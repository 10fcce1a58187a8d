"""Periods of unchanged membership, condensed from full daily snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ["uid", "vip_type", "pay_mode", "endtime", "status", "spread_origin"]
HISTORY_COLUMNS = ["id", *TRACKED, "valid_from", "valid_to", "is_current"]


def member_history(snapshots: DataFrame) -> DataFrame:
    """One row per member and unbroken run of snapshots with equal tracked columns.

    Snapshots follow each other in the order of their dates; a date without any snapshot
    breaks no run. The list of dates, one for each snapshot ever taken, is numbered in one task.
    """
    days = snapshots.select("snapshot_date").distinct().withColumn(
        "n", F.row_number().over(Window.orderBy("snapshot_date")))
    w = Window.partitionBy("id").orderBy("snapshot_date")
    values = F.struct(*TRACKED)
    goes_on = (F.lag("n").over(w) == F.col("n") - 1) & F.lag(values).over(w).eqNullSafe(values)
    runs = (snapshots.select("id", *TRACKED, "snapshot_date").distinct().join(days, "snapshot_date")
            .withColumn("starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(w)))
    latest = days.agg(F.max("snapshot_date").alias("latest"))
    return (runs.groupBy("id", "run", *TRACKED)
            .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"))
            .join(latest, F.col("valid_to") == F.col("latest"), "left")
            .withColumn("is_current", F.col("latest").isNotNull()).select(*HISTORY_COLUMNS))


def advance_history(history: DataFrame, snapshot: DataFrame, day: date) -> DataFrame:
    """``history`` with the snapshot taken on ``day``, the same as a full build gives.

    A snapshot that the history already holds changes nothing; one older than the latest
    is not accepted by the job that stores the history.
    """
    now = snapshot.select("id", *TRACKED).distinct().withColumn("seen", F.lit(True))
    same = F.col("h.is_current")
    for c in ["id", *TRACKED]:
        same = same & F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}"))
    both = history.alias("h").join(now.alias("s"), same & (F.col("h.id") == F.col("s.id")), "full")
    either = [F.coalesce(f"h.{c}", f"s.{c}").alias(c) for c in ["id", *TRACKED]]
    seen = F.coalesce("seen", F.lit(False))
    return both.select(
        *either, F.coalesce("valid_from", F.lit(day)).alias("valid_from"),
        F.when(seen, F.lit(day)).otherwise(F.col("valid_to")).alias("valid_to"),
        seen.alias("is_current"))
