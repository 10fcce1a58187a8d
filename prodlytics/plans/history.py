"""Membership history job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.operators import history as hs
from prodlytics.session import work_path
from prodlytics.sources.tables import load_table
from prodlytics.sources.warehouse import overwrite_partition, read_partition


def member_history(spark: SparkSession, base_dir: str, history_path: str | None = None) -> DataFrame:
    """Build the membership history from every snapshot and store it as of the latest one."""
    snapshots = load_table(spark, base_dir, "member_snapshots")
    latest = snapshots.agg(F.max("snapshot_date")).first()[0]
    path = history_path or work_path(spark, "member_history")
    overwrite_partition(hs.member_history(snapshots), path, "as_of", latest)
    return read_partition(spark, path, "as_of", latest).drop("as_of")


def advance_member_history(spark: SparkSession, base_dir: str, day: date, previous: date,
                           history_path: str) -> DataFrame:
    """Take the snapshot of ``day`` into the history stored as of ``previous``.

    The result is stored as of ``day`` and the previous state stays, so a stopped or repeated
    run starts from the same rows and gives the same result.
    """
    if day <= previous:
        raise ValueError(f"snapshot {day} is not later than the stored history of {previous}")
    snapshot = load_table(spark, base_dir, "member_snapshots").where(F.col("snapshot_date") == F.lit(day))
    stored = read_partition(spark, history_path, "as_of", previous).drop("as_of")
    overwrite_partition(hs.advance_history(stored, snapshot, day), history_path, "as_of", day)
    return read_partition(spark, history_path, "as_of", day).drop("as_of")
