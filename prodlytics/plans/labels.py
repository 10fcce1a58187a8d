"""Behaviour label jobs: daily labels, member activity state and the wide label table.

The default run date is the latest day present in the client log.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.functions.periods import add_months
from prodlytics.operators import labels as lab
from prodlytics.plans import latest_day
from prodlytics.session import work_path
from prodlytics.sources.tables import load_table, scan_days
from prodlytics.sources.warehouse import overwrite_partition, read_partition, read_table

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("wsid", T.StringType()), T.StructField("first_active", T.DateType()),
    T.StructField("last_active", T.DateType()), T.StructField("day", T.DateType()),
])


def _run_date(spark: SparkSession, base_dir: str, run_date: date | None) -> date:
    return run_date or latest_day(load_table(spark, base_dir, "client_log").select("day"))


def write_daily_labels(spark: SparkSession, base_dir: str, run_date: date,
                       labels_path: str) -> DataFrame:
    """Compute day D's labels and write the four label tables' partition D.

    Returns the combined labels (with the partition indicators) read back from
    the written partitions.
    """
    rows = scan_days(spark, base_dir, "client_log", run_date, run_date)
    labels = lab.daily_labels(rows).persist()
    try:
        for name, part in lab.label_partitions(labels).items():
            overwrite_partition(part, f"{labels_path}/{name}", "day", run_date)
    finally:
        labels.unpersist()
    return read_daily_labels(spark, labels_path, run_date)


def read_daily_labels(spark: SparkSession, labels_path: str, run_date: date) -> DataFrame:
    """Join the four label partitions of D back into one row per account."""
    parts = {name: read_table(spark, f"{labels_path}/{name}/day={run_date}")
             for name in ("parameter_flags", "panel_flags", "export_counts", "video_site_flag")}
    out = None
    for name, df in parts.items():
        df = df.withColumn(f"has_{name}", F.lit(True))
        out = df if out is None else out.join(df, "wsid", "full_outer")
    cols = [F.col("wsid"), F.coalesce("export_count", F.lit(0)).cast("long").alias("export_count")]
    cols += [F.coalesce(c, F.lit(0)).cast("int").alias(c)
             for c in ["ever_export_video_site"] + lab.PANEL_FLAG_COLUMNS + lab.PARAM_FLAG_COLUMNS]
    return out.select(*cols)


def behaviour_labels_daily(spark: SparkSession, base_dir: str, run_date: date | None = None,
                           labels_path: str | None = None) -> DataFrame:
    """Daily per-account feature-use labels, written as four label partitions of D."""
    d = _run_date(spark, base_dir, run_date)
    path = labels_path or work_path(spark, "labels")
    return write_daily_labels(spark, base_dir, d, path).select(*lab.LABEL_COLUMNS)


def read_activity(spark: SparkSession, path: str, day: date) -> DataFrame:
    return read_partition(spark, path, "day", day, ACTIVITY_SCHEMA)


def advance_activity_partition(spark: SparkSession, base_dir: str, run_date: date,
                               activity_path: str) -> DataFrame:
    """Read partition D-1 (fail if missing), fold in D's logins, replace partition D."""
    previous = read_activity(spark, activity_path, run_date - timedelta(days=1))
    rows = scan_days(spark, base_dir, "client_log", run_date, run_date)
    state = lab.advance_member_activity(previous, lab.logins(rows), run_date)
    overwrite_partition(state, activity_path, "day", run_date)
    return read_activity(spark, activity_path, run_date)


def seed_activity(spark: SparkSession, base_dir: str, day: date, activity_path: str) -> None:
    """Start an activity table with partition ``day`` built from all logins up to it."""
    log = scan_days(spark, base_dir, "client_log", None, day)
    overwrite_partition(lab.member_activity(lab.logins(log), day), activity_path, "day", day)


def member_activity_daily(spark: SparkSession, base_dir: str, run_date: date | None = None,
                          activity_path: str | None = None) -> DataFrame:
    """Advance each account's first and last login day to D and store partition D.

    Without ``activity_path`` a new table is started, seeded at D-1 from the log.
    """
    d = _run_date(spark, base_dir, run_date)
    path = activity_path
    if path is None:
        path = work_path(spark, "member_activity")
        seed_activity(spark, base_dir, d - timedelta(days=1), path)
    return advance_activity_partition(spark, base_dir, d, path)


def usage_month_rows(spark: SparkSession, base_dir: str, run_date: date) -> DataFrame:
    """Usage rows stamped with the 1st of the month before the run date's month."""
    month = add_months(run_date.replace(day=1), -1)
    return scan_days(spark, base_dir, "usage_stats", month, month)


def user_label_table(spark: SparkSession, base_dir: str, run_date: date | None = None,
                     work_dir: str | None = None) -> DataFrame:
    """One 24-column behaviour row per known account; replaces the serving label table.

    Runs the activity and label jobs for D first and reads their written
    partitions, so the table is never built from inputs not yet written.
    """
    d = _run_date(spark, base_dir, run_date)
    root = work_dir or work_path(spark, "user_labels")
    activity = member_activity_daily(spark, base_dir, d, None if work_dir is None
                                     else f"{root}/member_activity")
    labels = write_daily_labels(spark, base_dir, d, f"{root}/labels")
    table = lab.user_label_table(activity, labels, usage_month_rows(spark, base_dir, d), d)
    serving = f"{root}/serving_user_labels"
    table.write.mode("overwrite").parquet(serving)
    return spark.read.parquet(serving).select(*lab.WIDE_COLUMNS)


def parameter_flags_by_platform(spark: SparkSession, base_dir: str, start: date | None = None,
                                end: date | None = None) -> DataFrame:
    """Effect-parameter flags per account and platform over days ``start..end``
    (default: every day of the log)."""
    rows = scan_days(spark, base_dir, "client_log", start, end)
    return lab.parameter_flags(rows, ("platform",))


def top_effect_names(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most used effect names per week, ties at the cut kept."""
    return lab.top_effect_names(load_table(spark, base_dir, "client_log"), k)
