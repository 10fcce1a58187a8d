"""Device lifecycle jobs: state builds, the daily fold, late replays and reports.

The default run date of each job is the latest day present in the client log.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.functions.timecols import timestamp_utc_day
from prodlytics.operators import devices as dev
from prodlytics.plans import latest_day
from prodlytics.session import checkpoint_root, work_path
from prodlytics.sources.tables import load_table, scan_days
from prodlytics.sources.warehouse import (
    kept, overwrite_partition, overwrite_partitions, read_partition, read_table, rebalanced,
    register_table, replace_named_partitions,
)

STATE_SCHEMA = T.StructType([
    T.StructField("dev_type", T.StringType()), T.StructField("devid", T.StringType()),
    T.StructField("first_active", T.DateType()), T.StructField("last_active", T.DateType()),
    T.StructField("product_id", T.StringType()), T.StructField("app_version", T.StringType()),
    T.StructField("day", T.DateType()),
])

# A launch's client clock is trusted for this many days before its arrival day.
LATE_WINDOW_DAYS = 30


def _run_date(spark: SparkSession, base_dir: str, run_date: date | None) -> date:
    return run_date or latest_day(load_table(spark, base_dir, "client_log").select("day"))


def _launches(spark: SparkSession, base_dir: str, end: date | None = None,
              late: bool = False) -> DataFrame:
    log = scan_days(spark, base_dir, "client_log", None, end if not late else None)
    return dev.launches(log, LATE_WINDOW_DAYS if late else None)


def read_state(spark: SparkSession, state_path: str, day: date) -> DataFrame:
    """Partition ``day`` of a state table; fails if that partition was never written."""
    return read_partition(spark, state_path, "day", day, STATE_SCHEMA)


def device_state_full_build(spark: SparkSession, base_dir: str, run_date: date | None = None,
                            state_path: str | None = None) -> DataFrame:
    """Build device state from every launch up to D and store it as partition D."""
    d = _run_date(spark, base_dir, run_date)
    path = state_path or work_path(spark, "device_state")
    overwrite_partition(dev.device_state(_launches(spark, base_dir, d), d), path, "day", d)
    return read_state(spark, path, d)


def device_state_backfill(spark: SparkSession, base_dir: str, start: date, end: date,
                          state_path: str, late: bool = False) -> None:
    """Write daily-fold state partitions ``start..end`` in one job.

    Used to seed a new state table and to replay days after late launches.
    """
    launches = _launches(spark, base_dir, end, late)
    if start == end:
        overwrite_partition(dev.device_state_latest(launches, end), state_path, "day", end)
        return
    series = dev.device_state_series(launches, start, end)
    days = [start + timedelta(days=i) for i in range((end - start).days + 1)]
    overwrite_partitions(series, state_path, "day", days)


def advance_state_partition(spark: SparkSession, base_dir: str, run_date: date,
                            state_path: str) -> DataFrame:
    """The daily step: read partition D-1, fold in day D's launches, replace partition D.

    Fails, writing nothing, when partition D-1 is missing. Rerunning D reads the
    same inputs and writes the same partition, so a stop or retry is harmless.
    """
    previous = read_state(spark, state_path, run_date - timedelta(days=1))
    day_log = scan_days(spark, base_dir, "client_log", run_date, run_date)
    state = dev.advance_device_state(previous, dev.launches(day_log), run_date)
    overwrite_partition(state, state_path, "day", run_date)
    return read_state(spark, state_path, run_date)


def device_state_daily(spark: SparkSession, base_dir: str, run_date: date | None = None,
                       state_path: str | None = None) -> DataFrame:
    """Advance device state to D from partition D-1.

    Without ``state_path`` a new state table is started: partition D-1 is
    seeded from the log by :func:`device_state_backfill`, then the daily step
    runs for D.
    """
    d = _run_date(spark, base_dir, run_date)
    path = state_path
    if path is None:
        path = work_path(spark, "device_state")
        prev = d - timedelta(days=1)
        device_state_backfill(spark, base_dir, prev, prev, path)
    return advance_state_partition(spark, base_dir, d, path)


def device_state_late_replay(spark: SparkSession, base_dir: str, run_date: date | None = None,
                             state_path: str | None = None) -> DataFrame:
    """Rebuild state with late launches on their event day, replaying every affected day.

    The earliest event day of a launch that arrived later than it happened
    fixes where the replay starts; partitions from there to D are rewritten in
    one job.
    """
    d = _run_date(spark, base_dir, run_date)
    path = state_path or work_path(spark, "device_state_replay")
    launches = _launches(spark, base_dir, late=True).where(F.col("day") <= F.lit(d))
    log = load_table(spark, base_dir, "client_log")
    start = _earliest_late_day(log, d) or d
    series = dev.device_state_series(launches, start, d)
    days = [start + timedelta(days=i) for i in range((d - start).days + 1)]
    overwrite_partitions(series, path, "day", days)
    return read_state(spark, path, d)


def _earliest_late_day(log: DataFrame, run_date: date) -> date | None:
    """Earliest event day, up to ``run_date``, of a launch that arrived on a later day."""
    launch = log.where((F.col("logitem") == "app_launch") & F.col("devid").isNotNull())
    ev = timestamp_utc_day("log_time")
    late = ev.between(F.date_sub(F.col("day"), LATE_WINDOW_DAYS), F.date_sub(F.col("day"), 1))
    return launch.where(late & (ev <= F.lit(run_date))).agg(F.min(ev)).first()[0]


def _state_for(spark: SparkSession, base_dir: str, day: date) -> DataFrame:
    return dev.device_state_latest(_launches(spark, base_dir, day), day)


def device_period_reports(spark: SparkSession, base_dir: str, run_date: date | None = None,
                          state_path: str | None = None,
                          serving_root: str | None = None) -> DataFrame:
    """New and active devices for the day, week and month reports of D.

    Day reports read state D; week and month reports read state D-1 so that
    devices also active on D are not lost from the period ending D-1. With
    ``state_path`` the two partitions come from that table; otherwise the
    state is derived from the log.
    """
    d = _run_date(spark, base_dir, run_date)
    if state_path:
        state_d = read_state(spark, state_path, d)
        state_prev = read_state(spark, state_path, d - timedelta(days=1))
    else:
        prev = d - timedelta(days=1)
        states = dev.device_states_latest(_launches(spark, base_dir, d), [d, prev])
        state_d, state_prev = states[d], states[prev]
    out = kept(dev.period_reports(state_d, state_prev, d), "device_reports")
    publish_reports(out, serving_root or work_path(spark, "serving_device_reports"))
    return out


def publish_reports(reports: DataFrame, serving_root: str) -> None:
    """Append report rows to the serving tables, one per (metric, grain).

    Each table is the folder ``metric=<m>/grain=<g>`` under ``serving_root``;
    one write appends to all of them. A retried run appends the rows again.
    """
    rebalanced(reports, "metric", "grain").write.mode("append") \
        .partitionBy("metric", "grain").parquet(serving_root)


def replace_product_rows(reports: DataFrame, serving_root: str,
                         dev_types: list[str] | None = None) -> None:
    """Replace the rows of the given device types (default: those in ``reports``) in the
    serving tables of each (metric, grain), leaving other device types' rows.

    A table for which ``reports`` has no rows of a given type loses that type's old rows.
    """
    if dev_types is None:
        dev_types = [r[0] for r in reports.select("dev_type").distinct().collect()]
    keys = [(m, g, t) for m, grains in dev.HISTORY_TABLES.items() for g in grains for t in dev_types]
    replace_named_partitions(reports.where(F.col("dev_type").isin(dev_types)), serving_root,
                             ["metric", "grain", "dev_type"], keys)


def device_history_backfill(spark: SparkSession, base_dir: str, run_date: date | None = None,
                            state_path: str | None = None, serving_root: str | None = None,
                            dev_types: list[str] | None = None) -> DataFrame:
    """New, last-seen and first-active totals for every past day, week and month."""
    d = _run_date(spark, base_dir, run_date)
    state = read_state(spark, state_path, d) if state_path else _state_for(spark, base_dir, d)
    counts = kept(dev.history_counts(state), "device_history")
    replace_product_rows(counts, serving_root or work_path(spark, "serving_device_history"),
                         dev_types)
    return counts


def installed_base_daily(spark: SparkSession, base_dir: str, run_date: date | None = None,
                         state_path: str | None = None,
                         serving_path: str | None = None) -> DataFrame:
    """Every device ever seen up to D, by type and version, stamped D."""
    d = _run_date(spark, base_dir, run_date)
    state = read_state(spark, state_path, d) if state_path else _state_for(spark, base_dir, d)
    totals = kept(dev.installed_base(state, d), "installed_base")
    totals.write.mode("append").parquet(serving_path or work_path(spark, "serving_device_totals"))
    return totals


def installed_base_cumulative(spark: SparkSession, base_dir: str,
                              run_date: date | None = None,
                              state_path: str | None = None) -> DataFrame:
    """Running total of devices by first-active day, type and version, up to D, from state
    partition D of ``state_path`` or, without one, from the log."""
    d = _run_date(spark, base_dir, run_date)
    state = read_state(spark, state_path, d) if state_path else _state_for(spark, base_dir, d)
    return dev.installed_base_cumulative(state, d)


def client_registry_reports(spark: SparkSession, base_dir: str, run_date: date | None = None,
                            registry_path: str | None = None,
                            table_name: str | None = None) -> DataFrame:
    """Store the cross-product registry as partition D of an ORC table, then report.

    The reports read only partition D of the stored registry. With ``table_name`` the
    table is also registered in the catalog.
    """
    d = _run_date(spark, base_dir, run_date)
    path = registry_path or work_path(spark, "client_registry")
    log = load_table(spark, base_dir, "client_log")
    overwrite_partition(dev.client_registry(log, d), path, "day", d, fmt="orc")
    if table_name:
        register_table(spark, table_name, path, "orc")
    return dev.registry_reports(read_partition(spark, path, "day", d, fmt="orc"), d)


def weekly_version_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of weekly launching devices on each app version, per device type."""
    return dev.weekly_version_share(_launches(spark, base_dir))


def weekly_device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly launch retention of device cohorts by week of first launch."""
    return dev.weekly_retention(_launches(spark, base_dir))


def approx_daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct launching devices per day and device type."""
    return dev.approx_daily_devices(_launches(spark, base_dir))


def partition_overwrite_rerun(spark: SparkSession, base_dir: str,
                              days: tuple[date, ...] = (date(2024, 3, 1), date(2024, 3, 2),
                                                        date(2024, 3, 3)),
                              state_path: str | None = None) -> DataFrame:
    """Write full-build state for three days, rerun the middle one, then rerun the last
    with an empty input: the first two partitions stay as built and the last is cleared."""
    path = state_path or work_path(spark, "device_state_rerun")
    launches = _launches(spark, base_dir, max(days))
    for d in days:
        overwrite_partition(dev.device_state(launches, d), path, "day", d)
    overwrite_partition(dev.device_state(launches, days[1]), path, "day", days[1])
    overwrite_partition(dev.device_state(launches.limit(0), days[2]), path, "day", days[2])
    return read_table(spark, path, STATE_SCHEMA)


def daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past daily active devices by type and version, for every day of the log."""
    return dev.daily_active_devices(_launches(spark, base_dir))


def create_bucketed_state_table(spark: SparkSession, name: str, path: str,
                                buckets: int | None = None) -> None:
    """Create the device-state catalog table partitioned by day and bucketed by device key.

    Every day's partition is stored in ``buckets`` hash buckets of
    ``(dev_type, devid)``, so the daily merge reads the previous state already
    distributed by key: only the day's launches are shuffled, never the whole
    installed base. Spark only keeps that distribution if there are at least as many buckets
    as shuffle partitions, which is the default. More suit a state of over 512 MB a bucket.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATE_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY (day) "
              f"CLUSTERED BY (dev_type, devid) SORTED BY (dev_type, devid) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")


def _has_partition(spark: SparkSession, table: str, day: date) -> bool:
    return bool(spark.sql(f"SHOW PARTITIONS {table} PARTITION (day = '{day}')").take(1))


def _insert_partition(df: DataFrame, table: str, day: date, reads_table: bool) -> None:
    """Replace partition ``day`` of ``table`` with ``df``, whatever the session's overwrite mode.

    When ``df`` reads the same table its lineage is cut first with a reliable
    checkpoint (in the shared checkpoint folder), since a table cannot be
    overwritten by a plan that still reads it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    body = df.checkpoint(eager=True) if reads_table else df
    cols = [f.name for f in spark.table(table).schema.fields if f.name != "day"]
    view = f"state_update_{uuid.uuid4().hex[:8]}"
    body.select(*cols).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (day = DATE '{day}') "
                  f"SELECT {', '.join(cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def seed_bucketed_state(spark: SparkSession, base_dir: str, day: date, table: str) -> None:
    """Write partition ``day`` of a bucketed state table from all launches up to it."""
    state = dev.device_state_latest(_launches(spark, base_dir, day), day)
    _insert_partition(state, table, day, reads_table=False)


def advance_bucketed_state(spark: SparkSession, base_dir: str, run_date: date,
                           table: str) -> DataFrame:
    """The daily step over a bucketed state table: partition D from D-1 and D's launches.

    Fails when partition D-1 is missing; replaces only partition D, so a rerun
    leaves the table unchanged.
    """
    prev_day = run_date - timedelta(days=1)
    if not _has_partition(spark, table, prev_day):
        raise FileNotFoundError(f"partition day={prev_day} is missing from {table}")
    previous = spark.table(table).where(F.col("day") == F.lit(prev_day))
    day_log = scan_days(spark, base_dir, "client_log", run_date, run_date)
    state = dev.advance_device_state(previous, dev.launches(day_log), run_date)
    _insert_partition(state, table, run_date, reads_table=True)
    return spark.table(table).where(F.col("day") == F.lit(run_date))


def device_state_daily_bucketed(spark: SparkSession, base_dir: str,
                                run_date: date | None = None, table: str | None = None,
                                buckets: int | None = None) -> DataFrame:
    """Advance device state to D over a bucketed state table (started and seeded at D-1
    when no table is given)."""
    d = _run_date(spark, base_dir, run_date)
    if table is None:
        table = f"device_state_{uuid.uuid4().hex[:8]}"
        create_bucketed_state_table(spark, table, work_path(spark, table), buckets)
        seed_bucketed_state(spark, base_dir, d - timedelta(days=1), table)
    return advance_bucketed_state(spark, base_dir, d, table)


def run_daily_devices(spark: SparkSession, base_dir: str, run_date: date, state_path: str,
                      serving_root: str, grains: tuple[str, ...] = ("day",)) -> DataFrame:
    """The scheduled device run of D: advance the state table to D, then publish the reports
    of ``grains`` (the scheduler adds ``week`` on Mondays and ``month`` on the 1st).

    Reports read the stored partitions D (days) and D-1 (weeks, months), so a
    rerun after a failure at either step gives the same state and rows.
    """
    advance_state_partition(spark, base_dir, run_date, state_path)
    state_d = read_state(spark, state_path, run_date)
    state_prev = read_state(spark, state_path, run_date - timedelta(days=1))
    out = kept(dev.period_reports(state_d, state_prev, run_date, grains), "device_reports")
    publish_reports(out, serving_root)
    return out


def weekly_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly flows of devices between app versions (upgrades and rollbacks)."""
    return dev.weekly_version_changes(_launches(spark, base_dir))
