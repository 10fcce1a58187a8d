from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from prodlytics.operators import devices as dev
from prodlytics.plans import devices as jobs
from prodlytics.sources.warehouse import overwrite_partition
from tests.oracle import data_dir
from tests.rows import client_log, launch

DAY1, DAY2, DAY3 = date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3)


def state_of(df, devid):
    return [r for r in df.collect() if r.devid == devid]


def test_two_versions_in_a_day_give_one_row(spark):
    log = client_log(spark, [launch("a", DAY1, "9.0"), launch("a", DAY1, "9.1")])
    prev = dev.device_state(dev.launches(log.limit(0)), DAY1 - timedelta(days=1))
    rows = dev.advance_device_state(prev, dev.launches(log), DAY1).collect()
    assert len(rows) == 1 and rows[0].app_version == "9.1"


def test_full_build_and_fold_disagree_only_on_version(spark):
    log = client_log(spark, [launch("a", DAY1, "9.1"), launch("a", DAY2, "10.0"), launch("a", DAY3)])
    full = dev.device_state(dev.launches(log), DAY3).first()
    fold = dev.device_state_latest(dev.launches(log), DAY3).first()
    assert full.app_version == "9.1" and fold.app_version == "10.0"
    assert (full.first_active, full.last_active) == (fold.first_active, fold.last_active) == (DAY1, DAY3)


def test_odd_ids_are_distinct_devices_and_null_ids_are_dropped(spark):
    # Made-up device ids for the test: case, padding and Unicode form differ.
    ids = ["ab", "AB", "ab ", "café", "café", None, "0" * 32, "0" * 32]
    log = client_log(spark, [launch(i, DAY1, "1.0") for i in ids])
    st = dev.device_state(dev.launches(log), DAY1)
    assert st.count() == 6


def test_fold_equals_closed_form_over_days(spark):
    log = client_log(spark, [
        launch("a", DAY1, "9.0", "7"), launch("a", DAY2, None, "3"), launch("b", DAY2, "1.0"),
        launch("c", DAY3, None), launch("a", DAY3, "8.0"), launch("b", DAY3, "0.9", "5"),
        launch(None, DAY3, "9.9")])
    launches = dev.launches(log)
    state = dev.device_state_latest(launches, DAY1)
    for d in (DAY2, DAY3):
        state = dev.advance_device_state(state, launches, d)
    want = sorted(dev.device_state_latest(launches, DAY3).collect())
    assert sorted(state.collect()) == want
    series = dev.device_state_series(launches, DAY1, DAY3)
    assert sorted(series.where(F.col("day") == DAY3).collect()) == want
    assert series.where(F.col("day") == DAY2).count() == 2


def test_weekly_active_needs_state_of_the_day_before(spark):
    a, b = date(2019, 4, 3), date(2019, 4, 8)
    log = client_log(spark, [launch("x", a, "1.0"), launch("x", b, "1.0")])
    launches = dev.launches(log)
    before = dev.device_state_latest(launches, b - timedelta(days=1))
    on_day = dev.device_state_latest(launches, b)
    assert dev.period_devices(before, b, "week", "active").first()["count"] == 1
    assert dev.period_devices(on_day, b, "week", "active").count() == 0


def test_history_new_counts_sum_to_installed_base(spark):
    base = data_dir("sf0.001")
    hist = jobs.device_history_backfill(spark, base)
    total = jobs.installed_base_daily(spark, base).agg(F.sum("count")).first()[0]
    for grain in ("day", "week", "month"):
        s = hist.where((F.col("metric") == "new") & (F.col("grain") == grain)).agg(F.sum("count"))
        assert s.first()[0] == total


def test_daily_step_fails_without_previous_partition(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.advance_state_partition(spark, data_dir("sf0.001"), date(2024, 2, 2), scratch)


def test_daily_step_rerun_leaves_table_unchanged(spark, scratch):
    base = data_dir("odd")
    d = date(2024, 2, 10)
    jobs.device_state_backfill(spark, base, d - timedelta(days=1), d - timedelta(days=1), scratch)
    first = sorted(jobs.advance_state_partition(spark, base, d, scratch).collect())
    again = sorted(jobs.advance_state_partition(spark, base, d, scratch).collect())
    assert first == again
    closed = sorted(dev.device_state_latest(dev.launches(
        jobs.load_table(spark, base, "client_log")), d).collect())
    assert first == closed


def test_empty_write_clears_partition(spark, scratch):
    log = client_log(spark, [launch("a", DAY1, "1.0")])
    st = dev.device_state(dev.launches(log), DAY1)
    overwrite_partition(st, scratch, "day", DAY1)
    overwrite_partition(st.limit(0), scratch, "day", DAY1)
    assert jobs.read_state(spark, scratch, DAY1).count() == 0


def test_approx_devices_within_tolerance(spark):
    base = data_dir("sf0.01")
    approx = jobs.approx_daily_active_devices(spark, base)
    launches = dev.launches(jobs.load_table(spark, base, "client_log"))
    exact = launches.groupBy("day", "dev_type").agg(F.count_distinct("devid").alias("exact"))
    rows = approx.join(exact, ["day", "dev_type"]).collect()
    errs = [abs(r.devices - r.exact) / r.exact for r in rows]
    assert len(rows) == approx.count()
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_plans_prune_partitions_and_use_no_python(spark):
    base = data_dir("sf0.001")
    plan = jobs.device_period_reports(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan


def test_bucketed_state_merge_shuffles_only_the_day(spark, scratch):
    base = data_dir("odd")
    d = date(2024, 2, 10)
    table = "state_bucketed_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    jobs.create_bucketed_state_table(spark, table, scratch + "/t", buckets=8)
    jobs.seed_bucketed_state(spark, base, d - timedelta(days=2), table)
    jobs.seed_bucketed_state(spark, base, d - timedelta(days=1), table)
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        got = sorted(jobs.advance_bucketed_state(spark, base, d, table).collect())
        again = sorted(jobs.advance_bucketed_state(spark, base, d, table).collect())
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
    launches = dev.launches(jobs.load_table(spark, base, "client_log"))
    assert got == again == sorted(dev.device_state_latest(launches, d).collect())
    assert spark.table(table).where(F.col("day") == d - timedelta(days=2)).count() > 0
    previous = spark.table(table).where(F.col("day") == d - timedelta(days=1))
    merge = dev.advance_device_state(previous, launches, d)
    plan = merge._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    with pytest.raises(FileNotFoundError):
        jobs.advance_bucketed_state(spark, base, d + timedelta(days=5), table)


def test_shifted_weeks_move_mondays_back(spark):
    monday = date(2019, 4, 1)
    log = client_log(spark, [launch("m", monday, "1.0")])
    st = dev.device_state_latest(dev.launches(log), monday)
    run = date(2019, 4, 3)
    plain = dev.period_devices(st, run, "week", "new").first()
    shifted = dev.period_devices(st, run, "week", "new", week_shift=1).first()
    assert plain.stat_date == monday and shifted.stat_date == date(2019, 3, 25)


def test_work_folders_live_under_the_checkpoint_root(spark):
    from prodlytics.session import checkpoint_root, work_path
    root = checkpoint_root(spark)
    assert work_path(spark, "x").startswith(root + "/x-")
    assert spark.sparkContext.getCheckpointDir()


def test_version_changes_follow_upgrades_and_rollbacks(spark):
    mon = date(2024, 1, 1)
    week = [mon + timedelta(days=7 * i) for i in range(5)]
    log = client_log(spark, [
        launch("a", week[0], "9.1"), launch("a", week[1] + timedelta(days=2), "10.0"),
        launch("a", week[1], "9.1"), launch("a", week[2], "10.0"), launch("a", week[3]),
        launch("a", week[4], "9.1"), launch("b", week[0], "9.1")])
    got = sorted((r.week, r.from_version, r.to_version, r.devices)
                 for r in dev.weekly_version_changes(dev.launches(log)).collect())
    # Week 1's greatest version text is "9.1" (text order), so the upgrade shows in week 2.
    assert got == [(week[2], "9.1", "10.0", 1), (week[4], "10.0", "9.1", 1)]


def test_reports_from_a_stored_state_equal_reports_from_the_log(spark, scratch):
    base = data_dir("odd")
    d = date(2024, 3, 31)
    jobs.device_state_backfill(spark, base, d - timedelta(days=1), d, scratch)
    for job in (jobs.installed_base_cumulative, jobs.installed_base_daily,
                jobs.device_period_reports):
        from tests.oracle import spark_rows
        assert spark_rows(job(spark, base, d, state_path=scratch)) == spark_rows(job(spark, base, d))
