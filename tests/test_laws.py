"""Laws that tie jobs to each other, and plan checks."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from prodlytics.operators import devices as dev
from prodlytics.operators import renewal as rn
from prodlytics.plans import devices
from prodlytics.sources.tables import load_table
from tests.oracle import data_dir, spark_rows


def test_cohort_range_equals_union_of_single_days(spark):
    base = data_dir("odd")
    snaps, codes, orders = (load_table(spark, base, t)
                            for t in ("member_snapshots", "code_lookup", "sub_orders"))
    lo, hi = date(2024, 3, 1), date(2024, 3, 6)
    whole = rn.renewal_cohorts(snaps, codes, orders, lo, hi)
    days = None
    for i in range((hi - lo).days + 1):
        d = lo + timedelta(days=i)
        one = rn.renewal_cohorts(snaps, codes, orders, d, d)
        days = one if days is None else days.unionByName(one)
    assert spark_rows(whole) == spark_rows(days)


def test_day_actives_equal_distinct_launching_devices(spark):
    base = data_dir("odd")
    d = date(2024, 3, 31)
    reports = devices.device_period_reports(spark, base, d)
    active = reports.where((F.col("metric") == "active") & (F.col("grain") == "day"))
    launches = dev.launches(load_table(spark, base, "client_log"))
    state = dev.device_state_latest(launches, d)
    expected = (state.where((F.col("last_active") == F.lit(d)) & F.col("app_version").isNotNull())
                .count())
    assert active.agg(F.sum("count")).first()[0] == expected


def test_renewal_plan_prunes_snapshots_and_joins_on_uid(spark):
    base = data_dir("sf0.001")
    snaps, codes, orders = (load_table(spark, base, t)
                            for t in ("member_snapshots", "code_lookup", "sub_orders"))
    df = rn.renewal_cohorts(snaps, codes, orders, date(2024, 2, 1), date(2024, 2, 29))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "GreaterThanOrEqual(snapshot_date,2024-01-25)" in plan
    assert "GreaterThanOrEqual(inputtime," in plan
    assert "PythonUDF" not in plan
