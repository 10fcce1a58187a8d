from datetime import date, timedelta

from prodlytics.plans import cli
from prodlytics.plans import devices as jobs
from tests.oracle import data_dir


def test_daily_state_step_from_the_command_line(spark, scratch):
    base = data_dir("sf0.001")
    d = date(2024, 3, 31)
    jobs.device_state_backfill(spark, base, d - timedelta(days=1), d - timedelta(days=1), scratch)
    out = f"{scratch}-out"
    cli.main(["device-state", "--base-dir", base, "--run-date", d.isoformat(),
              "--state-path", scratch, "--out", out])
    got = spark.read.parquet(out)
    want = jobs.read_state(spark, scratch, d)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    assert got.count() > 0


def test_weekly_report_from_the_command_line(spark, scratch):
    base = data_dir("sf0.001")
    cli.main(["device-report", "--base-dir", base, "--run-date", "2024-03-31",
              "--period", "week", "--out", scratch + "/week"])
    rows = spark.read.parquet(scratch + "/week").collect()
    assert rows and {r.grain for r in rows} == {"week"}


def test_scheduled_daily_run(spark, scratch):
    base = data_dir("odd")
    d = date(2024, 3, 4)
    state = scratch + "/state"
    jobs.device_state_backfill(spark, base, d - timedelta(days=1), d - timedelta(days=1), state)
    cli.main(["device-daily", "--base-dir", base, "--run-date", d.isoformat(),
              "--state-path", state, "--period", "week", "--out", scratch + "/serving"])
    served = spark.read.parquet(scratch + "/serving")
    want = jobs.device_period_reports(spark, base, d).where("grain in ('day', 'week')")
    assert sorted(map(str, served.select(*want.columns).collect())) == sorted(
        map(str, want.collect()))


def test_quality_report_for_one_day(spark, scratch):
    from prodlytics.plans import quality
    base = data_dir("odd")
    cli.main(["quality-report", "--base-dir", base, "--run-date", "2024-02-29",
              "--out", scratch + "/q"])
    got = spark.read.parquet(scratch + "/q").collect()
    whole = quality.client_log_quality_report(spark, base).where("day = date'2024-02-29'")
    assert len(got) == 1 and sorted(got) == sorted(whole.collect())


def test_both_funnels_share_one_serving_table(spark, scratch):
    for job, product in (("funnel", "editor"), ("url-funnel", "other-shop")):
        cli.main([job, "--base-dir", data_dir("odd"), "--run-date", "2024-03-04", "--period",
                  "month_to_date", "--product", product, "--state-path", scratch + "/funnel",
                  "--serving-path", scratch + "/serving"])
    stored = spark.read.parquet(scratch + "/funnel")
    assert {r["product"] for r in stored.select("product").distinct().collect()} == {"editor", "other-shop"}
    assert spark.read.parquet(scratch + "/serving").count() == stored.count()


def test_label_table_from_the_command_line(spark, scratch):
    cli.main(["label-table", "--base-dir", data_dir("odd"), "--run-date", "2024-03-04",
              "--out", scratch + "/labels"])
    assert len(spark.read.parquet(scratch + "/labels").columns) == 24


def test_renewal_chain_from_the_command_line(spark, scratch):
    base, d = data_dir("odd"), date(2024, 3, 4)
    (spark.read.parquet(f"{base}/member_snapshots.parquet").where(f"snapshot_date = date'{d}'")
     .drop("snapshot_date").write.parquet(scratch + "/members"))
    cli.main(["renewal-chain", "--base-dir", base, "--run-date", d.isoformat(),
              "--members", scratch + "/members", "--state-path", scratch + "/chain"])
    taken = spark.read.parquet(scratch + "/chain/snapshots").select("snapshot_date").distinct()
    assert [r[0] for r in taken.collect()] == [d]


def test_one_day_of_the_clean_log_from_the_command_line(spark, scratch):
    cli.main(["clean-log", "--base-dir", data_dir("odd"), "--run-date", "2024-03-04",
              "--state-path", scratch + "/log", "--out", scratch + "/day"])
    day = spark.read.parquet(scratch + "/day")
    assert day.count() > 0 and {r[0] for r in day.select("arrival_day").distinct().collect()} == {date(2024, 3, 4)}
