from datetime import date, datetime, timezone

from prodlytics.operators import cleaning as cl
from prodlytics.plans import cleaning as jobs
from tests.oracle import data_dir
from tests.rows import client_log

D = date(2024, 3, 10)


def at(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_copies_late_rows_and_unusable_rows(spark):
    log = client_log(spark, [
        dict(devid="a", day=D, params={"x": "1", "app_version": "2"}),
        dict(devid="a", day=D, params={"app_version": "2", "x": "1"}),  # a copy
        dict(devid="a", day=D, params={"app_version": "2"}),
        dict(devid="a", day=D, params=None),
        dict(devid="b", day=D, log_time=at(2024, 2, 9, 0, 0)),  # 30 days late
        dict(devid="c", day=D, log_time=at(2024, 2, 8, 23, 59, 59)),
        dict(devid="d", day=D, log_time=at(2024, 3, 11, 0, 0)),
        dict(devid="e", day=D, log_time=None),
        dict(devid="", wsid="7", day=D),
        dict(devid="", wsid=None, day=D), dict(devid="", wsid=None, day=D), dict(devid=None, wsid="", day=D)])
    clean = cl.clean_events(log).collect()
    assert all(r.arrival_day == D for r in clean)
    assert sorted((r.devid, r.event_day.isoformat()) for r in clean) == [
        ("", "2024-03-10"), ("a", "2024-03-10"), ("a", "2024-03-10"), ("a", "2024-03-10"), ("b", "2024-02-09"),
        ("c", "2024-03-10"), ("d", "2024-03-10"), ("e", "2024-03-10")]
    assert cl.unusable_events(log).count() == 2


def test_days_added_one_at_a_time_equal_a_full_build(spark, scratch):
    base = data_dir("odd")
    jobs.client_log_cleaning(spark, base, f"{scratch}/all", f"{scratch}/all_unusable")
    days = [r[0] for r in spark.read.parquet(f"{base}/client_log.parquet").select("day").distinct().sort("day").collect()][-4:]
    for day in (*days, days[1]):
        jobs.add_arrival_day(spark, base, day, f"{scratch}/clean", f"{scratch}/unusable")
    rows = lambda df: sorted(map(str, df.where(df.arrival_day.isin(days)).select(*sorted(df.columns)).collect()))
    full, added = (jobs.read_clean_log(spark, f"{scratch}/{p}") for p in ("all", "clean"))
    assert rows(full) and rows(full) == rows(added)
    full, added = (spark.read.parquet(f"{scratch}/{p}") for p in ("all_unusable", "unusable"))
    assert rows(full) == rows(added)


def test_a_day_that_lost_its_late_rows_leaves_none_behind(spark, scratch):
    for late in (at(2024, 3, 1), at(2024, 3, 9)):
        base = f"{scratch}/raw{late.day}"
        client_log(spark, [dict(devid="a", day=D, log_time=late)]).write.parquet(f"{base}/client_log.parquet")
        jobs.add_arrival_day(spark, base, D, f"{scratch}/clean", f"{scratch}/unusable")
    assert [r.event_day for r in jobs.read_clean_log(spark, f"{scratch}/clean").collect()] == [date(2024, 3, 9)]


def test_empty_log(spark, scratch):
    client_log(spark, []).write.parquet(f"{scratch}/client_log.parquet")
    assert jobs.client_log_cleaning(spark, scratch).collect() == []
