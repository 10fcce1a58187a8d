from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from prodlytics.plans import result_sql
from prodlytics.sources.tables import load_table
from prodlytics.streaming import sessions
from tests.oracle import assert_same, data_dir
from tests.rows import client_log

DAY = date(2024, 2, 10)


def test_batches_and_stops_change_nothing(spark, scratch, monkeypatch):
    base = data_dir("odd")
    log = load_table(spark, base, "client_log")
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    half = F.pmod(F.xxhash64("log_time", "devid"), F.lit(2))

    def arrive(first, last, part=None):
        """The days' rows in another order, or one half of them."""
        rows = log.where(F.col("day").between(first, last))
        rows = rows if part is None else rows.where(half == part)
        rows.repartition(1, "logitem").write.mode("append").parquet(f"{feed}/client_log.parquet")

    run = lambda: sessions.streaming_client_sessions(spark, feed, work, max_files_per_trigger=1)
    arrive("2023-01-01", "2024-01-30")
    run()
    arrive("2024-01-31", "2024-01-31", 0)
    arrive("2024-01-31", "2024-01-31", 1)
    arrive("2024-02-01", "2024-02-10")
    calls, real = [], sessions.session_events

    def once_stopped(batch):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(batch)
    with monkeypatch.context() as m:
        m.setattr(sessions, "session_events", once_stopped)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    arrive("2024-02-11", "2024-12-31")
    assert_same(run(), base, result_sql("streaming_client_sessions"))
    state = spark.read.parquet(f"{work}/sessions")
    last = state.agg(F.max("batch")).first()[0]
    still_open = state.where((F.col("batch") == last) & ~F.col("final"))
    earliest = log.agg(F.max("day")).first()[0] - timedelta(days=8)
    assert still_open.where(F.col("session_end") < F.lit(earliest)).count() == 0


def test_a_batch_written_twice_counts_once(spark, scratch):
    log = load_table(spark, data_dir("odd"), "client_log")
    write = sessions._take_in(scratch)
    write(log.where("day <= '2024-02-01'"), 0)
    for _ in range(2):
        write(log.where("day > '2024-02-01'"), 1)
    assert_same(sessions.current_sessions(spark, scratch), data_dir("odd"), result_sql("streaming_client_sessions"))


def test_late_event_joins_two_sessions(spark, scratch):
    at = lambda minutes: datetime(2024, 2, 10, tzinfo=timezone.utc) + timedelta(minutes=minutes)
    rows = lambda *minutes: client_log(spark, [dict(devid="d", day=DAY, log_time=at(m), params=None) for m in minutes])
    write = sessions._take_in(scratch)
    found = lambda: sorted((r.session_start.astimezone(timezone.utc), r.session_end.astimezone(timezone.utc), r.events)
                           for r in sessions.current_sessions(spark, scratch).collect())
    write(rows(0, 30, 61, 61), 0)
    assert found() == [(at(0), at(30), 2), (at(61), at(61), 2)]
    write(rows(45), 1)
    assert found() == [(at(0), at(61), 5)]
    write(rows(200).limit(0), 2)
    assert found() == [(at(0), at(61), 5)]
    assert sessions.current_sessions(spark, f"{scratch}/none").collect() == []


def test_events_are_exchanged_and_sorted_once(spark):
    log = load_table(spark, data_dir("odd"), "client_log")
    plan = sessions.merged_sessions(sessions.session_events(log))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    assert "Aggregate" not in plan
