"""Streaming jobs give the batch answer whatever the batch sizes, order and restarts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.plans import result_sql
from prodlytics.sources.tables import load_table
from prodlytics.streaming import jobs, upsert
from prodlytics.streaming.upsert import current_rows, start_upsert, stream_table
from tests.oracle import assert_same, data_dir

CASES = [
    ("client_log", "streaming_device_state"),
    ("client_log", "streaming_active_devices"),
    ("client_log", "streaming_event_time_counts"),
    ("web_log", "streaming_funnel_views"),
    ("web_orders", "streaming_order_outcomes"),
    ("sub_orders", "streaming_sub_order_upsert"),
]


def test_a_feed_read_again_replaces_its_rows(spark, scratch):
    rows = load_table(spark, data_dir("odd"), "sub_orders")
    rows.write.parquet(f"{scratch}/feed/sub_orders.parquet")
    for run in range(2):
        query = start_upsert(
            jobs.sub_order_updates(stream_table(spark, f"{scratch}/feed", "sub_orders")),
            f"{scratch}/state", f"{scratch}/checkpoint-{run}", ["id"])
        query.awaitTermination()
        stored = current_rows(spark, f"{scratch}/state", T.StructType.fromDDL("id long"), ["id"])
        assert stored.count() == rows.select("id").distinct().count()


def test_a_batch_writes_only_its_own_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "LEAST_CHANGES", 1000)
    write = upsert._merge_batch(scratch, ["k"], lambda spark: "feed")
    schema = T.StructType.fromDDL("k long, v long")
    rows = lambda first, last, v: spark.range(first, last).select(F.col("id").alias("k"), F.lit(v).cast("long").alias("v"))
    stored = lambda: {r.k: r.v for r in current_rows(spark, scratch, schema, ["k"]).collect()}
    write(rows(0, 5000, 0), 0)
    for batch in (1, 1, 2):  # one of them twice, as after a stop
        write(rows(100 * batch, 100 * batch + 100, batch), batch)
    written = {f.split(".")[0]: spark.read.parquet(f"{scratch}/{f}").count() for f in upsert.child_folders(spark, scratch)}
    assert written == {"changes=0": 5000, "table=0": 5000, "changes=1": 100, "changes=2": 100}
    want = {k: k // 100 if 100 <= k < 300 else 0 for k in range(5000)}
    assert stored() == want
    write(rows(0, 4000, 3), 3)
    assert spark.read.parquet(f"{scratch}/table=3").count() == 5000
    assert stored() == want | {k: 3 for k in range(4000)}
    upsert._merge_batch(scratch, ["k"], lambda spark: "feed read again")(rows(0, 10, 4), 0)
    assert stored() == want | {k: 4 if k < 10 else 3 for k in range(4000)}


def test_counts_of_batches_add_up_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "LEAST_CHANGES", 30)
    schema, sums = T.StructType.fromDDL("k long, n long"), {"n": F.sum}
    count = lambda rows: rows.groupBy("k").agg(F.count("*").alias("n"))
    batch = lambda keys: spark.range(keys * 10).select((F.col("id") % keys).alias("k"))
    stored = lambda: {r.k: r.n for r in current_rows(spark, scratch, schema, ["k"], sums).collect()}
    write = upsert._merge_batch(scratch, ["k"], lambda spark: "feed", count, sums)
    for number, keys in enumerate([20, 5, 5, 20]):
        write(batch(keys), number)
        write(batch(keys), number)  # repeated, as after a stop
    assert any(f.startswith("table=") for f in upsert.child_folders(spark, scratch))
    assert stored() == {k: 40 if k < 5 else 20 for k in range(20)}
    again = upsert._merge_batch(scratch, ["k"], lambda spark: "feed read again", count, sums)
    for number in range(2):
        again(batch(3), number)
    assert stored() == {k: 20 if k < 3 else 40 if k < 5 else 20 for k in range(20)}


def test_streams_keep_no_state_of_their_own(spark, scratch):
    jobs.streaming_funnel_views(spark, data_dir("sf0.001"), scratch)
    assert "state" not in upsert.child_folders(spark, f"{scratch}/checkpoint")


def test_continuous_run_then_catch_up_share_state(spark, scratch):
    base = data_dir("odd")
    rows = load_table(spark, base, "web_orders")
    feed = f"{scratch}/feed"
    rows.write.parquet(f"{feed}/web_orders.parquet")
    q = jobs.start_stream(spark, feed, "order_outcomes", f"{scratch}/w", processing_time="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    out = jobs.streaming_order_outcomes(spark, feed, f"{scratch}/w")
    assert_same(out, base, result_sql("streaming_order_outcomes"))
