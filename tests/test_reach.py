from datetime import date, timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from prodlytics.operators import reach as rc
from prodlytics.plans import reach as jobs
from tests.oracle import data_dir

S, E = date(2024, 1, 1), date(2024, 3, 31)


def test_estimates_stay_close_to_exact_counts(spark):
    base = data_dir("sf0.1")
    rows = pq.read_table(f"{base}/client_log.parquet", columns=["day", "product", "platform", "devid", "logitem"]).to_pylist()
    seen = {}
    for r in rows:
        if r["logitem"] == "app_launch" and r["devid"] is not None:
            seen.setdefault((f"{r['product']}_{r['platform']}", r["day"]), set()).add(r["devid"])
    types = {t for t, _ in seen}
    exact = {}
    for t in types:
        for n in (7, 28):
            for i in range((E - S).days + 1):
                day = S + timedelta(days=i)
                ids = set().union(*(seen.get((t, day - timedelta(days=k)), ()) for k in range(n)))
                if ids:
                    exact[day, t, n] = len(ids)
    got = {(r.day, r.dev_type, r.window_days): r.devices for r in jobs.rolling_active_devices(spark, base, S, E).collect()}
    assert got.keys() == exact.keys()
    off = sorted(abs(got[k] / exact[k] - 1) for k in exact)
    assert off[-1] <= 0.15 and off[int(0.95 * len(off))] <= 0.05


def test_days_are_added_one_at_a_time(spark, scratch):
    base = data_dir("odd")
    days = [date(2024, 3, d) for d in (1, 2, 3)]
    for day in (*days, days[-1]):
        jobs.add_daily_summary(spark, base, day, scratch)
    stored = spark.read.parquet(scratch)
    got = {r.dev_type: r.devices for r in rc.devices_between(stored, days[0], days[-1]).collect()}
    log = spark.read.parquet(f"{base}/client_log.parquet").where(F.col("day").isin(days))
    launches = log.where("logitem = 'app_launch' and devid is not null")
    exact = launches.groupBy(F.concat("product", F.lit("_"), "platform").alias("t")).agg(F.count_distinct("devid").alias("n"))
    want = {r.t: r.n for r in exact.collect()}
    assert want and got.keys() == want.keys() and all(abs(got[t] - n) <= 0.05 * n for t, n in want.items())
    assert stored.agg(F.max(F.length("summary"))).first()[0] < 10_000
