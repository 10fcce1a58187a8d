import math

from pyspark.sql import functions as F

from prodlytics.operators.quality import client_log_quality, duration_quantiles
from tests.oracle import data_dir


def test_quantiles_within_rank_tolerance(spark):
    from prodlytics.sources.tables import load_table
    for name in ("sf0.01", "odd"):
        usage = load_table(spark, data_dir(name), "usage_stats")
        got = duration_quantiles(usage).collect()
        values = (usage.where(F.col("last_1m_duration").isNotNull())
                  .groupBy("day", "platform").agg(F.collect_list("last_1m_duration").alias("v"))
                  .collect())
        by = {(r.day, r.platform): sorted(r.v) for r in values}
        assert len(got) == len(by)
        for r in got:
            vs = by[(r.day, r.platform)]
            n = len(vs)
            assert r.n == n
            for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                k = max(math.ceil(q * n), 1)
                lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
                assert lo - 0.01 * n <= k <= hi + 0.01 * n


def test_whole_log_rows_are_exchanged_before_they_are_counted(spark):
    from prodlytics.sources.tables import load_table
    report = client_log_quality(load_table(spark, data_dir("odd"), "client_log"))
    plan = report._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if "Exchange hashpartitioning" in line and "params_kv" in line]
    assert len(below) == 1 and "Aggregate" not in below[0]
