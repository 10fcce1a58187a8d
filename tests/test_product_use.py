import random
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from prodlytics.operators.paths import common_paths
from prodlytics.plans import product_use as jobs
from tests.oracle import data_dir
from tests.rows import client_log

NOON = datetime(2024, 2, 1, 12, tzinfo=timezone.utc)


def paths_by_hand(rows, share):
    sequences = {}
    for r in rows:
        if r["logtype"] in ("screen", "export") and None not in (r["devid"], r["logitem"], r["log_time"]) and r["devid"] != "0" * 32:
            key = r["product"], r["platform"], r["devid"], r["log_time"].date()
            sequences.setdefault(key, set()).add((r["log_time"], r["logitem"]))
    held = {}
    for events in sequences.values():
        items = [item for _, item in sorted(events)]
        for path in {p for n in (2, 3) for p in combinations(items, n)}:
            held[path] = held.get(path, 0) + 1
    return {(p[0], p[1], p[2] if len(p) > 2 else None, n, round(n / len(sequences), 9))
            for p, n in held.items() if n * 10**9 >= round(share * 10**9) * len(sequences)}


def found(df):
    rows = [(*tuple(r)[:4], round(r.share, 9)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("share", [0.001, 0.05, 0.25])
def test_paths_of_made_up_sessions(spark, share):
    rng = random.Random(8)
    rows = [dict(devid=f"{rng.randrange(40):032}", logtype=rng.choice(["screen", "export", "base"]), params=None,
                 logitem=rng.choice(["crop", "Crop", "text ", "trim", "é", None]), product="editor", platform="win",
                 day=NOON.date(), log_time=NOON + timedelta(seconds=rng.randrange(40))) for _ in range(400)]
    want = paths_by_hand(rows, share)
    assert want and found(common_paths(client_log(spark, rows), share)) == want
    assert common_paths(client_log(spark, []), share).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_paths_of_the_whole_log(spark, dataset):
    base = data_dir(dataset)
    columns = ["product", "platform", "devid", "log_time", "logtype", "logitem"]
    want = paths_by_hand(pq.read_table(f"{base}/client_log.parquet", columns=columns).to_pylist(), 0.001)
    assert found(jobs.common_feature_paths(spark, base)) == want
