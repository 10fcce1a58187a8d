from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from prodlytics.operators.identity import account_groups, group_sizes
from prodlytics.plans import identity as jobs
from tests.oracle import data_dir


def grouped(links, most=50):
    """Groups of ``(kind, id, account)`` by following links one at a time."""
    accounts = {}
    for kind, i, account in links:
        accounts.setdefault((kind, i), set()).add(account)
    nodes = {k: {("account", a) for a in v} for k, v in accounts.items() if len(v) <= most}
    near = {k: set(v) for k, v in nodes.items()}
    for k, v in nodes.items():
        for a in v:
            near.setdefault(a, set()).add(k)
    out, todo = {}, set(near)
    while todo:
        group, edge = set(), [next(iter(todo))]
        while edge:
            n = edge.pop()
            if n not in group:
                group.add(n)
                edge += near[n]
        todo -= group
        name = min(i for kind, i in group if kind == "account")
        out |= {n: name for n in group}
    return {(kind, i, g) for (kind, i), g in out.items()}


def test_chains_hubs_and_equal_texts(spark):
    links = [("device", f"d{i:03}", f"{a}") for i in range(120) for a in (i, i + 1)]  # one long chain
    links += [("device", "hub", str(1000 + i)) for i in range(51)]  # one account too many
    links += [("cookie", "busy", str(1000 + i)) for i in range(50)]
    links += [("cookie", "d000", "9000"), ("device", "9000", "9001"), ("device", "alone", "x")]
    links += [("device", "hub2", str(5000 + i)) for i in range(51)]  # accounts without another link
    out = account_groups(spark.createDataFrame(links, "kind string, id string, account string"))
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(set(got)) and set(got) == grouped(links)
    assert not any(i.startswith("hub") for _, i, _ in got)
    sizes = {tuple(r) for r in group_sizes(out).collect()}
    assert (121, 120, 0, 1) in sizes and (50, 0, 1, 1) in sizes


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_whole_logs(spark, dataset):
    base = data_dir(dataset)
    links = set()
    for kind, table in (("device", "client_log"), ("cookie", "web_log")):
        rows = pq.read_table(f"{base}/{table}.parquet", columns=["devid", "wsid"]).to_pylist()
        links |= {(kind, r["devid"], r["wsid"]) for r in rows if r["devid"] and r["wsid"]}
    got = [tuple(r) for r in jobs.account_device_groups(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == grouped(links)


def test_advancing_equals_a_full_build(spark, scratch):
    base, d = data_dir("odd"), date(2024, 3, 20)
    jobs.account_device_groups(spark, base, d - timedelta(days=3), scratch)
    step = jobs.advance_account_groups(spark, base, d, d - timedelta(days=3), scratch)
    assert sorted(step.collect()) == sorted(jobs.account_device_groups(spark, base, d).collect())
    with pytest.raises(ValueError):
        jobs.advance_account_groups(spark, base, d, d, scratch)
