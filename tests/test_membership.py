from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from prodlytics.operators import membership as mb
from prodlytics.plans import membership as jobs
from tests.oracle import data_dir
from tests.rows import table

A = date(2024, 4, 1)


def at(day: date, hour: int = 4) -> int:
    return int(datetime(day.year, day.month, day.day, hour, tzinfo=timezone.utc).timestamp())


def order(i, uid, day, term="month", **kw):
    return dict(id=i, uid=uid, inputtime=at(day), open_type=term, status="20", pay_type="1", type="2") | kw


def test_opening_types(spark):
    taken = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 5)]
    member = lambda i, uid, day, tier: dict(id=i, uid=uid, snapshot_date=day, vip_type=tier, endtime=i)
    snapshots = table(spark, "member_snapshots", [
        member(1, 1, taken[0], "1"), member(1, 1, taken[1], "2"), member(1, 1, taken[1], "2"), member(9, 1, taken[2], "3"),
        member(2, 1, taken[2], "4"), member(3, 2, taken[0], "2")])
    one = at(taken[1], 1)  # the second of a snapshot
    orders = table(spark, "sub_orders", [order(i, uid, A, type=t, inputtime=s) for i, uid, t, s in [
        (1, 1, "2", one), (2, 1, "2", one + 1), (3, 1, "3", one + 1), (4, 1, "4", at(date(2024, 1, 4))), (5, 1, "3", at(A)),
        (6, 2, "2", at(A)), (7, 1, "2", at(taken[0], 0)), (8, 3, "2", at(A)), (1, 1, "2", one)]])
    got = {r.id: (r.member_type, r.member_until, r.opening_type) for r in mb.opening_types(orders, snapshots).collect()}
    assert got == {1: ("1", 1, "1"), 2: ("2", 1, "2"), 3: ("2", 1, "3"), 4: ("2", 1, "3"), 5: ("3", 9, "2"),
                   6: (None, None, None), 7: (None, None, None), 8: (None, None, None)}


def stay_by_days(bought: dict[date, int], before: date) -> tuple[int, bool]:
    """Walk through the days of one member's stay."""
    paid = {d + timedelta(days=i) for d, n in bought.items() for i in range(n)}
    start = day = min(bought)
    while day in paid or any(day + timedelta(days=i) in bought for i in range(8)):
        day += timedelta(days=1)
    return (min(day, before) - start).days, day + timedelta(days=7) < before


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_stays_and_curves_day_by_day(spark, dataset):
    base = data_dir(dataset)
    members, first = defaultdict(dict), {}
    columns = ["id", "uid", "inputtime", "open_type", "status", "pay_type"]
    for r in pq.read_table(f"{base}/sub_orders.parquet", columns=columns).to_pylist():
        day = (datetime(1970, 1, 1) + timedelta(seconds=r["inputtime"] + 8 * 3600)).date()
        if r["status"] == "20" and r["pay_type"] == "1" and day < A:
            paid = {"month": 30, "year": 365}.get(r["open_type"], 1)
            members[r["uid"]][day] = max(paid, members[r["uid"]].get(day, 0))
            key = (r["inputtime"], r["id"], r["open_type"])
            first[r["uid"]] = min(first.get(r["uid"], key), key)
    stays = defaultdict(list)
    for uid, bought in members.items():
        stays[first[uid][2]].append(stay_by_days(bought, A))
    want = set()
    for term, all_of in stays.items():
        share = 1.0
        for n in sorted({n for n, _ in all_of}):
            risk, left = sum(k >= n for k, _ in all_of), sum(k == n and gone for k, gone in all_of)
            share *= 1 - left / risk
            want.add((term, n, risk, left, round(share, 9)))
    got = jobs.membership_survival(spark, base).collect()
    assert {(*tuple(r)[:4], round(r.survival, 9)) for r in got} == want and len(got) == len(want)


def test_survival_by_hand(spark):
    """Stays of 1, 3, 3+, 5 and 6+ days; a plus is a member who may still be there."""
    stays = spark.createDataFrame([(i, "day", n, gone) for i, (n, gone) in enumerate(
        [(1, True), (3, True), (3, False), (5, True), (6, False)])], "uid long, first_term string, days int, has_left boolean")
    curves = mb.survival_curves(stays)
    got = [(r.days, r.at_risk, r.left_then, round(r.survival, 6)) for r in curves.orderBy("days").collect()]
    assert got == [(1, 5, 1, 0.8), (3, 4, 1, 0.6), (5, 2, 1, 0.3), (6, 1, 0, 0.3)]
    assert mb.median_stay(curves).first().days == 5
