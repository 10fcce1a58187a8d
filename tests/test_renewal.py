from datetime import date, datetime, timedelta, timezone

from prodlytics.operators import renewal as rn
from prodlytics.sources.tables import SCHEMAS

E = date(2019, 1, 11)


def epoch_local(d, hour=12):
    """Epoch seconds of ``hour`` o'clock on local (UTC+8) day ``d``."""
    return int(datetime(d.year, d.month, d.day, hour, tzinfo=timezone(timedelta(hours=8)))
               .timestamp())


def members(spark, uids, snapshot=E - timedelta(days=7), vip="2", pay_mode="month"):
    rows = [(i, u, vip, epoch_local(E), "1", None, None, 1, 0, 0, pay_mode, snapshot)
            for i, u in enumerate(uids)]
    return spark.createDataFrame(rows, SCHEMAS["member_snapshots"])


def orders(spark, rows):
    out = [(i, u, None, t, None, None, None, None, str(i), term, "20", "1",
            epoch_local(d), 0, None) for i, (u, d, t, term) in enumerate(rows)]
    return spark.createDataFrame(out, SCHEMAS["sub_orders"])


def codes(spark):
    return spark.createDataFrame([("channel", 1, "web", None)], SCHEMAS["code_lookup"])


def test_seven_day_window_edges(spark):
    m = members(spark, [1, 2, 3, 4])
    o = orders(spark, [(1, date(2019, 1, 3), "2", "month"), (2, date(2019, 1, 4), "2", "month"),
                       (3, date(2019, 1, 18), "3", "year"), (4, date(2019, 1, 19), "2", "month")])
    rows = rn.renewal_cohorts(m, codes(spark), o, E, E).collect()
    assert sum(r.expire_user for r in rows) == 4 and sum(r.renew_user for r in rows) == 2


def test_fan_out_and_per_member(spark):
    m = members(spark, [1, 2])
    o = orders(spark, [(1, date(2019, 1, 9), "2", "month"), (1, date(2019, 1, 10), "3", "year")])
    rows = rn.renewal_cohorts(m, codes(spark), o, E, E).collect()
    assert (sum(r.expire_user for r in rows), sum(r.renew_user for r in rows)) == (3, 2)
    per = rn.renewal_cohorts_per_member(m, codes(spark), o, E, E).collect()
    assert (sum(r.expire_user for r in per), sum(r.renew_user for r in per)) == (2, 1)
    renewed = [r for r in per if r.renew_user]
    assert renewed[0].renew_user_level == "premium"


def test_same_plan_rates(spark):
    m = members(spark, [1, 2, 3, 4])
    o = orders(spark, [(1, E, "2", "month"), (2, E, "3", "month")])
    cohorts = rn.renewal_cohorts(m, codes(spark), o, E, E)
    r = rn.same_plan_rates(cohorts, "day", "monthly").first()
    assert (r.total_renew_user, r.total_rate, r.same_plan_rate) == (1, 0.5, 0.25)
    r = rn.renewal_rates(cohorts, "month", "monthly").first()
    assert (r.stat_month, r.total_renew_user, r.premium_renew_rate) == ("2019-01", 2, 0.5)
    mix = {(x.renew_time_type, x.renew_user_level): x.renew_user
           for x in rn.renewal_mix(cohorts, "day", E, "monthly").collect()}
    assert mix == {(None, None): 0, ("monthly", "premium"): 1, ("monthly", "vip"): 1}


def test_free_members_missing_pay_mode_and_no_channel_drop_out(spark):
    m = (members(spark, [1], vip="1").unionByName(members(spark, [2], pay_mode="null"))
         .unionByName(members(spark, [3], pay_mode=None)))
    assert rn.renewal_cohorts(m, codes(spark), orders(spark, []), E, E).count() == 0
    m = members(spark, [4])
    nochan = spark.createDataFrame([("channel", 9, "x", None)], SCHEMAS["code_lookup"])
    assert rn.renewal_cohorts(m, nochan, orders(spark, []), E, E).count() == 0
