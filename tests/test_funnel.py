from datetime import date

from prodlytics.operators import funnel as fn
from prodlytics.sources.tables import SCHEMAS

D = date(2019, 3, 25)
T = 1553472000  # 2019-03-25 00:00 UTC


def web(spark, rows):
    return spark.createDataFrame([(v, None, c, u, "main", D) for v, c, u in rows],
                                 SCHEMAS["web_log"])


def orders(spark, rows):
    return spark.createDataFrame([(o, s, "2", fs, 91, T + 60) for o, s, fs in rows],
                                 SCHEMAS["web_orders"])


def test_worked_funnel(spark):
    w = web(spark, [("a", 10701, "https://www.x/plan.html"), ("a", 10701, "https://www.x/plan.html"),
                    ("b", 10701, "https://www.x/plan.html"), (None, 10701, "https://www.x/plan.html"),
                    ("c", 10701, "https://www.x/plan.html?x=1"),
                    ("a", 10701, "https://www.x/pay/checkout.html")])
    o = orders(spark, [("1", "20", "24"), ("2", "10", "24"), ("3", "40", "24"), ("4", "1", "24"),
                       ("5", "99", "24")])
    r = fn.funnel(w, o, fn.SiteCodeRules(), D, D, "day", "p").first()
    assert (r.plan_num, r.plan_user_num, r.checkout_num, r.checkout_user_num) == (3, 2, 1, 1)
    assert (r.generate_num, r.succeed_num, r.failed_num, r.unpaid_num) == (5, 2, 1, 1)
    assert (r.pay_succeed_rate, r.pay_convert_rate) == (0.6667, 0.4)


def test_sites_without_orders_vanish_and_zero_divisors_give_null(spark):
    w = web(spark, [("a", 10701, "/plan.html"), ("b", 10702, "/plan.html")])
    o = orders(spark, [("1", "1", "24")])
    rows = fn.funnel(w, o, fn.SiteCodeRules(), D, D, "day", "p").collect()
    assert len(rows) == 1 and rows[0].site_type == "www"
    assert rows[0].pay_succeed_rate is None and rows[0].pay_convert_rate == 0.0


def test_rounding_ties_go_up(spark):
    df = spark.createDataFrame([(57, 800), (1, 8), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(fn.half_up_ratio(df.a, df.b, 4)).collect()]
    assert got == [0.0713, 0.125, None]


def test_url_rules_pick_first_prefix(spark):
    w = web(spark, [("a", None, "https://de.vidforge.example/plan.html"),
                    ("b", None, "https://xx.vidforge.example/plan.html?y"),
                    ("c", None, "https://www.vidforge.example/Checkout.html")])
    o = spark.createDataFrame([("1", "20", "1", "2", 91, T), ("2", "20", "1", "8", 91, T),
                               ("3", "20", "1", "9", 91, T)], SCHEMAS["web_orders"])
    rows = {r.site_type: r for r in fn.funnel(w, o, fn.UrlRules(), D, D, "day", "p").collect()}
    assert set(rows) == {"de", "other"}
    assert rows["other"].plan_num == 1 and rows["other"].checkout_num == 0
