"""Purchase funnel: plan-page views, checkout views and order outcomes per shop site.

Steps are counted independently (no ordering or sessions). Each side is
reduced in two aggregations -- first to one row per (site, visitor) or
(site, order number), then per site -- instead of several distinct counts in
one aggregate, which Spark would evaluate by multiplying rows. The first step
also collapses a hot visitor id (a crawler cookie) map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlytics.functions.codes import FAILED, SITES, SUCCEEDED, UNPAID, site_from_code
from prodlytics.functions.timecols import epoch_bounds, epoch_day

FUNNEL_COLUMNS = ["stat_date", "show_date", "date_type", "product", "site_type", "plan_num",
                  "plan_user_num", "checkout_num", "checkout_user_num", "generate_num",
                  "succeed_num", "failed_num", "unpaid_num", "pay_succeed_rate",
                  "pay_convert_rate"]
SERVING_COLUMNS = [c for c in FUNNEL_COLUMNS if c != "date_type"]
MEASURES = FUNNEL_COLUMNS[5:]


@dataclass(frozen=True)
class SiteCodeRules:
    """Sites identified by codes: web ``cid`` and order ``from_site`` (new checkout flow)."""
    first_cid: int = 10701
    first_from_site: int = 24
    plan_suffix: str = "plan.html"
    checkout_contains: str = "/pay/checkout.html"
    order_origin: str = "2"

    def web_site(self) -> Column:
        return site_from_code(F.col("cid"), self.first_cid)

    def is_plan(self) -> Column:
        return F.col("url").endswith(self.plan_suffix)

    def is_checkout(self) -> Column:
        return F.col("url").contains(self.checkout_contains)

    def orders(self, orders: DataFrame) -> DataFrame:
        site = site_from_code(F.col("from_site").try_cast("int"), self.first_from_site)
        codes = [str(self.first_from_site + i) for i in range(len(SITES))]
        return (orders.where((F.col("origin") == self.order_origin)
                             & F.col("from_site").isin(codes))
                .withColumn("site_type", site))


@dataclass(frozen=True)
class UrlRules:
    """Sites found from URL prefixes across all web logs; old checkout flows for orders."""
    domain: str = "vidforge.example"
    subdomains: tuple[str, ...] = SITES
    default_site: str = "other"
    plan_suffix: str = "plan.html"
    plan_contains: str = "plan.html?"
    checkout_contains: str = "checkout.html"
    excluded_origin: str = "2"
    order_version: int = 91
    order_sites: tuple[str, ...] = ("1", "2", "3", "4", "5", "6", "7", "8")

    def web_site(self) -> Column:
        expr = None
        for sub in self.subdomains:
            cond = F.col("url").startswith(f"https://{sub}.{self.domain}/")
            expr = F.when(cond, F.lit(sub)) if expr is None else expr.when(cond, F.lit(sub))
        return expr.otherwise(F.lit(self.default_site))

    def is_plan(self) -> Column:
        return F.col("url").endswith(self.plan_suffix) | F.col("url").contains(self.plan_contains)

    def is_checkout(self) -> Column:
        return F.col("url").contains(self.checkout_contains)

    def orders(self, orders: DataFrame) -> DataFrame:
        site = site_from_code(F.col("from_site").try_cast("int"), 1, self.default_site)
        return (orders.where((F.col("origin") != self.excluded_origin)
                             & F.col("from_site").isin(list(self.order_sites))
                             & (F.col("ver") == self.order_version))
                .withColumn("site_type", site))


def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals in exact integer arithmetic;
    NULL when ``den`` is 0. Both must be non-negative counts."""
    scale = 10 ** places
    num_l, den_l = num.cast("long"), den.cast("long")
    quot = F.lit(2 * scale) * num_l + den_l
    den2 = F.lit(2) * den_l
    whole = F.when(den_l == 0, F.lit(None)).otherwise((quot - F.pmod(quot, den2)) / den2)
    return (whole / F.lit(scale)).cast("double")


def web_steps(web: DataFrame, keys: list[str], site: Column, is_plan: Column,
              is_checkout: Column, visitor: str = "devid") -> DataFrame:
    """Views and distinct visitors of the plan and checkout steps per ``keys`` + site.

    Rows matching neither step are dropped first; a NULL visitor counts in
    neither measure. One URL may count in both steps.
    """
    rows = (web.select(*keys, site.alias("site_type"), is_plan.alias("p"),
                       is_checkout.alias("c"), F.col(visitor).alias("v"))
            .where(F.col("site_type").isNotNull() & (F.col("p") | F.col("c"))))
    per_visitor = rows.groupBy(*keys, "site_type", "v").agg(
        F.count(F.when(F.col("p"), 1)).alias("pn"), F.count(F.when(F.col("c"), 1)).alias("cn"))
    known = F.col("v").isNotNull()
    return per_visitor.groupBy(*keys, "site_type").agg(
        F.coalesce(F.sum(F.when(known, F.col("pn"))), F.lit(0)).cast("long").alias("plan_num"),
        F.count(F.when(known & (F.col("pn") > 0), 1)).alias("plan_user_num"),
        F.coalesce(F.sum(F.when(known, F.col("cn"))), F.lit(0)).cast("long").alias("checkout_num"),
        F.count(F.when(known & (F.col("cn") > 0), 1)).alias("checkout_user_num"))


def order_outcomes(orders: DataFrame, keys: list[str], count_rows: bool = False) -> DataFrame:
    """Distinct order numbers per ``keys`` + site: all, succeeded, failed and unpaid.

    With ``count_rows`` the ``generate_num`` measure counts order rows instead.
    """
    st = F.col("status")
    per_order = orders.groupBy(*keys, "site_type", "order_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(st.isin(list(SUCCEEDED))).alias("s"),
        F.max(st.isin(list(FAILED))).alias("f"),
        F.max(st.isin(list(UNPAID))).alias("u"))
    generate = F.sum("n") if count_rows else F.count(F.col("order_no"))
    return per_order.groupBy(*keys, "site_type").agg(
        generate.cast("long").alias("generate_num"),
        F.count(F.when(F.col("s") & F.col("order_no").isNotNull(), 1)).alias("succeed_num"),
        F.count(F.when(F.col("f") & F.col("order_no").isNotNull(), 1)).alias("failed_num"),
        F.count(F.when(F.col("u") & F.col("order_no").isNotNull(), 1)).alias("unpaid_num"))


def with_rates(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "pay_succeed_rate", half_up_ratio(F.col("succeed_num"),
                                          F.col("succeed_num") + F.col("failed_num"), 4)
    ).withColumn("pay_convert_rate", half_up_ratio(F.col("succeed_num"), F.col("generate_num"), 4))


def funnel(web: DataFrame, orders: DataFrame, rules, start, end, grain: str,
           product: str) -> DataFrame:
    """Funnel of one period ``start..end`` (both included), one row per site with both
    web step rows and orders."""
    return funnel_periods(web, orders, rules, [(grain, start, end)], product)


def _periods_of(day: Column, periods) -> Column:
    """Array of the (grain, start, end) periods that contain ``day``."""
    return F.filter(
        F.array(*[F.struct(F.lit(g).alias("date_type"), F.lit(s).alias("stat_date"),
                           F.lit(e).alias("end_date")) for g, s, e in periods]),
        lambda p: day.between(p["stat_date"], p["end_date"]))


def funnel_periods(web: DataFrame, orders: DataFrame, rules, periods, product: str) -> DataFrame:
    """Funnels of several periods ``[(grain, start, end), ...]`` in one pass.

    Each row is tagged with every period containing it (a day row belongs to
    the day, the trailing week and the month to date at once), so the web log
    and the orders are each scanned and aggregated once for all periods.
    """
    lo_day = min(s for _, s, _ in periods)
    hi_day = max(e for _, _, e in periods)
    w = (web.where(F.col("day").between(F.lit(lo_day), F.lit(hi_day)))
         .withColumn("period", F.explode(_periods_of(F.col("day"), periods))))
    keys = ["period"]
    steps = web_steps(w, keys, rules.web_site(), rules.is_plan(), rules.is_checkout())
    lo, hi = epoch_bounds(lo_day, hi_day)
    o = (rules.orders(orders).where(F.col("inputtime").between(lo, hi - 1))
         .withColumn("period", F.explode(_periods_of(epoch_day("inputtime"), periods))))
    outcomes = order_outcomes(o, keys)
    out = with_rates(steps.join(outcomes, ["period", "site_type"]))
    start, end = F.col("period.stat_date"), F.col("period.end_date")
    show = F.when(F.col("period.date_type") == "day", start.cast("string")).otherwise(
        F.concat(start.cast("string"), F.lit("~"), end.cast("string")))
    return out.select(start.alias("stat_date"), show.alias("show_date"),
                      F.col("period.date_type").alias("date_type"),
                      F.lit(product).alias("product"), "site_type", *MEASURES)


def daily_funnel(web: DataFrame, orders: DataFrame, rules: SiteCodeRules, product: str,
                 start=None, end=None) -> DataFrame:
    """Funnel per day and site: signed-in users as visitors, order rows as generated orders,
    plus checkout views per visitor."""
    w = web
    o = rules.orders(orders).withColumn("day", epoch_day("inputtime"))
    if start is not None:
        w = w.where(F.col("day") >= F.lit(start))
        o = o.where(F.col("inputtime") >= F.lit(epoch_bounds(start, start)[0]))
    if end is not None:
        w = w.where(F.col("day") <= F.lit(end))
        o = o.where(F.col("inputtime") < F.lit(epoch_bounds(end, end)[1]))
    steps = web_steps(w, ["day"], rules.web_site(), rules.is_plan(), rules.is_checkout(),
                      visitor="wsid")
    outcomes = order_outcomes(o, ["day"], count_rows=True)
    out = with_rates(steps.join(outcomes, ["day", "site_type"]))
    return out.select(
        F.lit(product).alias("product"), "day", "site_type", *MEASURES,
        half_up_ratio(F.col("checkout_num"), F.col("checkout_user_num"), 2)
        .alias("checkouts_per_visitor"))


def approx_site_visitors(web: DataFrame, first_cid: int = 10701, rsd: float = 0.01) -> DataFrame:
    """Views (exact) and distinct visitors (HyperLogLog++ estimate) per day and site code."""
    site = F.coalesce(site_from_code(F.col("cid"), first_cid), F.lit("unknown"))
    return (web.select("day", site.alias("site_type"), "devid")
            .groupBy("day", "site_type")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.approx_count_distinct("devid", rsd).alias("visitors")))
