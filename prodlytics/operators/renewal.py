"""Subscription renewal: who expires on a day and who pays within seven days either side.

A *cohort* of expiry day X is read from the member snapshot taken on X-7
(before renewals moved the expiry date): paying members whose expiry, as a
UTC+8 date, is X. A *renewal* is a paid normal order of the member whose UTC+8
order date lies in [X-7, X+7].

All expiry days of a range are computed in one plan: snapshots are filtered
with ``snapshot_date = expiry - 7`` (the snapshot range is a literal bound, so
partitions prune), and orders are matched by an equi-join on ``uid`` with the
date band as a join condition, so non-renewers survive the left join.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlytics.functions.codes import TERM, TIER, decode
from prodlytics.functions.timecols import epoch_bounds, epoch_day

LOCAL_OFFSET_HOURS = 8
COHORT_KEYS = ["stat_date", "channel", "expire_time_type", "expire_user_level",
               "renew_time_type", "renew_user_level"]
COHORT_COLUMNS = COHORT_KEYS + ["expire_user", "renew_user"]
TIERS = ("premium", "vip", "enterprise")


def channels(code_lookup: DataFrame) -> DataFrame:
    """Marketing channel dimension: ``code`` to channel ``name``."""
    return (code_lookup.where(F.col("kind") == "channel")
            .select(F.col("code").alias("channel_code"), F.col("name").alias("channel")))


def has_pay_mode(c: str = "pay_mode") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "null")


def cohort_members(snapshots: DataFrame, channel_dim: DataFrame, start: date, end: date,
                   window_days: int = 7, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Members expiring on each day ``start..end``, read from the snapshot ``window_days`` before.

    Inner join to the channel dimension: members without a channel drop out.
    """
    snap_lo = start - timedelta(days=window_days)
    snap_hi = end - timedelta(days=window_days)
    expire = epoch_day("endtime", offset_hours)
    m = (snapshots.where(F.col("snapshot_date").between(F.lit(snap_lo), F.lit(snap_hi)))
         .where((F.col("vip_type") != "1") & has_pay_mode()
                & (expire == F.date_add(F.col("snapshot_date"), window_days)))
         .select("uid", "id", F.date_add(F.col("snapshot_date"), window_days).alias("stat_date"),
                 F.col("spread_origin").alias("channel_code"),
                 decode("pay_mode", TERM).alias("expire_time_type"),
                 decode("vip_type", TIER).alias("expire_user_level")))
    return m.join(channel_dim, "channel_code").drop("channel_code")


def paid_orders(orders: DataFrame, start: date, end: date, window_days: int = 7,
                paid: tuple[str, ...] = ("20",), pay_types: tuple[str, ...] = ("1",),
                offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Qualifying orders that can fall in some cohort's band; epoch bounds push to the scan."""
    lo, hi = epoch_bounds(start - timedelta(days=window_days),
                          end + timedelta(days=window_days), offset_hours)
    return (orders.where(F.col("inputtime").between(lo, hi - 1)
                         & F.col("status").isin(list(paid))
                         & F.col("pay_type").isin(list(pay_types)))
            .select(F.col("uid").alias("o_uid"), F.col("id").alias("order_id"), "inputtime",
                    epoch_day("inputtime", offset_hours).alias("order_day"),
                    decode("open_type", TERM).alias("renew_time_type"),
                    decode("type", TIER).alias("renew_user_level")))


def _band_join(members: DataFrame, orders: DataFrame, window_days: int) -> DataFrame:
    cond = ((F.col("uid") == F.col("o_uid"))
            & F.col("order_day").between(F.date_sub("stat_date", window_days),
                                         F.date_add("stat_date", window_days)))
    return members.join(orders, cond, "left")


def renewal_cohorts(snapshots: DataFrame, code_lookup: DataFrame, orders: DataFrame,
                    start: date, end: date, window_days: int = 7,
                    paid: tuple[str, ...] = ("20",)) -> DataFrame:
    """Cohort counts for every expiry day ``start..end``.

    Counts joined rows, as the warehouse table always has: a member with two
    qualifying orders counts twice on both sides, and repeated snapshot rows
    count each time. See :func:`renewal_cohorts_per_member` for the other reading.
    """
    members = cohort_members(snapshots, channels(code_lookup), start, end,
                             window_days)
    joined = _band_join(members, paid_orders(orders, start, end, window_days, paid), window_days)
    return (joined.groupBy(*COHORT_KEYS)
            .agg(F.count(F.lit(1)).alias("expire_user"),
                 F.count(F.col("order_id")).alias("renew_user")))


def renewal_cohorts_per_member(snapshots: DataFrame, code_lookup: DataFrame, orders: DataFrame,
                               start: date, end: date, window_days: int = 7,
                               paid: tuple[str, ...] = ("20",)) -> DataFrame:
    """Cohort counts with each expiring member once and only their earliest qualifying order
    (earliest ``inputtime``, then least order id)."""
    members = cohort_members(snapshots, channels(code_lookup), start, end,
                             window_days).distinct()
    joined = _band_join(members, paid_orders(orders, start, end, window_days, paid), window_days)
    first = (joined.groupBy("stat_date", "uid")
             .agg(F.min(F.when(F.col("order_id").isNotNull(), F.struct(
                 "inputtime", "order_id", "renew_time_type", "renew_user_level"))).alias("o")))
    per = (members.join(first, ["stat_date", "uid"])
           .select("stat_date", "channel", "expire_time_type", "expire_user_level", "uid",
                   F.col("o.renew_time_type").alias("renew_time_type"),
                   F.col("o.renew_user_level").alias("renew_user_level"),
                   F.col("o.order_id").isNotNull().alias("renewed"))
           .distinct())
    return (per.groupBy(*COHORT_KEYS)
            .agg(F.count(F.lit(1)).alias("expire_user"),
                 F.count(F.when(F.col("renewed"), 1)).alias("renew_user")))


def cohort_labels(snapshots: DataFrame, code_lookup: DataFrame, orders: DataFrame,
                  start: date, end: date, window_days: int = 7) -> DataFrame:
    """One row per (expiry day, member uid) with ``renewed`` 1 or 0, for modelling."""
    members = (cohort_members(snapshots, channels(code_lookup), start, end, window_days)
               .select("stat_date", "uid").distinct())
    orders_in = paid_orders(orders, start, end, window_days)
    joined = _band_join(members, orders_in, window_days)
    return (joined.groupBy("stat_date", "uid")
            .agg(F.max(F.col("order_id").isNotNull().cast("int")).alias("renewed")))


def _select_cohorts(cohorts: DataFrame, channels_in: list[str] | None, term: str,
                    tiers: list[str] | None = None) -> DataFrame:
    c = cohorts.where(F.col("expire_time_type") == term)
    if channels_in is not None:
        c = c.where(F.col("channel").isin(channels_in))
    if tiers is not None:
        c = c.where(F.col("expire_user_level").isin(tiers))
    return c


def _ratio(num: Column, den: Column) -> Column:
    from prodlytics.operators.funnel import half_up_ratio
    return half_up_ratio(num, den, 4)


def _period_column(grain: str) -> tuple[str, Column]:
    if grain == "day":
        return "stat_date", F.col("stat_date")
    return "stat_month", F.date_format("stat_date", "yyyy-MM")


def renewal_rates(cohorts: DataFrame, grain: str, term: str,
                  channels_in: list[str] | None = None) -> DataFrame:
    """Renewals and rates per day or month, overall and per expiring tier (ratios of sums)."""
    name, period = _period_column(grain)
    c = _select_cohorts(cohorts, channels_in, term).withColumn(name, period)
    aggs = [F.sum("renew_user").alias("r"), F.sum("expire_user").alias("e")]
    for t in TIERS:
        is_t = F.col("expire_user_level") == t
        aggs += [F.sum(F.when(is_t, F.col("renew_user")).otherwise(0)).alias(f"r_{t}"),
                 F.sum(F.when(is_t, F.col("expire_user")).otherwise(0)).alias(f"e_{t}")]
    g = c.groupBy(name).agg(*aggs)
    cols = [name, F.col("r").cast("long").alias("total_renew_user"),
            _ratio(F.col("r"), F.col("e")).alias("total_rate")]
    for t in TIERS:
        cols += [F.col(f"r_{t}").cast("long").alias(f"{t}_renew_user"),
                 _ratio(F.col(f"r_{t}"), F.col(f"e_{t}")).alias(f"{t}_renew_rate")]
    return g.select(*cols)


def same_plan_rates(cohorts: DataFrame, grain: str, term: str,
                    channels_in: list[str] | None = None) -> DataFrame:
    """Renewals that kept tier and term, over whole-cohort denominators.

    ``total_rate`` stays all renewals over all expiring; ``same_plan_rate`` is
    same-plan renewals over all expiring.
    """
    name, period = _period_column(grain)
    c = _select_cohorts(cohorts, channels_in, term).withColumn(name, period)
    same = ((F.col("renew_user_level") == F.col("expire_user_level"))
            & (F.col("renew_time_type") == F.col("expire_time_type")))
    sp = F.when(same, F.col("renew_user")).otherwise(0)
    aggs = [F.sum(sp).alias("s"), F.sum("renew_user").alias("r"), F.sum("expire_user").alias("e")]
    for t in TIERS:
        is_t = F.col("expire_user_level") == t
        aggs += [F.sum(F.when(is_t, sp).otherwise(0)).alias(f"s_{t}"),
                 F.sum(F.when(is_t, F.col("expire_user")).otherwise(0)).alias(f"e_{t}")]
    g = c.groupBy(name).agg(*aggs)
    cols = [name, F.col("s").cast("long").alias("total_renew_user"),
            _ratio(F.col("r"), F.col("e")).alias("total_rate")]
    for t in TIERS:
        cols += [F.col(f"s_{t}").cast("long").alias(f"{t}_renew_user"),
                 _ratio(F.col(f"s_{t}"), F.col(f"e_{t}")).alias(f"{t}_renew_rate")]
    cols.append(_ratio(F.col("s"), F.col("e")).alias("same_plan_rate"))
    return g.select(*cols)


def renewal_mix(cohorts: DataFrame, grain: str, period: str | date, term: str,
                channels_in: list[str] | None = None,
                tiers: list[str] | None = None) -> DataFrame:
    """Renewals of one month (``yyyy-MM``) or one expiry day by the term and tier renewed
    into; non-renewers form the NULL group with 0."""
    c = _select_cohorts(cohorts, channels_in, term, tiers)
    if grain == "day":
        c = c.where(F.col("stat_date") == F.lit(period))
        head = F.lit(period).alias("stat_date")
    else:
        c = c.where(F.date_format("stat_date", "yyyy-MM") == F.lit(period))
        head = F.lit(period).alias("stat_month")
    return (c.groupBy("renew_time_type", "renew_user_level")
            .agg(F.sum("renew_user").cast("long").alias("renew_user"))
            .select(head, "renew_time_type", "renew_user_level", "renew_user"))


def upcoming_expiries(snapshot: DataFrame, code_lookup: DataFrame, taken_on: date,
                      horizon_days: int = 30, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Paying members of one snapshot due to expire in the next ``horizon_days`` days."""
    expire = epoch_day("endtime", offset_hours)
    m = (snapshot.where((F.col("snapshot_date") == F.lit(taken_on)) & (F.col("vip_type") != "1"))
         .dropDuplicates(["id"])
         .select("uid", expire.alias("expire_date"), F.col("spread_origin").alias("channel_code"),
                 decode("vip_type", TIER).alias("expire_user_level"),
                 decode("pay_mode", TERM).alias("expire_time_type"))
         .where(F.col("expire_date").between(F.lit(taken_on),
                                             F.lit(taken_on + timedelta(days=horizon_days)))))
    j = m.join(channels(code_lookup), "channel_code", "left")
    return (j.withColumn("channel", F.coalesce("channel", F.lit("missing")))
            .groupBy("expire_date", "channel", "expire_user_level", "expire_time_type")
            .agg(F.count_distinct("uid").alias("members")))


def member_snapshot(members: DataFrame, taken_on: date, label_offset_days: int = 0) -> DataFrame:
    """Freeze the member table as the snapshot of ``taken_on`` (label shifted if asked)."""
    label = taken_on + timedelta(days=label_offset_days)
    cols = ["id", "uid", "vip_type", "endtime", "status", "base_info", "mobile", "spread_origin",
            "inputtime", "updatetime", "pay_mode"]
    return members.select(*cols, F.lit(label).alias("snapshot_date"))


def channel_rates(cohorts: DataFrame, term: str | None = None) -> DataFrame:
    """Monthly renewals and rate per channel and expiring term (ratio of sums), to compare
    how members acquired through each channel renew."""
    c = cohorts if term is None else cohorts.where(F.col("expire_time_type") == term)
    g = (c.withColumn("stat_month", F.date_format("stat_date", "yyyy-MM"))
         .groupBy("stat_month", "channel", "expire_time_type")
         .agg(F.sum("expire_user").cast("long").alias("expire_user"),
              F.sum("renew_user").cast("long").alias("renew_user")))
    return g.withColumn("renew_rate", _ratio(F.col("renew_user"), F.col("expire_user")))
