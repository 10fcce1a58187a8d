"""Membership seen from the orders: what a buyer had before ordering, and how long buyers stay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodlytics.functions.timecols import epoch_day

LOCAL_OFFSET_HOURS = 8  # the subscription system's clock
SNAPSHOT_SECOND = 3600  # snapshots are taken at 01:00 UTC
PAID_TIERS = ("2", "3", "4")  # in rising order
TERM_DAYS = {"month": 30, "year": 365}  # other terms pay for one day
GRACE_DAYS = 7  # a member who orders again this soon never left


def opening_types(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Paid orders as first openings (1), renewals (2) or upgrades (3).

    An order is compared with the buyer's row in the latest snapshot taken before it; with
    several rows, the one with the greatest id. Orders from before the first snapshot, and
    of buyers that their snapshot lacks, have no type. Copies of an order count once.
    """
    paid = orders.where("status = '20'").dropDuplicates(["id"]).select(
        "id", "uid", F.col("type").alias("order_type"),
        epoch_day(F.col("inputtime") - SNAPSHOT_SECOND - 1).alias("ordered"))
    # The snapshot that each day of ordering looks at. One row per day, so one task is enough.
    taken = snapshots.select(F.col("snapshot_date").alias("ordered"), "snapshot_date").distinct()
    days = paid.select("ordered", F.lit(None).cast("date").alias("snapshot_date")).distinct().union(taken)
    latest = F.last("snapshot_date", ignorenulls=True).over(
        Window.orderBy("ordered").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    days = days.select("ordered", latest.alias("snapshot_date")).distinct()
    members = snapshots.select("snapshot_date", "uid", F.struct(
        F.col("id"), F.col("vip_type").alias("member_type"), F.col("endtime").alias("member_until")).alias("m"))
    found = (paid.join(days, "ordered", "left").join(members, ["snapshot_date", "uid"], "left")
             .groupBy("id", "uid", "order_type").agg(F.max("m").alias("m"))
             .select("id", "uid", "order_type", "m.member_type", "m.member_until"))
    higher = (F.col("order_type").isin(*PAID_TIERS) & F.col("member_type").isin(*PAID_TIERS)
              & (F.col("order_type") > F.col("member_type")))
    kind = (F.when(F.col("member_type").isNull(), None).when(F.col("member_type") == "1", "1")
            .when(higher, "3").otherwise("2"))
    return found.withColumn("opening_type", kind)


def membership_stays(orders: DataFrame, before: date) -> DataFrame:
    """``uid``, ``first_term``, ``days``, ``has_left``: how long each buyer has paid without a gap.

    Only orders dated before ``before`` are known. A stay ends on the first unpaid day after which
    no order follows within ``GRACE_DAYS``. If those days are not over yet, the member may
    still return, and the stay is only known up to that day.
    """
    day = epoch_day("inputtime", LOCAL_OFFSET_HOURS)
    term = F.lit(1)
    for name, length in TERM_DAYS.items():
        term = F.when(F.col("open_type") == name, length).otherwise(term)
    bought = (orders.where("status = '20' and pay_type = '1'").dropDuplicates(["id"])
              .withColumn("day", day).where(F.col("day") < F.lit(before))
              .groupBy("uid", "day").agg(F.max(F.date_add("day", term)).alias("paid_until"),
                                         F.min(F.struct("inputtime", "id", "open_type")).alias("first")))
    w = Window.partitionBy("uid").orderBy("day")
    unpaid = F.max("paid_until").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stays = (bought.withColumn("unpaid", unpaid).withColumn("next", F.lead("day").over(w))
             .groupBy("uid").agg(
                 F.min("day").alias("start"), F.min("first")["open_type"].alias("first_term"),
                 F.min(F.when(F.col("next").isNull() | (F.col("next") > F.date_add("unpaid", GRACE_DAYS)),
                              F.col("unpaid"))).alias("until")))
    gone = F.date_add("until", GRACE_DAYS) < F.lit(before)
    return stays.select("uid", "first_term", F.datediff(F.least("until", F.lit(before)), "start").alias("days"),
                        gone.alias("has_left"))


def survival_curves(stays: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate: the share of members that stays longer than ``days``, by first term.

    Members whose stay is still open count as at risk up to its known length and never as
    having left. Stays are first counted by length, so a curve is a window over a few hundred rows.
    """
    lengths = stays.groupBy("first_term", "days").agg(
        F.count("*").alias("members"), F.count(F.when(F.col("has_left"), 1)).alias("left_then"))
    w = Window.partitionBy("first_term").orderBy("days")
    longer = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shorter = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lengths.withColumn("at_risk", F.sum("members").over(longer))
            .withColumn("survival", F.product(1 - F.col("left_then") / F.col("at_risk")).over(shorter))
            .select("first_term", "days", "at_risk", "left_then", "survival"))


def median_stay(curves: DataFrame) -> DataFrame:
    """``first_term`` and ``days`` by which half of the members have left; null if more still pay."""
    return curves.groupBy("first_term").agg(F.min(F.when(F.col("survival") <= 0.5, F.col("days"))).alias("days"))
