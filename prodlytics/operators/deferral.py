"""Subscription revenue earned over the time that an order pays for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlytics.functions.timecols import epoch_day

SALES_ZONE_HOURS = 8


def _earned(by: Column) -> Column:
    """What one order has earned by the end of day ``by``, rounded to cents."""
    passed = F.least(F.greatest(F.datediff(by, "bought") + 1, F.lit(0)), F.col("term"))
    return F.round(F.col("amount") * passed / F.col("term"), 2)


def deferred_revenue(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Revenue billed, earned and still owed per month from ``start`` to ``end`` and order type.

    A paid order is earned evenly over 30 days (``month``), 365 (``year``) or on its day.
    Orders of one day with equal type, term and amount earn alike: they are counted
    first, and only the counted groups are spread over their months. Every type has a row
    in every month.
    """
    paid = (orders.where("status = '20' and pay_type = '1' and amount is not null")
            .select("id", "type", "open_type", "amount", "inputtime").dropDuplicates(["id"]))
    term = F.when(F.col("open_type") == "month", 30).when(F.col("open_type") == "year", 365).otherwise(1)
    alike = (paid.select("type", "amount", term.alias("term"),
                         epoch_day("inputtime", SALES_ZONE_HOURS).alias("bought"))
             .groupBy("type", "amount", "term", "bought").agg(F.count("*").alias("n")))

    month = F.trunc(F.lit(end), "month")
    every = F.sequence(F.trunc(F.lit(start), "month"), month, F.expr("interval 1 month"))
    last = F.least(F.trunc(F.date_add("bought", F.col("term") - 1), "month"), month)
    first = F.trunc("bought", "month")
    open_months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    spread = alike.withColumn("month", F.explode(open_months)).where(F.col("month") >= F.trunc(F.lit(start), "month"))
    by_end = _earned(F.last_day("month"))
    none = F.lit(0).cast("decimal(20,2)")
    moved = spread.select(
        "month", "type",
        F.when(F.col("month") == first, F.col("amount") * F.col("n")).otherwise(none).alias("billed"),
        ((by_end - _earned(F.date_sub("month", 1))) * F.col("n")).alias("earned"),
        ((F.col("amount") - by_end) * F.col("n")).alias("deferred"))
    rows = alike.select("type").distinct().select(F.explode(every).alias("month"), "type", *(
        none.alias(c) for c in ("billed", "earned", "deferred")))
    return rows.unionByName(moved).groupBy("month", "type").agg(*(
        F.sum(c).cast("decimal(20,2)").alias(c) for c in ("billed", "earned", "deferred")))
