"""Jobs on subscription orders and the membership behind them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prodlytics.operators import membership as mb
from prodlytics.sources.tables import load_table


def order_opening_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """First openings, renewals and upgrades among paid subscription orders."""
    return mb.opening_types(load_table(spark, base_dir, "sub_orders"), load_table(spark, base_dir, "member_snapshots"))


def membership_survival(spark: SparkSession, base_dir: str, before: date = date(2024, 4, 1)) -> DataFrame:
    """Share of paying subscribers that still pay after any number of days."""
    return mb.survival_curves(mb.membership_stays(load_table(spark, base_dir, "sub_orders"), before))
