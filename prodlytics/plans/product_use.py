"""Jobs on what people use and buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodlytics.operators import baskets, paths
from prodlytics.sources.tables import load_table


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products in the same order, with their lift over chance."""
    return baskets.bought_together(load_table(spark, base_dir, "order_lines"))


def common_feature_paths(spark: SparkSession, base_dir: str, least_share: float = paths.LEAST_SHARE) -> DataFrame:
    """Orders in which editor features are commonly used within a day."""
    return paths.common_paths(load_table(spark, base_dir, "client_log"), least_share)
