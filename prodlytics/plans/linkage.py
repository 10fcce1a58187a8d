"""Job that counts each buyer once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodlytics.operators.linkage import link_records
from prodlytics.sources.tables import load_table


def customer_record_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind every customer record."""
    return link_records(load_table(spark, base_dir, "customer_shards"))
