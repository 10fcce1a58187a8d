"""Job that keeps the monthly table of deferred revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prodlytics.functions.periods import add_months
from prodlytics.operators.deferral import deferred_revenue
from prodlytics.session import work_path
from prodlytics.sources.tables import load_table
from prodlytics.sources.warehouse import overwrite_partitions, read_table


def deferred_revenue_monthly(spark: SparkSession, base_dir: str, start: date = date(2023, 12, 1),
                             end: date = date(2025, 3, 1), path: str | None = None) -> DataFrame:
    """Subscription revenue earned and still owed for the months from ``start`` to ``end``.

    Each month replaces its own partition of the table at ``path``; other months stay.
    """
    path = path or work_path(spark, "deferred_revenue")
    first = start.replace(day=1)
    months = [add_months(first, n) for n in range((end.year - first.year) * 12 + end.month - first.month + 1)]
    rows = deferred_revenue(load_table(spark, base_dir, "sub_orders"), start, end)
    overwrite_partitions(rows, path, "month", months)
    return read_table(spark, path, rows.schema).where(f"month between '{months[0]}' and '{months[-1]}'") \
        .select(*rows.columns)
