"""Erase accounts from stored day-partitioned tables, in steps that survive a stop.

A request batch has a folder of its own. First the remaining rows of every partition that
holds a listed account are written there, then a report of all partitions. Only when both
are complete are the partitions themselves replaced from these copies. A run that was
stopped before leaves the tables as they were and starts over; one that was stopped while
replacing goes on from the copies, which hold every row that must stay.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.sources.warehouse import mark_finished, overwrite_partition, partition_path, path_exists

AT_ONCE = 16  # partitions that are written at the same time
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # folder of the rows without a day
REPORT = "source string, day date, removed_rows long, kept_rows long"


def partition_counts(table: DataFrame, accounts: DataFrame, source: str, column: str = "wsid",
                     day: str = "day") -> DataFrame:
    """Rows to remove and to keep in every partition of ``table``; only two columns are read."""
    listed = accounts.select(F.col(column).alias("listed")).distinct()
    rows = table.select(day, column).join(listed, F.col(column) == F.col("listed"), "left")
    return rows.groupBy(F.col(day).alias("day")).agg(
        F.count("listed").alias("removed_rows"), F.count(F.when(F.col("listed").isNull(), 1)).alias("kept_rows")
    ).select(F.lit(source).alias("source"), "day", "removed_rows", "kept_rows")


def _stage(spark: SparkSession, tables: dict[str, str], accounts: DataFrame, batch_path: str, column: str) -> None:
    """Write what is left of the affected partitions, then the report.

    The list is computed once and its size is known before the tables are read, so that they
    are not exchanged by account when it is short enough to be sent to every task.
    """
    listed = accounts.select(column).distinct().persist()
    try:
        listed.count()
        counts = reduce(DataFrame.union, [partition_counts(spark.read.parquet(path), listed, name, column)
                                          for name, path in tables.items()])
        counts.write.mode("overwrite").parquet(f"{batch_path}/counts")
        for name, days in _affected(spark, f"{batch_path}/counts").items():
            _rewrite(spark, tables[name], f"{batch_path}/left/{name}", days,
                     lambda rows: rows.join(listed, column, "left_anti").select(rows.columns))
    finally:
        listed.unpersist()
    spark.read.schema(REPORT).parquet(f"{batch_path}/counts").write.mode("overwrite").parquet(f"{batch_path}/report")


def _rewrite(spark: SparkSession, source: str, target: str, days: list,
             change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Replace partitions ``days`` of ``target`` by those of ``source``, changed by ``change``.

    Rows already lie in files of their day, so each partition is read and written by itself,
    several at a time, without redistributing or sorting whole rows.
    """
    schema = spark.read.parquet(source).drop("day").schema

    def write(day) -> None:
        value = NO_DAY if day is None else day
        rows = spark.read.schema(schema).parquet(partition_path(source, "day", value))
        overwrite_partition(change(rows), target, "day", value)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(write, days))


def _affected(spark: SparkSession, report_path: str) -> dict[str, list]:
    """Days of each source from which rows go: at most one entry per stored partition."""
    out: dict[str, list] = {}
    for r in spark.read.schema(REPORT).parquet(report_path).where("removed_rows > 0").orderBy("source", "day").collect():
        out.setdefault(r.source, []).append(r.day)
    return out


def _replace(spark: SparkSession, path: str, batch_path: str, name: str, days: list) -> None:
    """Replace partitions ``days`` of the table at ``path`` by their copies."""
    _rewrite(spark, f"{batch_path}/left/{name}", path, days)


def erase_accounts(spark: SparkSession, tables: dict[str, str], accounts: DataFrame, batch_path: str,
                   column: str = "wsid") -> DataFrame:
    """Remove every row of the listed accounts from ``tables`` (name to path); returns the report.

    ``source``, ``day``, ``removed_rows`` and ``kept_rows`` cover all partitions, also those
    without a listed account, whose files are not touched. ``accounts`` holds the ids in
    ``column``; ids compare exactly and rows without one stay. Calling it again with the same
    ``batch_path`` finishes a stopped run. A finished batch is not run again: its report is returned.
    """
    if not path_exists(spark, f"{batch_path}/report/_SUCCESS"):
        _stage(spark, tables, accounts, batch_path, column)
    if not path_exists(spark, f"{batch_path}/finished/_SUCCESS"):
        for name, days in _affected(spark, f"{batch_path}/report").items():
            _replace(spark, tables[name], batch_path, name, days)
        mark_finished(spark, f"{batch_path}/finished")
    return spark.read.schema(REPORT).parquet(f"{batch_path}/report")
