"""Jobs that find which ids belong together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prodlytics.operators import identity as idy
from prodlytics.plans import latest_day
from prodlytics.session import work_path
from prodlytics.sources.tables import load_table, scan_days
from prodlytics.sources.warehouse import overwrite_partition, read_partition


def _links(spark: SparkSession, base_dir: str, start: date | None, end: date | None) -> DataFrame:
    return idy.id_links(scan_days(spark, base_dir, "client_log", start, end),
                        scan_days(spark, base_dir, "web_log", start, end))


def account_device_groups(spark: SparkSession, base_dir: str, run_date: date | None = None,
                          links_path: str | None = None) -> DataFrame:
    """Group ids that chains of shared accounts and devices connect, from all logs up to D.

    The links are stored as partition D, from which :func:`advance_account_groups` goes on.
    """
    d = run_date or max(latest_day(load_table(spark, base_dir, t)) for t in ("client_log", "web_log"))
    path = links_path or work_path(spark, "id_links")
    overwrite_partition(_links(spark, base_dir, None, d), path, "day", d)
    return idy.account_groups(read_partition(spark, path, "day", d).drop("day"))


def advance_account_groups(spark: SparkSession, base_dir: str, day: date, previous: date,
                           links_path: str) -> DataFrame:
    """The groups as of ``day`` from the links stored as of ``previous`` and the logs since.

    Old logs are not read again. Groups are searched anew, since a device that became
    shared separates accounts that it held together before.
    """
    if day <= previous:
        raise ValueError(f"{day} is not later than the stored links of {previous}")
    since = scan_days(spark, base_dir, "client_log", previous, day).where(f"day > date'{previous}'")
    web = scan_days(spark, base_dir, "web_log", previous, day).where(f"day > date'{previous}'")
    stored = read_partition(spark, links_path, "day", previous).drop("day")
    overwrite_partition(stored.union(idy.id_links(since, web)).distinct(), links_path, "day", day)
    return idy.account_groups(read_partition(spark, links_path, "day", day).drop("day"))
