"""Subscription renewal jobs: cohorts, rates, drill-downs and upcoming expiries.

Default cohort range: every expiry day whose snapshot (taken seven days
before) exists, i.e. from the earliest snapshot + 7 to the latest + 7. Rate
reports default to the monthly term and all channels; drill-downs default to
the month and day of the latest snapshot.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.operators import renewal as rn
from prodlytics.session import work_path
from prodlytics.sources.tables import load_table
from prodlytics.sources.warehouse import overwrite_partitions, read_table

COHORT_SCHEMA = T.StructType([
    T.StructField("stat_date", T.DateType()), T.StructField("channel", T.StringType()),
    T.StructField("expire_time_type", T.StringType()),
    T.StructField("expire_user_level", T.StringType()),
    T.StructField("renew_time_type", T.StringType()),
    T.StructField("renew_user_level", T.StringType()),
    T.StructField("expire_user", T.LongType()), T.StructField("renew_user", T.LongType()),
])
WINDOW_DAYS = 7
DEFAULT_TERM = "monthly"


def snapshot_span(spark: SparkSession, base_dir: str) -> tuple[date, date]:
    lo, hi = load_table(spark, base_dir, "member_snapshots").agg(
        F.min("snapshot_date"), F.max("snapshot_date")).first()
    return lo, hi


def default_range(spark: SparkSession, base_dir: str, start: date | None,
                  end: date | None) -> tuple[date, date]:
    if start is not None and end is not None:
        return start, end
    lo, hi = snapshot_span(spark, base_dir)
    return (start or lo + timedelta(days=WINDOW_DAYS), end or hi + timedelta(days=WINDOW_DAYS))


def _inputs(spark: SparkSession, base_dir: str):
    return (load_table(spark, base_dir, "member_snapshots"),
            load_table(spark, base_dir, "code_lookup"),
            load_table(spark, base_dir, "sub_orders"))


def compute_cohorts(spark: SparkSession, base_dir: str, start: date | None = None,
                    end: date | None = None, per_member: bool = False) -> DataFrame:
    s, e = default_range(spark, base_dir, start, end)
    snaps, codes, orders = _inputs(spark, base_dir)
    f = rn.renewal_cohorts_per_member if per_member else rn.renewal_cohorts
    return f(snaps, codes, orders, s, e, WINDOW_DAYS).select(*rn.COHORT_COLUMNS)


def write_cohorts(cohorts: DataFrame, path: str, start: date, end: date) -> None:
    """Replace the cohort table's partition of every expiry day ``start..end``."""
    days = [start + timedelta(days=i) for i in range((end - start).days + 1)]
    overwrite_partitions(cohorts, path, "stat_date", days)


def read_cohorts(spark: SparkSession, path: str, start: date, end: date) -> DataFrame:
    return (read_table(spark, path, COHORT_SCHEMA)
            .where(F.col("stat_date").between(F.lit(start), F.lit(end)))
            .select(*rn.COHORT_COLUMNS))


def renewal_cohort_backfill(spark: SparkSession, base_dir: str, start: date | None = None,
                            end: date | None = None, cohort_path: str | None = None) -> DataFrame:
    """Cohorts of every expiry day ``start..end``, each written as its own partition."""
    s, e = default_range(spark, base_dir, start, end)
    path = cohort_path or work_path(spark, "renewal_cohorts")
    write_cohorts(compute_cohorts(spark, base_dir, s, e), path, s, e)
    return read_cohorts(spark, path, s, e)


def renewal_cohort_per_member(spark: SparkSession, base_dir: str, start: date | None = None,
                              end: date | None = None) -> DataFrame:
    """Cohorts counting each expiring member once, with only their earliest order."""
    return compute_cohorts(spark, base_dir, start, end, per_member=True)


def renewal_rates_daily(spark: SparkSession, base_dir: str, start: date | None = None,
                        end: date | None = None, term: str = DEFAULT_TERM,
                        channels: list[str] | None = None) -> DataFrame:
    return rn.renewal_rates(compute_cohorts(spark, base_dir, start, end), "day", term, channels)


def renewal_rates_monthly(spark: SparkSession, base_dir: str, start: date | None = None,
                          end: date | None = None, term: str = DEFAULT_TERM,
                          channels: list[str] | None = None) -> DataFrame:
    return rn.renewal_rates(compute_cohorts(spark, base_dir, start, end), "month", term, channels)


def same_plan_rates_daily(spark: SparkSession, base_dir: str, start: date | None = None,
                          end: date | None = None, term: str = DEFAULT_TERM,
                          channels: list[str] | None = None) -> DataFrame:
    return rn.same_plan_rates(compute_cohorts(spark, base_dir, start, end), "day", term, channels)


def same_plan_rates_monthly(spark: SparkSession, base_dir: str, start: date | None = None,
                            end: date | None = None, term: str = DEFAULT_TERM,
                            channels: list[str] | None = None) -> DataFrame:
    return rn.same_plan_rates(compute_cohorts(spark, base_dir, start, end), "month", term,
                              channels)


def renewal_mix_monthly(spark: SparkSession, base_dir: str, month: str | None = None,
                        term: str = DEFAULT_TERM, channels: list[str] | None = None,
                        tiers: list[str] | None = None) -> DataFrame:
    """One month's renewals by the term and tier renewed into."""
    if month is None:
        month = snapshot_span(spark, base_dir)[1].strftime("%Y-%m")
    y, m = (int(x) for x in month.split("-"))
    start = date(y, m, 1)
    end = (date(y + (m == 12), m % 12 + 1, 1)) - timedelta(days=1)
    cohorts = compute_cohorts(spark, base_dir, start, end)
    return rn.renewal_mix(cohorts, "month", month, term, channels, tiers)


def renewal_mix_daily(spark: SparkSession, base_dir: str, day: date | None = None,
                      term: str = DEFAULT_TERM, channels: list[str] | None = None,
                      tiers: list[str] | None = None) -> DataFrame:
    """One expiry day's renewals by the term and tier renewed into."""
    day = day or snapshot_span(spark, base_dir)[1]
    cohorts = compute_cohorts(spark, base_dir, day, day)
    return rn.renewal_mix(cohorts, "day", day, term, channels, tiers)


def renewal_rates_by_channel(spark: SparkSession, base_dir: str, start: date | None = None,
                             end: date | None = None) -> DataFrame:
    """Monthly renewal counts and rate per channel and expiring term."""
    return rn.channel_rates(compute_cohorts(spark, base_dir, start, end))


def upcoming_expiries(spark: SparkSession, base_dir: str, taken_on: date | None = None,
                      horizon_days: int = 30) -> DataFrame:
    """Paying members of snapshot ``taken_on`` (default the latest) due in the next 30 days."""
    taken_on = taken_on or snapshot_span(spark, base_dir)[1]
    snaps = load_table(spark, base_dir, "member_snapshots")
    return rn.upcoming_expiries(snaps, load_table(spark, base_dir, "code_lookup"), taken_on,
                                horizon_days)


SNAPSHOT_SCHEMA_COLUMNS = ["id", "uid", "vip_type", "endtime", "status", "base_info", "mobile",
                           "spread_origin", "inputtime", "updatetime", "pay_mode"]
# Code columns imported as text, so multi-valued small integers are never read as booleans.
MEMBER_CODE_COLUMNS = ["vip_type", "status", "pay_mode"]
ORDER_CODE_COLUMNS = ["type", "status", "pay_type", "open_type", "pay_method", "pay_origin"]


def renewal_daily_chain(spark: SparkSession, members: DataFrame, orders: DataFrame,
                        code_lookup: DataFrame, run_date: date, root: str,
                        lookback_days: int = 8, n: int = 4) -> DataFrame:
    """The daily renewal chain for run date D, over the operational tables given.

    1. Import members, orders and channels as full replicas (range-split readers,
       code columns as text, control characters removed) and list code domains;
       rebuild the subscription order mart from them and export it as documents.
    2. Capture today's member snapshot as partition D of ``root/snapshots``,
       labelled with the day it was taken.
    3. Recompute the cohorts of expiry days D-``lookback_days``..D-1, whose
       order windows may still have changed, and replace those partitions of
       ``root/cohorts``; older partitions stay.
    4. Replace the serving rows dated D-``lookback_days`` or later.

    Every step replaces what it writes, so a rerun after a failure at any step
    gives the same tables. Returns the recomputed cohort rows.
    """
    from prodlytics.operators.marts import latest_members, subscription_orders
    from prodlytics.operators.prepare import code_domains, normalize_import
    from prodlytics.sources.documents import export_documents
    from prodlytics.sources.imports import split_copy
    from prodlytics.sources.serving import publish_since_table
    from prodlytics.sources.warehouse import overwrite_partition, overwrite_table

    replicas = {}
    for name, df, key, codes in (("members", members, "id", MEMBER_CODE_COLUMNS),
                                 ("sub_orders", orders, "id", ORDER_CODE_COLUMNS),
                                 ("code_lookup", code_lookup, "code", [])):
        path = f"{root}/replicas/{name}"
        overwrite_table(normalize_import(split_copy(df, key, n), codes), path)
        replicas[name] = read_table(spark, path)
    domains = (code_domains(replicas["members"], "members", MEMBER_CODE_COLUMNS)
               .unionByName(code_domains(replicas["sub_orders"], "sub_orders", ORDER_CODE_COLUMNS)))
    overwrite_table(domains, f"{root}/checks/code_domains")

    mart = subscription_orders(replicas["sub_orders"], latest_members(replicas["members"]),
                               replicas["code_lookup"])
    overwrite_table(mart, f"{root}/order_mart")
    export_documents(read_table(spark, f"{root}/order_mart"), f"{root}/documents",
                     "subscription_orders", "id")

    snap_path = f"{root}/snapshots"
    snapshot = rn.member_snapshot(replicas["members"], run_date)
    overwrite_partition(snapshot, snap_path, "snapshot_date", run_date)

    start = run_date - timedelta(days=lookback_days)
    end = run_date - timedelta(days=1)
    snaps = read_table(spark, snap_path, _snapshot_schema())
    cohorts = rn.renewal_cohorts(snaps, replicas["code_lookup"], replicas["sub_orders"],
                                 start, end, WINDOW_DAYS).select(*rn.COHORT_COLUMNS)
    write_cohorts(cohorts, f"{root}/cohorts", start, end)
    stored = read_cohorts(spark, f"{root}/cohorts", start, end)
    publish_since_table(stored, f"{root}/serving", "stat_date", start)
    return stored


def _snapshot_schema() -> T.StructType:
    from prodlytics.sources.tables import SCHEMAS
    return SCHEMAS["member_snapshots"]
