"""Streaming jobs over the client log, the web log, shop orders and subscription orders.

Each ``*_updates`` function aggregates the rows of one batch by key; ``STREAMS`` says how
the results of batches are put together. Each job function catches up with what has
arrived (checkpointed) and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from prodlytics.operators import devices as dev
from prodlytics.operators.funnel import SiteCodeRules
from prodlytics.session import work_path
from prodlytics.sources.tables import SCHEMAS
from prodlytics.functions.timecols import epoch_day, timestamp_utc_day
from prodlytics.streaming.upsert import current_rows, start_upsert, stream_table

# Client-clock events are accepted up to this many days before their arrival day.
EVENT_LATE_DAYS = 7


def active_device_updates(log: DataFrame) -> DataFrame:
    """Greatest version per device and day (arrival day)."""
    return (dev.launches(log).groupBy("day", "dev_type", "devid")
            .agg(F.max("app_version").alias("app_version")))


def active_devices_from(state: DataFrame) -> DataFrame:
    return (state.where(F.col("app_version").isNotNull())
            .groupBy("day", "dev_type", "app_version")
            .agg(F.count(F.lit(1)).alias("devices")))


def device_state_updates(log: DataFrame) -> DataFrame:
    """Per device: first and last launch day, and the least product id / greatest version of
    the latest day that carries one (order-independent min/max of (day, value) pairs)."""
    l = dev.launches(log)
    pid = F.when(F.col("product_id").isNotNull(),
                 F.struct((-F.unix_date("day")).alias("k"), F.col("product_id").alias("v")))
    ver = F.when(F.col("app_version").isNotNull(),
                 F.struct(F.col("day").alias("k"), F.col("app_version").alias("v")))
    return l.groupBy("dev_type", "devid").agg(
        F.min("day").alias("first_active"), F.max("day").alias("last_active"),
        F.min(pid).alias("p"), F.max(ver).alias("a"))


def funnel_view_updates(web: DataFrame, rules: SiteCodeRules = SiteCodeRules()) -> DataFrame:
    """Plan and checkout views per day, site and visitor."""
    rows = (web.select("day", rules.web_site().alias("site_type"), "devid",
                       rules.is_plan().alias("p"), rules.is_checkout().alias("c"))
            .where(F.col("site_type").isNotNull() & (F.col("p") | F.col("c"))))
    return rows.groupBy("day", "site_type", "devid").agg(
        F.count(F.when(F.col("p"), 1)).alias("pn"), F.count(F.when(F.col("c"), 1)).alias("cn"))


def funnel_views_from(state: DataFrame) -> DataFrame:
    known = F.col("devid").isNotNull()
    return state.groupBy("day", "site_type").agg(
        F.coalesce(F.sum(F.when(known, F.col("pn"))), F.lit(0)).cast("long").alias("plan_views"),
        F.count(F.when(known & (F.col("pn") > 0), 1)).alias("plan_visitors"),
        F.coalesce(F.sum(F.when(known, F.col("cn"))), F.lit(0)).cast("long")
        .alias("checkout_views"),
        F.count(F.when(known & (F.col("cn") > 0), 1)).alias("checkout_visitors"))


def order_outcome_updates(orders: DataFrame) -> DataFrame:
    """Seen order numbers per UTC day and status (the state is the set of seen orders)."""
    return (orders.select(epoch_day("inputtime").alias("day"), "status", "order_no")
            .groupBy("day", "status", "order_no").agg(F.count(F.lit(1)).alias("deliveries")))


def sub_order_updates(orders: DataFrame) -> DataFrame:
    """Per order id, the row with the greatest updatetime (ties: the greatest whole row)."""
    cols = [c for c in orders.columns if c not in ("id", "updatetime")]
    return orders.groupBy("id").agg(F.max(F.struct("updatetime", *cols)).alias("r"))


def event_time_updates(log: DataFrame, late_days: int = EVENT_LATE_DAYS) -> DataFrame:
    """Events per client-clock day and item; rows outside ``late_days`` of arrival dropped."""
    ev = timestamp_utc_day("log_time")
    kept = log.where(F.col("log_time").isNotNull()
                     & ev.between(F.date_sub(F.col("day"), late_days), F.col("day")))
    return kept.groupBy(ev.alias("event_day"), "logitem").agg(F.count(F.lit(1)).alias("events"))


# Source table, aggregation, keys, and how values of several batches are put together.
STREAMS = {
    "active_devices": ("client_log", active_device_updates, ["day", "dev_type", "devid"], {"app_version": F.max}),
    "device_state": ("client_log", device_state_updates, ["dev_type", "devid"],
                     {"first_active": F.min, "last_active": F.max, "p": F.min, "a": F.max}),
    "funnel_views": ("web_log", funnel_view_updates, ["day", "site_type", "devid"], {"pn": F.sum, "cn": F.sum}),
    "order_outcomes": ("web_orders", order_outcome_updates, ["day", "status", "order_no"], {"deliveries": F.sum}),
    "sub_order_upsert": ("sub_orders", sub_order_updates, ["id"], {"r": F.max}),
    "event_time_counts": ("client_log", event_time_updates, ["event_day", "logitem"], {"events": F.sum}),
}


def start_stream(spark: SparkSession, base_dir: str, name: str, work_dir: str,
                 processing_time: str | None = "1 minute", max_files_per_trigger: int | None = None,
                 available_now: bool = False) -> StreamingQuery:
    """Start job ``name`` as a continuously running query; returns the StreamingQuery.

    Progress lives in ``work_dir/checkpoint`` and the result table in ``work_dir/state``,
    the same layout the catch-up jobs use, so a job can be switched between scheduled
    catch-up runs and continuous running.
    """
    table, aggregate, keys, merge = STREAMS[name]
    return start_upsert(stream_table(spark, base_dir, table, max_files_per_trigger), f"{work_dir}/state",
                        f"{work_dir}/checkpoint", keys, available_now, processing_time,
                        f"prodlytics_{name}", aggregate, merge)


def _caught_up(spark: SparkSession, base_dir: str, name: str, work_dir: str | None,
               max_files_per_trigger: int | None, schema: str) -> DataFrame:
    """Process every row that has arrived for job ``name``; returns its current table."""
    root = work_dir or work_path(spark, f"stream_{name}")
    start_stream(spark, base_dir, name, root, None, max_files_per_trigger, True).awaitTermination()
    return current_rows(spark, f"{root}/state", T.StructType.fromDDL(schema), *STREAMS[name][2:])


def streaming_active_devices(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily active devices by type and version, kept current from the client-log stream."""
    state = _caught_up(spark, base_dir, "active_devices", work_dir, max_files_per_trigger,
                       "day date, dev_type string, devid string, app_version string")
    return active_devices_from(state)


def streaming_device_state(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-device lifecycle state upserted from the launch stream."""
    state = _caught_up(
        spark, base_dir, "device_state", work_dir, max_files_per_trigger,
        "dev_type string, devid string, first_active date, last_active date, "
        "p struct<k:int,v:string>, a struct<k:date,v:string>")
    return state.select("dev_type", "devid", "first_active", "last_active",
                        F.col("p.v").alias("product_id"), F.col("a.v").alias("app_version"))


def streaming_funnel_views(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Plan and checkout views and distinct visitors per day and site, from the web-log stream."""
    state = _caught_up(spark, base_dir, "funnel_views", work_dir, max_files_per_trigger,
                       "day date, site_type string, devid string, pn long, cn long")
    return funnel_views_from(state)


def streaming_order_outcomes(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct shop orders per UTC day and status from the order feed; repeats count once."""
    state = _caught_up(spark, base_dir, "order_outcomes", work_dir, max_files_per_trigger,
                       "day date, status string, order_no string, deliveries long")
    return state.groupBy("day", "status").agg(F.count(F.lit(1)).alias("orders"))


def streaming_sub_order_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Replica of subscription orders from a change feed: one current row per order id."""
    fields = [f for f in SCHEMAS["sub_orders"].fields if f.name not in ("id",)]
    r_type = "struct<" + ",".join(
        f"{f.name}:{f.dataType.simpleString()}"
        for f in [next(x for x in fields if x.name == "updatetime")]
        + [x for x in fields if x.name != "updatetime"]) + ">"
    state = _caught_up(spark, base_dir, "sub_order_upsert", work_dir, max_files_per_trigger,
                       f"id long, r {r_type}")
    return state.select("id", *[F.col(f"r.{f.name}").alias(f.name) for f in fields]).select(
        *[f.name for f in SCHEMAS["sub_orders"].fields])


def streaming_event_time_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Client events per event day and item, late rows accepted up to a week."""
    return _caught_up(spark, base_dir, "event_time_counts", work_dir, max_files_per_trigger,
                      "event_day date, logitem string, events long")
