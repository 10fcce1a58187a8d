"""Declared schemas of the raw warehouse tables and how to load them.

Every job reads its inputs through :func:`load_table`, which applies the
declared schema instead of inferring one, so a file with a drifted column
type fails loudly at the scan rather than producing wrong counts later.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "client_log": _schema(
        ("devid", S), ("wsid", S), ("logtype", S), ("logitem", S),
        ("params", T.MapType(S, S)), ("product", S), ("platform", S),
        ("log_time", T.TimestampType()), ("day", D)),
    "usage_stats": _schema(
        ("wsid", S), ("platform", S), ("last_1m_duration", L),
        ("last_1m_use_counts", L), ("last_3m_use_counts", L), ("day", D)),
    "web_log": _schema(
        ("devid", S), ("wsid", S), ("cid", I), ("url", S), ("log_source", S), ("day", D)),
    "web_orders": _schema(
        ("order_no", S), ("status", S), ("origin", S), ("from_site", S), ("ver", I),
        ("inputtime", L)),
    "member_snapshots": _schema(
        ("id", L), ("uid", L), ("vip_type", S), ("endtime", L), ("status", S),
        ("base_info", S), ("mobile", S), ("spread_origin", I), ("inputtime", L),
        ("updatetime", L), ("pay_mode", S), ("snapshot_date", D)),
    "sub_orders": _schema(
        ("id", L), ("uid", L), ("product_type", S), ("type", S),
        ("amount", T.DecimalType(10, 2)), ("origin_amount", T.DecimalType(10, 2)),
        ("pay_method", S), ("pay_origin", S), ("order_no", S), ("open_type", S),
        ("status", S), ("pay_type", S), ("inputtime", L), ("updatetime", L), ("extra", S)),
    "order_lines": _schema(
        ("id", L), ("uid", L), ("product_id", L), ("type", I), ("title", S),
        ("amount", T.DecimalType(20, 2)), ("actual_amount", T.DecimalType(20, 2)),
        ("origin_amount", T.DecimalType(20, 2)), ("order_no", S), ("trade_no", S),
        ("pay_type", I), ("inputtime", S)),
    "billing": _schema(
        ("order_id", L), ("product_id", L), ("version_id", I), ("order_num", S),
        ("license", S), ("country", S), ("origin", S), ("order_date", S),
        ("amount", T.DecimalType(20, 2)), ("commission", T.DecimalType(20, 2)),
        ("tax", T.DecimalType(20, 2))),
    "order_channels": _schema(("order_id", L), ("channel_type", S)),
    "customer_shards": _schema(
        ("shard", I), ("id", L), ("uid", L), ("email", S), ("username", S),
        ("language", I), ("register_platform", S), ("register_time", L),
        ("activated_platform", I), ("activated_platform_bit", I), ("license", I),
        ("effects_paid", I), ("subscribed_es", I), ("download_free_es", I),
        ("is_old_member", I), ("last_visit", L), ("inputtime", L), ("updatetime", L),
        ("reg_country", S), ("from_brand", S), ("edm_subscribe_status", I),
        ("from_site", I)),
    "installer_log": _schema(
        ("client_sign", S), ("product_id", L), ("downstate", I), ("installstate", I),
        ("token", S), ("date", T.TimestampType())),
    "products": _schema(
        ("product_id", L), ("name", S), ("brand_id", I), ("language_id", I),
        ("category_id", I), ("product_num", S)),
    "code_lookup": _schema(("kind", S), ("code", I), ("name", S), ("short_name", S)),
}

# Column of each table that a warehouse would partition it by.
PARTITION_COLUMNS = {
    "client_log": "day",
    "usage_stats": "day",
    "web_log": "day",
    "member_snapshots": "snapshot_date",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def day_range(column: str | Column, start: date | None = None,
              end: date | None = None) -> Column:
    """Predicate for a partition column between two dates, both included.

    Kept as a bare comparison of the partition column with literals so that
    the scan prunes partitions and pushes the filter into Parquet.
    """
    c = F.col(column) if isinstance(column, str) else column
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def scan_days(spark: SparkSession, base_dir: str, name: str,
              start: date | None = None, end: date | None = None) -> DataFrame:
    """Read one day, a range of days, or all days up to ``end`` of a day-partitioned table."""
    df = load_table(spark, base_dir, name)
    col = PARTITION_COLUMNS.get(name, "day")
    if start is None and end is None:
        return df
    return df.where(day_range(col, start, end))
