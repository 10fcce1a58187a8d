"""Import jobs: parallel copies, delimited text, normalisation and post-import checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.operators import prepare as pr
from prodlytics.session import work_path
from prodlytics.sources.delimited import read_delimited, write_delimited
from prodlytics.sources.imports import split_copy
from prodlytics.sources.tables import SCHEMAS, load_table
from prodlytics.sources.warehouse import overwrite_table, read_table, rebalanced

MEMBER_CODE_COLUMNS = ["vip_type", "status", "pay_mode"]
ORDER_CODE_COLUMNS = ["type", "status", "pay_type", "open_type", "pay_method", "pay_origin"]


def copy_table(source: DataFrame, split_by: str, target_path: str, n: int = 4,
               columns: list[str] | None = None) -> DataFrame:
    """Copy ``source`` with ``n`` parallel range readers into a warehouse table, replacing it."""
    overwrite_table(split_copy(source, split_by, n, columns), target_path)
    return read_table(source.sparkSession, target_path)


def numeric_split_import(spark: SparkSession, base_dir: str, n: int = 4,
                         columns: list[str] | None = None,
                         target_path: str | None = None) -> DataFrame:
    """Full parallel copy of the subscription order table, split on its numeric id."""
    src = load_table(spark, base_dir, "sub_orders")
    return copy_table(src, "id", target_path or work_path(spark, "sub_orders_copy"), n, columns)


def text_split_import(spark: SparkSession, base_dir: str, n: int = 4,
                      target_path: str | None = None) -> DataFrame:
    """Full parallel copy of the shop order table, split on its text order number."""
    src = load_table(spark, base_dir, "web_orders")
    return copy_table(src, "order_no", target_path or work_path(spark, "web_orders_copy"), n)


def delimited_text_round_trip(spark: SparkSession, base_dir: str,
                              path: str | None = None) -> DataFrame:
    """Write the member snapshots as delimited text and read them back with their schema."""
    target = path or work_path(spark, "member_snapshots_text")
    write_delimited(load_table(spark, base_dir, "member_snapshots"), target)
    return read_delimited(spark, target, SCHEMAS["member_snapshots"])


def import_normalize(spark: SparkSession, base_dir: str,
                     null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Order lines prepared for delimited storage: codes as text, control characters removed."""
    return pr.normalize_import(load_table(spark, base_dir, "order_lines"),
                               ["type", "pay_type"], null_tokens)


def code_domain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct value of each code column of the member and order replicas."""
    members = pr.code_domains(load_table(spark, base_dir, "member_snapshots"),
                              "member_snapshots", MEMBER_CODE_COLUMNS)
    orders = pr.code_domains(load_table(spark, base_dir, "sub_orders"), "sub_orders",
                             ORDER_CODE_COLUMNS)
    return members.unionByName(orders)


def extract_validity_rules(spark: SparkSession, base_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Apply the extract rules: keep passing rows as each table's cleaned extract and
    failing rows apart, then report rows in, passed and failed per table."""
    root = work_dir or work_path(spark, "extracts")
    reports = []
    for table, rule in pr.EXTRACT_RULES.items():
        checked = pr.valid_rows(load_table(spark, base_dir, table), rule())
        path = f"{root}/{table}"
        rebalanced(checked, "passed").write.mode("overwrite").partitionBy("passed").parquet(path)
        stored = read_table(spark, path, checked.schema)
        reports.append(stored.groupBy().agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count(F.when(F.col("passed"), 1)).alias("rows_passed"),
            F.count(F.when(~F.col("passed"), 1)).alias("rows_failed"))
            .select(F.lit(table).alias("table_name"), "rows_in", "rows_passed", "rows_failed"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
