"""Preparing imported tables: normalisation, shard merges, extract rules, code checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.functions.timecols import timestamp_utc_day

# Characters the delimited warehouse format cannot hold inside a field.
CONTROL_CHARACTERS = "[\\n\\r\\x01]"


def normalize_import(df: DataFrame, as_string: list[str],
                     null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Code columns ``as_string`` as decimal text; newline, carriage return and 0x01 removed
    from every other text column; listed ``null_tokens`` become NULL in text columns.

    Nothing else changes: no trimming, case and Unicode kept. One ``select``.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in as_string:
            c = c.cast("string")
        elif isinstance(f.dataType, T.StringType):
            c = F.regexp_replace(c, CONTROL_CHARACTERS, "")
        if null_tokens and (f.name in as_string or isinstance(f.dataType, T.StringType)):
            c = F.when(c.isin(list(null_tokens)), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


CUSTOMER_COLUMNS = ["uid", "email", "username", "language", "register_platform",
                    "register_time", "activated_platform", "activated_platform_bit", "license",
                    "effects_paid", "subscribed_es", "download_free_es", "is_old_member",
                    "last_visit", "inputtime", "updatetime", "reg_country", "from_brand",
                    "edm_subscribe_status", "from_site"]
TEST_ACCOUNT_UID = 99999999999


def merge_shards(shards: DataFrame | list[DataFrame],
                 max_uid: int = TEST_ACCOUNT_UID) -> DataFrame:
    """Distinct union of customer shards on all columns but the shard, test accounts dropped.

    Rows that differed only in ``id`` stay as separate, identical rows once
    ``id`` is projected away.
    """
    if isinstance(shards, list):
        shards = reduce(DataFrame.unionByName, shards)
    body = shards.drop("shard") if "shard" in shards.columns else shards
    return (body.select("id", *CUSTOMER_COLUMNS).distinct()
            .where(F.col("uid") < F.lit(max_uid))
            .select(*CUSTOMER_COLUMNS))


def non_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.length(F.col(c)) > 0)


# Extract rules of each table: a row passes when its rule holds.
EXTRACT_RULES = {
    "billing": lambda: non_empty("country") & non_empty("order_num") & non_empty("license"),
    "products": lambda: F.col("product_id") > 700,
    "order_lines": lambda: (F.col("uid") > 0) & (F.col("product_id") > 0),
}


def valid_rows(df: DataFrame, rule: Column) -> DataFrame:
    """``df`` with a boolean ``passed`` column: the rule holds (NULL counts as failing)."""
    return df.withColumn("passed", F.coalesce(rule, F.lit(False)))


def code_domains(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Every distinct value of each code column with its row count, in one scan.

    The code columns are unpivoted into (column, value) pairs and counted;
    NULL is a value of its own, and values compare exactly.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    return (df.select(pairs.alias("p"))
            .groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows"))


def installer_events(log: DataFrame) -> DataFrame:
    """Installer log rows with a token: client, product, download and install state, day."""
    return (log.where(F.col("token").isNotNull())
            .select("client_sign", "product_id", "downstate", "installstate", "token",
                    timestamp_utc_day("date").alias("day")))
