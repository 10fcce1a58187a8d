"""Which accounts, devices and browser cookies belong to the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlytics.operators.groups import connected_components

MOST_ACCOUNTS = 50  # a device or cookie with more accounts is shared by many people


def id_links(client_log: DataFrame, web_log: DataFrame) -> DataFrame:
    """Distinct ``kind``, ``id``, ``account``: devices and cookies with the accounts used on them.

    Rows without one of the two ids, or with an empty one, link nothing.
    """
    def links(log: DataFrame, kind: str) -> DataFrame:
        return log.where("devid != '' and wsid != ''").select(
            F.lit(kind).alias("kind"), F.col("devid").alias("id"), F.col("wsid").alias("account")).distinct()
    return links(client_log, "device").union(links(web_log, "cookie"))


def account_groups(links: DataFrame, most_accounts: int = MOST_ACCOUNTS) -> DataFrame:
    """``kind``, ``id``, ``group_id`` of every id that :func:`id_links` connects.

    Devices and cookies with more than ``most_accounts`` accounts are left out with all their
    links. The others tie their accounts together, over any number of steps. A group is named
    after its least account id in plain text order.

    The search runs on accounts alone: an own device ties an account to nobody, and a device
    with several ties each of them to the least, so most links never enter it.
    """
    own = (links.groupBy("kind", "id").agg(F.count("*").alias("accounts"), F.min("account").alias("least"))
           .where(F.col("accounts") <= most_accounts))
    several = own.where("accounts > 1").select("kind", "id", "least")
    groups = connected_components(links.join(several, ["kind", "id"]).select(
        F.col("account").alias("a"), F.col("least").alias("b")))
    # Every account is the least of one of its devices, or is tied to another account.
    accounts = own.select(F.col("least").alias("account")).union(groups.select("node")).distinct()

    def named(ids: DataFrame, account: str) -> DataFrame:
        return ids.join(groups.withColumnRenamed("node", account), account, "left").select(
            "kind", "id", F.coalesce("component", account).alias("group_id"))
    return named(own.select("kind", "id", "least"), "least").union(
        named(accounts.select(F.lit("account").alias("kind"), F.col("account").alias("id"), "account"), "account"))


def group_sizes(groups: DataFrame) -> DataFrame:
    """``accounts``, ``devices``, ``cookies`` of a group and ``groups``, how many have these numbers."""
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    each = groups.groupBy("group_id").agg(count("account").alias("accounts"), count("device").alias("devices"),
                                          count("cookie").alias("cookies"))
    return each.groupBy("accounts", "devices", "cookies").agg(F.count("*").alias("groups"))
