"""Customer records that belong to one person, although ids or addresses differ.

Agreeing on a value is evidence that grows with how rare the value is: its bits are the
logarithm of one over its share of the records. Two records are linked when they agree on an
identifying field, or on several others whose bits add up to more than chance would
give among so many records.

No pairs are compared. Each record is filed under every smallest set of its values that is
evidence enough, and records in the same file are linked. A value that a third of all
records share is never enough by itself, so no file grows with it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodlytics.operators.groups import connected_components
from prodlytics.sources.warehouse import kept

IDENTIFYING = ["uid", "email"]
SUPPORTING = ["username", "register_time", "reg_country", "language", "register_platform"]
FALSE_LINKS = 0.01  # links by chance that are accepted per record
TEST_ACCOUNTS = 99999999999  # and above


def clean_fields(records: DataFrame) -> DataFrame:
    """``record`` (shard and id) and the compared fields as text; values that say nothing are null.

    Case, outer spaces and the tag of an address (``me+shop@...``) make no difference.
    """
    text = lambda c: F.lower(F.trim(c))
    email = F.regexp_replace(text("email"), r"\+[^@]*@", "@")
    country = F.when(text("reg_country") != "unknown", text("reg_country"))
    plain = [F.col(c).cast("string").alias(c) for c in ("uid", "register_time", "language")]
    filled = lambda c, name: F.when(c != "", c).alias(name)
    return records.where(F.col("uid") < TEST_ACCOUNTS).select(
        F.struct("id", "shard").alias("record"), *plain, filled(email, "email"), filled(text("username"), "username"),
        filled(country, "reg_country"), filled(text("register_platform"), "register_platform")).distinct()


def _value_bits(fields: DataFrame, records: int) -> DataFrame:
    """``record`` and ``bits``, a map from supporting fields to the rarity of their values."""
    values = fields.select("record", F.explode(F.map_from_arrays(
        F.array(*map(F.lit, SUPPORTING)), F.array(*SUPPORTING))).alias("field", "value")).where("value is not null")
    bits = values.groupBy("field", "value").agg(F.log2(F.lit(records) / F.count("*")).alias("bits"))
    return values.join(bits, ["field", "value"]).groupBy("record").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "bits"))).alias("bits"))


def _files(enough: float) -> Column:
    """The files of a record: one for each smallest sufficient set of its values."""
    def file(names: tuple[str, ...]) -> Column:
        return F.to_json(F.struct(F.lit(",".join(names)).alias("fields"), *names))
    out = [F.when(F.col(c).isNotNull(), file((c,))) for c in IDENTIFYING]
    for size in range(1, len(SUPPORTING) + 1):
        for names in combinations(SUPPORTING, size):
            bits = [F.col("bits")[c] for c in names]
            total = sum(bits[1:], bits[0])  # null if a value is missing
            smallest = [total - b < enough for b in bits]
            test = total >= enough
            for s in smallest:
                test = test & s
            out.append(F.when(test, file(names)))
    return F.array_compact(F.array(*out))


def link_records(customers: DataFrame, false_links: float = FALSE_LINKS) -> DataFrame:
    """``shard``, ``id``, ``uid`` of every customer record with ``person_id`` and ``records``.

    ``person_id`` is the least record id of the person, ``records`` how many records the
    person has. Copies of a record count once; test accounts are left out.
    """
    fields = kept(clean_fields(customers), "customer-fields")
    records = max(fields.count(), 1)
    # Among n records there are n/2 pairs per record, and b bits agree by chance once in 2**b.
    enough = F.log2(F.lit(records / 2 / false_links))
    filed = kept(fields.join(_value_bits(fields, records), "record", "left").withColumn("enough", enough)
                 .select("record", F.explode(_files(F.col("enough"))).alias("file")), "customer-files")
    least = filed.groupBy("file").agg(F.min("record").alias("first"), F.count("*").alias("n")).where("n > 1")
    people = connected_components(filed.join(least, "file").select(F.col("record").alias("a"), F.col("first").alias("b")))
    known = fields.select("record", F.col("uid").cast("long").alias("uid")).distinct().join(
        people.withColumnRenamed("node", "record"), "record", "left").withColumn("person", F.coalesce("component", "record"))
    sizes = known.groupBy("person").agg(F.count_distinct("record").alias("records"))
    return known.join(sizes, "person").select("record.shard", "record.id", "uid", F.col("person.id").alias("person_id"), "records")
