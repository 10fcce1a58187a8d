"""Partition and serving-table write semantics."""

from datetime import date

from pyspark.sql import functions as F

from prodlytics.plans import devices
from prodlytics.sources.serving import publish_since_table
from prodlytics.sources.warehouse import overwrite_partitions, overwrite_table, read_table

D1_, D2_, D3_ = date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3)


def rows(spark, data):
    return spark.createDataFrame(data, "stat_date date, v long")


def test_listed_partitions_without_rows_are_cleared(spark, scratch):
    overwrite_partitions(rows(spark, [(D1_, 1), (D2_, 2), (D3_, 3)]), scratch, "stat_date",
                         [D1_, D2_, D3_])
    overwrite_partitions(rows(spark, [(D2_, 20)]), scratch, "stat_date", [D2_, D3_])
    got = sorted(tuple(r) for r in read_table(spark, scratch).select("stat_date", "v").collect())
    assert got == [(D1_, 1), (D2_, 20)]


def test_publish_since_replaces_only_recent_rows(spark, scratch):
    publish_since_table(rows(spark, [(D1_, 1), (D2_, 2), (D3_, 3)]), scratch, "stat_date", D1_)
    publish_since_table(rows(spark, [(D1_, 9), (D2_, 20)]), scratch, "stat_date", D2_)
    publish_since_table(rows(spark, [(D1_, 9), (D2_, 20)]), scratch, "stat_date", D2_)
    got = sorted(tuple(r) for r in read_table(spark, scratch).select("stat_date", "v").collect())
    assert got == [(D1_, 1), (D2_, 20)]


def test_history_backfill_replaces_only_chosen_device_types(spark, scratch):
    reports = spark.createDataFrame(
        [("new", "day", D1_, "x", "a_win", "1", 5), ("new", "day", D1_, "x", "b_mac", "1", 7)],
        "metric string, grain string, stat_date date, show_date string, dev_type string, "
        "app_version string, count long")
    devices.replace_product_rows(reports, scratch)
    update = reports.withColumn("count", F.lit(1).cast("long"))
    devices.replace_product_rows(update, scratch, dev_types=["a_win"])
    got = {r.dev_type: r["count"] for r in spark.read.parquet(scratch).collect()}
    assert got == {"a_win": 1, "b_mac": 7}
    devices.replace_product_rows(update.limit(0), scratch, dev_types=["a_win"])
    assert [r.dev_type for r in spark.read.parquet(scratch).collect()] == ["b_mac"]


def test_external_orc_table_partition_replace(spark, scratch):
    from prodlytics.sources.warehouse import write_table
    df = spark.createDataFrame([("a", D1_), ("b", D1_)], "devid string, day date")
    write_table(df, "registry_write_test", scratch + "/reg", "orc", "day", D1_)
    write_table(df.limit(1).withColumn("day", F.lit(D2_)), "registry_write_test",
                scratch + "/reg", "orc", "day", D2_)
    write_table(df.where("devid = 'b'"), "registry_write_test", scratch + "/reg", "orc", "day", D1_)
    got = sorted((r.devid, r.day) for r in spark.table("registry_write_test").collect())
    assert got == [("a", D2_), ("b", D1_)]
    assert spark.table("registry_write_test").where(F.col("day") == D2_).count() == 1


def test_interrupted_partition_is_not_read(spark, scratch):
    """A partition folder without the marker of a finished write counts as missing."""
    from pathlib import Path

    import pytest

    from prodlytics.sources.warehouse import overwrite_partition, read_partition

    overwrite_partition(rows(spark, [(D1_, 1)]), scratch, "stat_date", D1_)
    overwrite_partitions(rows(spark, [(D2_, 2)]), scratch, "stat_date", [D2_])
    assert read_partition(spark, scratch, "stat_date", D1_).count() == 1
    assert read_partition(spark, scratch, "stat_date", D2_).count() == 1
    Path(scratch, f"stat_date={D2_}", "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        read_partition(spark, scratch, "stat_date", D2_)


def test_named_partition_without_rows_is_cleared(spark, scratch):
    from prodlytics.sources.warehouse import replace_named_partitions

    both = rows(spark, [(D1_, 1), (D2_, 2)])
    replace_named_partitions(both, scratch, ["stat_date"], [(D1_,), (D2_,)])
    replace_named_partitions(both.limit(0), scratch, ["stat_date"], [(D2_,)])
    left = spark.read.parquet(scratch).collect()
    assert [r.stat_date for r in left] == [D1_]


def test_replacing_a_table_leaves_no_old_partition(spark, scratch):
    """Whatever the session says about overwriting partitions."""
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        overwrite_table(rows(spark, [(D1_, 1), (D2_, 2)]), scratch, partition_by="stat_date")
        overwrite_table(rows(spark, [(D3_, 3)]), scratch, partition_by="stat_date")
    finally:
        spark.conf.set(mode, before)
    assert [r.stat_date for r in read_table(spark, scratch).collect()] == [D3_]
