import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.operators.prepare import code_domains, normalize_import
from prodlytics.sources.delimited import read_delimited, write_delimited
from prodlytics.sources.imports import (
    import_increment, numeric_bounds, range_predicate_sql, split_copy, text_bounds_query,
)

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("s", T.StringType()),
                       T.StructField("d", T.DecimalType(10, 2)), T.StructField("day", T.DateType())])


def test_delimited_round_trip_keeps_nulls_blanks_and_text(spark, scratch):
    rows = [(1, None, None, None), (2, "", 1.5, None), (3, " a ", -2.0, None), (4, "null", 0.0, None),
            (5, "Café ☕" * 500, 3.0, None), (5, "Café ☕" * 500, 3.0, None), (None, "\\", 1.0, None)]
    df = spark.createDataFrame(rows, "id long, s string, d double, day date").select(
        "id", "s", F.col("d").cast("decimal(10,2)").alias("d"), "day")
    write_delimited(df, scratch + "/t")
    back = read_delimited(spark, scratch + "/t", SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_split_copy_holds_every_row_once(spark):
    ids = [None, None, 1, 1, 2, 3, 10**12] + [5] * 50
    df = spark.createDataFrame([(i, str(i) if i else None) for i in ids], "id long, k string")
    for n in (1, 2, 4, 7):
        assert sorted(split_copy(df, "id", n).collect(), key=str) == sorted(df.collect(), key=str)
        assert sorted(split_copy(df, "k", n).collect(), key=str) == sorted(df.collect(), key=str)


def test_split_bounds_are_increasing_and_disjoint():
    b = numeric_bounds(0, 100, 4)
    assert b == sorted(set(b)) and all(0 < x <= 100 for x in b)


def test_text_keys_with_a_long_common_start_fill_every_range(spark):
    df = spark.createDataFrame([(f"order-2024-{i:05d}",) for i in range(2000)] + [(None,)], "k string")
    parts = split_copy(df, "k", 4).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 4 and sum(r["count"] for r in parts) == 2001
    assert max(r["count"] for r in parts) < 1000


def test_text_ranges_hold_each_key_once_where_case_is_ignored():
    db = duckdb.connect()
    db.execute("create table t (k varchar collate nocase)")
    keys = ["Apple1", "apple2", "banana", "Kilo", "kilo", "Zulu", "mike", None, "it's", "echo"]
    db.executemany("insert into t values (?)", [[k] for k in keys])
    tiles = db.execute(f"select * from {text_bounds_query('t', 'k', 4)}").fetchall()
    bounds = [lo for _, lo in sorted(tiles)][1:]
    assert len(bounds) == 3
    found = [r[0] for p in range_predicate_sql("k", bounds)
             for r in db.execute(f"select k from t where {p}").fetchall()]
    assert sorted(found, key=str) == sorted(keys, key=str)


def test_increment_appends_only_new_ids(spark, scratch):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    target.write.parquet(scratch + "/r")
    source = spark.createDataFrame([(1, "a"), (2, "changed"), (3, "c"), (4, "d"), (5, "e")],
                                   "id long, v string")
    assert import_increment(source, scratch + "/r") == 2
    assert import_increment(source, scratch + "/r") == 0
    got = sorted(tuple(r) for r in spark.read.parquet(scratch + "/r").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]


def test_normalize_removes_control_characters_only(spark):
    df = spark.createDataFrame([(1, " a\nb\r\x01c ", "null")], "type int, t string, u string")
    r = normalize_import(df, ["type"]).first()
    assert (r.type, r.t, r.u) == ("1", " abc ", "null")
    assert normalize_import(df, ["type"], ("null",)).first().u is None


def test_code_domains_keep_exact_values(spark):
    df = spark.createDataFrame([("1",), (" 1",), ("null",), (None,), ("1",)], "c string")
    got = {(r.value, r.rows) for r in code_domains(df, "t", ["c"]).collect()}
    assert got == {("1", 2), (" 1", 1), ("null", 1), (None, 1)}


def test_jdbc_split_predicates_are_disjoint_and_cover_nulls():
    preds = range_predicate_sql("order_no", ["b", "m"], cast="VARCHAR(64)")
    assert preds == ["CAST(order_no AS VARCHAR(64)) < 'b'",
                     "CAST(order_no AS VARCHAR(64)) >= 'b' AND CAST(order_no AS VARCHAR(64)) < 'm'",
                     "CAST(order_no AS VARCHAR(64)) >= 'm'",
                     "order_no IS NULL"]
    assert range_predicate_sql("k", []) == ["k IS NOT NULL", "k IS NULL"]
    assert range_predicate_sql("k", ["it's"])[0] == "k < 'it''s'"


class DuckSource:
    """Stands for a session whose JDBC reads a DuckDB connection answers."""

    def __init__(self, spark, con):
        self.spark, self.con, self.read = spark, con, self

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.ranges = (column, lowerBound, upperBound, numPartitions)
        return self.spark.createDataFrame(self.con.execute(f"SELECT * FROM {table}").df())
