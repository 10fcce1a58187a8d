"""Warehouse writes: replace a partition, replace a table, append, register a table.

Tables are folders of Parquet (or ORC) files partitioned by a date column, as
``<path>/<column>=<yyyy-MM-dd>/``. Replacing a partition writes straight into
that partition's folder with ``mode("overwrite")``, so:

* only the named partition changes, whatever else the table holds;
* an empty result still clears the partition (a dynamic overwrite would
  leave the stale rows in place);
* a rerun writes the same files again, so reruns are safe.

Spark's commit protocol makes each write tolerant of lost executors: task
output becomes visible only when the job commits. A finished partition holds the
marker file ``_SUCCESS``; one without it was interrupted and is not read.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.session import work_path


def partition_path(path: str, column: str, value) -> str:
    return f"{path.rstrip('/')}/{column}={value}"


def overwrite_partition(df: DataFrame, path: str, column: str, value,
                        fmt: str = "parquet") -> None:
    """Replace partition ``column=value`` of the table at ``path`` with ``df``.

    ``df`` may carry ``column``; its rows must all hold ``value`` there.
    """
    body = df.drop(column) if column in df.columns else df
    body.write.mode("overwrite").format(fmt).save(partition_path(path, column, value))


def overwrite_partitions(df: DataFrame, path: str, column: str,
                         values: Iterable, fmt: str = "parquet") -> None:
    """Replace partitions ``values`` of ``column`` with the rows of ``df``, in one write.

    Partitions present in ``df`` are replaced by a dynamic overwrite; listed
    partitions that ``df`` has no rows for are cleared. Other partitions are
    left untouched.
    """
    values = list(values)
    df = df.where(F.col(column).isin(values)).persist()
    try:
        present = {r[0] for r in df.select(column).distinct().collect()}
        if present:
            (rebalanced(df, column).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(column).format(fmt).save(path))
            for v in present:
                mark_finished(df.sparkSession, partition_path(path, column, v))
        empty = df.limit(0).drop(column)
        for v in values:
            target = partition_path(path, column, v)
            if v not in present and path_exists(df.sparkSession, target):
                empty.write.mode("overwrite").format(fmt).save(target)
    finally:
        df.unpersist()


def rebalanced(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` redistributed for a write partitioned by ``columns``.

    The rebalance hint hash-distributes rows by the partition columns and lets
    adaptive execution merge small groups and split large ones at the advisory
    partition size, so each task writes a few files of reasonable size instead
    of every task writing a small file into every partition.
    """
    return df.hint("rebalance", *columns)


def replace_named_partitions(df: DataFrame, path: str, columns: list[str],
                             keys: Iterable[tuple]) -> None:
    """Replace the partitions ``keys`` (values of ``columns``) with the rows of ``df``.

    Partitions named in ``keys`` that ``df`` has no rows for are cleared, so a rerun with
    an empty result leaves nothing old behind. Partitions not named and not in ``df`` stay.
    """
    df = df.persist()
    try:
        present = {tuple(map(str, r)) for r in df.select(*columns).distinct().collect()}
        if present:
            (rebalanced(df, *columns).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))
        for key in keys:
            target = path.rstrip("/") + "".join(f"/{c}={v}" for c, v in zip(columns, key))
            if tuple(map(str, key)) not in present and path_exists(df.sparkSession, target):
                df.limit(0).drop(*columns).write.mode("overwrite").parquet(target)
    finally:
        df.unpersist()


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once in the shared work folder, for results that are used more than once."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: str | list[str] | None = None) -> None:
    """Replace a whole table with ``df``."""
    if partition_by:
        columns = [partition_by] if isinstance(partition_by, str) else partition_by
        rebalanced(df, *columns).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .format(fmt).partitionBy(*columns).save(path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a table written by this module, with an optional declared schema.

    A table with a declared schema that was never written (every write so far
    had no rows) reads as empty.
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_partition(spark: SparkSession, path: str, column: str, value,
                   schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one partition; raise ``FileNotFoundError`` if no write of it finished."""
    p = partition_path(path, column, value)
    if not path_exists(spark, f"{p}/_SUCCESS"):
        raise FileNotFoundError(f"partition {column}={value} is missing or unfinished under {path}")
    body_schema = None
    if schema is not None:
        body_schema = T.StructType([f for f in schema.fields if f.name != column])
    df = read_table(spark, p, body_schema, fmt)
    return df.withColumn(column, F.lit(value))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly under ``path``; nothing if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def mark_finished(spark: SparkSession, path: str) -> None:
    """Put the marker of a finished write into a partition's folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   partitioned: bool = True) -> None:
    """Register files at ``path`` as an external catalog table and pick up its partitions."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def write_table(df: DataFrame, name: str, path: str, fmt: str = "orc",
                partition_by: str | None = None, partition_value=None) -> None:
    """Store ``df`` as an external catalog table at ``path``.

    With ``partition_value`` only that partition is replaced; otherwise the
    whole table is.
    """
    spark = df.sparkSession
    if partition_by and partition_value is not None:
        overwrite_partition(df, path, partition_by, partition_value, fmt)
    else:
        overwrite_table(df, path, fmt, partition_by)
    register_table(spark, name, path, fmt, partitioned=bool(partition_by))
