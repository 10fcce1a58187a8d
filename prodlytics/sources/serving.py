"""Publishing report rows to serving tables.

Serving tables live in an operational database reached over JDBC, or in the
catalog. Modes:

* ``append``   -- add the rows; a retried run adds them again.
* ``overwrite``-- replace the table (drops and recreates it over JDBC).
* ``truncate`` -- empty the table and reload it, keeping its definition and
  indexes, with ``n`` parallel writers.
* :func:`publish_since` -- delete rows dated on or after a day, then append
  only those rows; a rerun repairs a failure between the two steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
                 properties: dict | None = None, n: int = 8) -> None:
    """Write report rows to a database table."""
    props = dict(properties or {})
    w = df.write.option("numPartitions", n)
    if mode == "truncate":
        w.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=props)
    elif mode in ("append", "overwrite"):
        w.jdbc(url, table, mode=mode, properties=props)
    else:
        raise ValueError(f"unknown publish mode {mode!r}")


def _execute_jdbc(spark, url: str, statement: str, properties: dict | None) -> int:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            return int(stmt.executeUpdate(statement))
        finally:
            stmt.close()
    finally:
        conn.close()


def publish_since(df: DataFrame, url: str, table: str, date_column: str, since,
                  properties: dict | None = None, n: int = 8) -> None:
    """Replace the rows dated on or after ``since`` in a database table."""
    _execute_jdbc(df.sparkSession, url,
                  f"DELETE FROM {table} WHERE {date_column} >= DATE '{since}'", properties)
    publish_jdbc(df.where(F.col(date_column) >= F.lit(since)), url, table, "append",
                 properties, n)


def publish_catalog(df: DataFrame, table: str, mode: str = "append", n: int = 8) -> None:
    """Write report rows into an existing catalog table, matching columns by name.

    ``truncate`` replaces the rows with ``INSERT OVERWRITE`` into the existing
    table, which keeps its definition; ``n`` is the number of writers.
    """
    spark = df.sparkSession
    cols = [f.name for f in spark.table(table).schema.fields]
    body = df.select(*cols).repartition(n)
    if mode == "append":
        body.write.insertInto(table, overwrite=False)
    elif mode in ("truncate", "overwrite"):
        body.write.insertInto(table, overwrite=True)
    else:
        raise ValueError(f"unknown publish mode {mode!r}")


def publish_since_table(df: DataFrame, path: str, date_column: str, since) -> None:
    """File-table form of :func:`publish_since`: replace every partition dated on or after
    ``since`` with the rows of ``df`` dated so, clearing such partitions ``df`` lacks."""
    from prodlytics.sources.warehouse import overwrite_partitions, path_exists

    spark = df.sparkSession
    rows = df.where(F.col(date_column) >= F.lit(since))
    values = {r[0] for r in rows.select(date_column).distinct().collect()}
    if path_exists(spark, path):
        old = spark.read.schema(df.schema).parquet(path).where(F.col(date_column) >= F.lit(since))
        values |= {r[0] for r in old.select(date_column).distinct().collect()}
    overwrite_partitions(rows, path, date_column, sorted(values))
