"""Parallel copies of operational tables into the warehouse.

A copy is split into ``n`` disjoint key ranges read in parallel, NULL keys
included, so every source row lands exactly once whatever the
spread of keys. The same split rules drive both JDBC sources
(:func:`import_table`, :func:`import_query`) and any other DataFrame source
(:func:`split_copy`), e.g. a replica landed as files.

Incremental imports (:func:`import_increment`) append rows whose id is above
the target's high-water mark; changed old rows are not picked up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def numeric_bounds(lo: int, hi: int, n: int) -> list[int]:
    """``n - 1`` increasing split points between ``lo`` and ``hi``."""
    if n <= 1 or hi <= lo:
        return []
    step = (hi - lo) / n
    points = sorted({lo + int(step * i) for i in range(1, n)})
    return [p for p in points if lo < p <= hi]


def text_bounds_query(table: str, column: str, n: int, cast: str | None = None) -> str:
    """Query for the split points that cut ``table`` into ``n`` equal ranges of a text key.

    The database orders the keys itself, so the ranges are disjoint under its own rules
    for comparing text, such as those that ignore case.
    """
    key = f"CAST({column} AS {cast})" if cast else column
    return (f"(SELECT tile, MIN(k) AS lo FROM (SELECT {key} AS k, NTILE({n}) OVER (ORDER BY {key}) AS tile "
            f"FROM {table} WHERE {column} IS NOT NULL) t GROUP BY tile) b")


def range_predicates(column: str, bounds: list) -> list[Column]:
    """Disjoint predicates covering every non-NULL value, plus one for NULL."""
    c = F.col(column)
    preds: list[Column] = []
    if not bounds:
        preds.append(c.isNotNull())
    else:
        preds.append(c < F.lit(bounds[0]))
        for a, b in zip(bounds, bounds[1:]):
            preds.append((c >= F.lit(a)) & (c < F.lit(b)))
        preds.append(c >= F.lit(bounds[-1]))
    preds.append(c.isNull())
    return preds


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def range_predicate_sql(column: str, bounds: list, cast: str | None = None) -> list[str]:
    """The predicates of :func:`range_predicates` as SQL text for a JDBC source.

    ``cast`` wraps the column (e.g. ``VARCHAR(255)``) for databases that cannot
    compare their long-text type directly.
    """
    c = f"CAST({column} AS {cast})" if cast else column
    if not bounds:
        preds = [f"{c} IS NOT NULL"]
    else:
        preds = [f"{c} < {_sql_literal(bounds[0])}"]
        for a, b in zip(bounds, bounds[1:]):
            preds.append(f"{c} >= {_sql_literal(a)} AND {c} < {_sql_literal(b)}")
        preds.append(f"{c} >= {_sql_literal(bounds[-1])}")
    preds.append(f"{column} IS NULL")
    return preds


def split_copy(source: DataFrame, split_by: str, n: int = 4,
               columns: list[str] | None = None) -> DataFrame:
    """Copy ``source`` in ``n`` ranges of ``split_by``, every row exactly once.

    A text key is cut at its own quantiles, which Spark samples, in one scan. For other
    keys one aggregate gives the least and greatest value; each range, and the rows with
    a NULL key, are a filtered scan that the source can push down.
    """
    if dict(source.dtypes)[split_by] == "string":
        return source.repartitionByRange(n, split_by).select(*(columns or source.columns))
    lo, hi = source.agg(F.min(split_by), F.max(split_by)).first()
    bounds = numeric_bounds(lo, hi, n) if lo is not None else []
    proj = source.select(*(columns or source.columns))
    if split_by not in proj.columns:
        readers = [source.where(p).select(*(columns or source.columns))
                   for p in range_predicates(split_by, bounds)]
    else:
        readers = [proj.where(p) for p in range_predicates(split_by, bounds)]
    return reduce(DataFrame.unionAll, readers)


def import_table(spark: SparkSession, url: str, table: str, split_by: str,
                 n: int = 4, columns: list[str] | None = None,
                 properties: dict | None = None, text_key: bool = False,
                 cast: str | None = None) -> DataFrame:
    """Parallel JDBC import of a table (or of some of its columns).

    Numeric keys use Spark's partitioned JDBC read (its first range also
    takes NULL keys); text keys use explicit disjoint predicates and one
    ``IS NULL`` reader. Bounds come from a query the database answers.
    """
    props = dict(properties or {})
    if text_key:
        tiles = spark.read.jdbc(url, text_bounds_query(table, split_by, n, cast), properties=props)
        bounds = [lo for _, lo in sorted(tuple(r) for r in tiles.collect())][1:]
        df = spark.read.jdbc(url, table, predicates=range_predicate_sql(split_by, bounds, cast),
                             properties=props)
        return df.select(*columns) if columns else df
    bounds_q = f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}) b"
    lo, hi = spark.read.jdbc(url, bounds_q, properties=props).first()
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=split_by, lowerBound=int(lo),
                             upperBound=int(hi) + 1, numPartitions=n, properties=props)
    return df.select(*columns) if columns else df


def import_query(spark: SparkSession, url: str, query: str, split_by: str, n: int = 4,
                 properties: dict | None = None) -> DataFrame:
    """Parallel import of a query run by the source database (joins pushed to the source)."""
    return import_table(spark, url, f"({query}) q", split_by, n, properties=properties)


def increment(source: DataFrame, target: DataFrame, check_column: str = "id") -> DataFrame:
    """Rows of ``source`` above the greatest ``check_column`` of ``target``.

    The mark is one aggregate over the target; the filter on the source is a
    plain comparison with a literal, so it is pushed to the source's scan.
    """
    mark = target.agg(F.max(check_column)).first()[0]
    if mark is None:
        return source
    return source.where(F.col(check_column) > F.lit(mark))


def import_increment(source: DataFrame, target_path: str, check_column: str = "id",
                     fmt: str = "parquet") -> int:
    """Append new source rows to the replica at ``target_path``; returns rows appended.

    Safe to rerun: a second run with no new source rows appends nothing.
    """
    spark = source.sparkSession
    target = spark.read.schema(source.schema).format(fmt).load(target_path)
    new = increment(source, target, check_column).persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").format(fmt).save(target_path)
        return n
    finally:
        new.unpersist()
