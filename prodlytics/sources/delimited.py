"""Warehouse delimited text: fields split by byte 0x01, one row per line, ``\\N`` for NULL.

The format has no quoting and no escaping, so it keeps the empty string, the
text ``null``, and leading or trailing spaces apart from NULL, which Spark's
``csv`` source does not. Values must not contain 0x01, newline or carriage
return; run :func:`prodlytics.operators.prepare.normalize_import` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD_SEPARATOR = "\u0001"
NULL_TOKEN = "\\N"


def to_delimited_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: fields as text joined by 0x01, NULL as ``\\N``."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BinaryType):
            text = F.base64(c)
        else:
            text = c.cast("string")
        fields.append(F.coalesce(text, F.lit(NULL_TOKEN)))
    return df.select(F.concat_ws(FIELD_SEPARATOR, *fields).alias("value"))


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite",
                    compression: str | None = None) -> None:
    """Write ``df`` as delimited text files under folder ``path``."""
    w = to_delimited_lines(df).write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def parse_delimited(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse a ``value`` text column of delimited rows into ``schema``."""
    parts = F.split(F.col("value"), FIELD_SEPARATOR, -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        raw = F.when(raw == F.lit(NULL_TOKEN), F.lit(None)).otherwise(raw)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.unbase64(raw).alias(f.name))
        else:
            cols.append(raw.cast(f.dataType).alias(f.name))
    return lines.select(*cols)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text under ``path`` with a declared schema.

    ``lineSep`` is fixed to a newline so a carriage return stays data.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return parse_delimited(lines, schema)
