"""Connected components, and comparing the members of shared buckets in bounded cells."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlytics.operators.groups import connected_components
from prodlytics.session import work_path

CELL_ROWS = 2048


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder, so that lost executors cost nothing."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merged_components(joined: DataFrame, links: DataFrame) -> DataFrame:
    """``joined``, the result of :func:`connected_components`, after adding ``links``.

    Only whole components are searched again, and nothing is where no link was added.
    """
    links = stored(links.select("a", "b"), "added")
    if links.isEmpty():
        return joined
    of = lambda c: joined.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b"))
    wider = stored(connected_components(between), "wider")
    moved = joined.join(wider.select(F.col("node").alias("component"), F.col("component").alias("wide")), "component", "left")
    return moved.select("node", F.coalesce("wide", "component").alias("component")).union(
        wider.join(joined, "node", "left_anti").select("node", "component"))


def shared_cells(keys: DataFrame, cell_rows: int = CELL_ROWS, every: bool = False) -> DataFrame:
    """Members of every bucket that holds more than one node, dealt out in cells.

    ``keys`` has ``bucket`` and ``node``. Unless ``every`` bucket is asked for, one of
    those with the same members is enough and the others are left out. A bucket of up to ``cell_rows`` nodes is one
    cell. A larger one is cut into blocks, and every two blocks meet in one cell, so all
    pairs of the bucket can be compared and no task gets more than two blocks at a time.
    """
    crowded = keys.groupBy("bucket").agg(
        F.count("*").alias("m"), F.bit_xor(F.xxhash64("node")).alias("who")).where("m > 1")
    crowded = crowded.drop("who") if every else (
        crowded.groupBy("m", "who").agg(F.min("bucket").alias("bucket")).drop("who"))
    blocks = F.ceil(F.col("m") / cell_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (keys.join(crowded, "bucket").withColumn("blocks", blocks)
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cell", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
            .drop("blocks", "other"))


def by_cell(cells: DataFrame, compare: Callable[[pa.RecordBatch], Iterator[tuple]],
            schema: str) -> DataFrame:
    """Rows that ``compare`` makes from each cell, given as one Arrow table."""
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            bucket, cell = (batch.column(c).to_numpy() for c in ("bucket", "cell"))
            last = (bucket != bucket[-1]) | (cell != cell[-1])
            if not last.any() and len(held) > 1 and _key(held[0]) == (bucket[-1], cell[-1]):
                continue
            cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            held[-1] = batch.slice(0, cut)
            yield from _compared(held, compare, names)
            held = [batch.slice(cut)]
        yield from _compared(held, compare, names)

    return (cells.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
            .mapInArrow(run, schema))


def _key(batch: pa.RecordBatch) -> tuple:
    return batch.column("bucket")[0].as_py(), batch.column("cell")[0].as_py()


def _compared(held: list[pa.RecordBatch], compare, names: list[str]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(held).combine_chunks() if held else None
    if not rows:
        return
    bucket, cell = (rows.column(c).to_numpy() for c in ("bucket", "cell"))
    cut = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(cell) != 0)) + 1
    columns = compare(rows.to_batches()[0], np.concatenate([[0], cut, [len(bucket)]]))
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def fixed_rows(column: pa.Array, dtype) -> np.ndarray:
    """A binary column whose values have one length, as the rows of a matrix."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64 if column.type == pa.large_binary() else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].reshape(len(column), -1).view(dtype)
