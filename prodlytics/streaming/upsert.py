"""Tables that streams keep current by key, and reading their rows.

Every batch is aggregated alone and stored beside the table. Rows of one key are put
together when they are read, so the stream itself keeps no state that grows with the keys.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from prodlytics.sources.tables import SCHEMAS, table_path
from prodlytics.sources.warehouse import child_folders, delete_path, path_exists

MERGE_SHARE = 0.5  # changes, against the whole table, from which they are merged into it
LEAST_CHANGES = 100_000  # rows of changes that are never worth merging
MOST_CHANGES = 100  # batches of changes that a reader has to look through
RUN = "stored_run"  # counts how often the feed was read from its start

Merge = dict[str, Callable[[str], Column]]  # how the values of a key's rows are put together


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base_dir`` as a stream of arriving Parquet files.

    A table stored as a folder is streamed as that folder; a table stored as
    one file is picked out of ``base_dir`` by its file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _version(name: str) -> tuple[int, bool]:
    """Running number of a folder, and whether it holds the whole table as of that number."""
    kind, number = name.split("=")
    return int(number.split(".")[0]), kind == "table"


def _versions(spark: SparkSession, sink_path: str, before: int | None = None) -> list[str]:
    """Folders that make up the current table, the newest last: a whole table and the changes since."""
    found = sorted((f for f in child_folders(spark, sink_path) if f.startswith(("table=", "changes="))), key=_version)
    found = [f for f in found if (before is None or _version(f)[0] < before)
             and path_exists(spark, f"{sink_path}/{f}/_SUCCESS")]
    whole = [i for i, f in enumerate(found) if _version(f)[1]]
    return found[whole[-1]:] if whole else found


def _newest(spark: SparkSession, sink_path: str, folders: list[str], schema: T.StructType, keys: list[str],
            merge: Merge | None) -> DataFrame:
    """One row for each key, with the run that it comes from.

    With ``merge`` that is what all rows of the key's last run give together, otherwise the row
    in the last folder that holds the key. Rows are exchanged once, by key.
    """
    stored = T.StructType([*schema, T.StructField(RUN, T.LongType())])
    names = stored.names
    parts = [spark.read.schema(stored).parquet(f"{sink_path}/{f}").withColumn("version", F.lit(i))
             for i, f in enumerate(folders)]
    if len(parts) == 1:
        return parts[0].select(*names)
    values = [c for c in names if c not in keys]
    rows = reduce(DataFrame.union, parts).repartition(*keys)
    if merge:
        rows = rows.groupBy(*keys, RUN).agg(*(merge[c](c).alias(c) for c in values if c != RUN))
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), RUN if merge else "version").alias("row"))
    return newest.select(*(c if c in keys else F.col("row")[c].alias(c) for c in names))


def _run(stored: list[str], query: str) -> int:
    """Number of the run that ``query`` is: a new one unless it stored changes before."""
    runs = {f.split(".")[2]: int(f.split(".")[1]) for f in stored if f.startswith("changes=")}
    return runs.get(query, max(runs.values(), default=-1) + 1)


def _query_id(checkpoint_path: str):
    """What tells the batches of one checkpoint from those of another with the same numbers."""
    return lambda spark: json.loads(spark.read.text(f"{checkpoint_path}/metadata").first()[0])["id"]


def _merge_batch(sink_path: str, keys: list[str], query_id: Callable[[SparkSession], str],
                 aggregate: Callable[[DataFrame], DataFrame] | None = None, merge: Merge | None = None):
    """Writer of one batch: its rows, aggregated by key, are stored beside the table as changes.

    A batch so writes no more rows than it has. Once the changes since the last whole table
    are more than ``LEAST_CHANGES`` rows and a ``MERGE_SHARE`` of it, a new whole table
    is written. Every batch has folders of its own, so a repeated batch writes the same again.
    Folders that a whole table replaces are deleted if this run wrote them; those of earlier runs stay.
    """
    made = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = aggregate(batch) if aggregate else batch
        spark, schema = batch.sparkSession, batch.schema
        query = query_id(spark).replace(" ", "-")
        stored = [f for f in child_folders(spark, sink_path) if f.startswith(("table=", "changes="))]
        again = [_version(f)[0] for f in stored if f.endswith(f".{query}.{batch_id}")]
        number = again[0] if again else max((_version(f)[0] for f in stored), default=-1) + 1
        run = _run(stored, query)
        changes = f"{sink_path}/changes={number}.{run}.{query}.{batch_id}"
        batch.withColumn(RUN, F.lit(run).cast("long")).write.mode("overwrite").parquet(changes)
        folders = _versions(spark, sink_path, number + 1)
        sizes = [spark.read.schema(schema).parquet(f"{sink_path}/{f}").count() for f in folders]
        whole = sizes[0] if _version(folders[0])[1] else 0
        made.append((number, changes))
        if len(folders) >= MOST_CHANGES or sum(sizes) - whole > max(LEAST_CHANGES, MERGE_SHARE * whole):
            _newest(spark, sink_path, folders, schema, keys, merge).write.mode("overwrite") \
                .parquet(f"{sink_path}/table={number}")
            for old in [m for m in made if m[0] < number]:
                delete_path(spark, old[1])
                made.remove(old)
            made.append((number, f"{sink_path}/table={number}"))
    return write


def start_upsert(updates: DataFrame, sink_path: str, checkpoint_path: str, keys: list[str],
                 available_now: bool = True,
                 processing_time: str | None = None, name: str | None = None,
                 aggregate: Callable[[DataFrame], DataFrame] | None = None,
                 merge: Merge | None = None) -> StreamingQuery:
    """Start storing the rows of a stream by key in the table at ``sink_path``.

    ``aggregate`` turns a batch into one row for each of its keys, and ``merge`` puts a key's rows
    of several batches together. Without them the last row of a key replaces earlier ones.
    A feed read again with a new checkpoint replaces the keys it holds and adds nothing to them.
    With ``available_now`` the query processes what has arrived and
    stops; otherwise it runs with ``processing_time`` triggers until stopped.
    """
    w = (updates.writeStream.outputMode("update")
         .foreachBatch(_merge_batch(sink_path, keys, _query_id(checkpoint_path), aggregate, merge))
         .option("checkpointLocation", checkpoint_path))
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def current_rows(spark: SparkSession, sink_path: str, schema: T.StructType, keys: list[str],
                 merge: Merge | None = None) -> DataFrame:
    """The current row of every key, with the columns of ``schema``."""
    folders = _versions(spark, sink_path)
    if not folders:
        return spark.createDataFrame([], schema)
    return _newest(spark, sink_path, folders, schema, keys, merge).select(*schema.names)
