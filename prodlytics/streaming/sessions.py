"""Use sessions of each device, kept up to date while the client log arrives.

Every batch first builds the sessions of its own events, then merges them with those still
open from before. A session closes once no later row can reach it: rows arrive in order of
their day and carry events of at most a week before it. Closed sessions are written once and
never read by the stream again, so its work follows the last week, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.functions.timecols import timestamp_utc_day
from prodlytics.operators.devices import dev_type
from prodlytics.session import work_path
from prodlytics.sources.warehouse import child_folders, delete_path, path_exists
from prodlytics.streaming.upsert import stream_table

PAUSE = 30 * 60 * 1_000_000  # a longer pause, in microseconds, starts a new session
LATE_DAYS = 7
SHARED_DEVICE = "0" * 32  # sent by many machines
SESSION = "dev_type string, devid string, session_start timestamp, session_end timestamp, events long"


def session_events(log: DataFrame) -> DataFrame:
    """Single events as sessions without length."""
    at = F.col("log_time")
    return (log.where(F.col("devid").isNotNull() & (F.col("devid") != SHARED_DEVICE) & at.isNotNull()
                      & timestamp_utc_day(at).between(F.date_sub("day", LATE_DAYS), F.col("day")))
            .select(dev_type().alias("dev_type"), "devid", at.alias("session_start"), at.alias("session_end"),
                    F.lit(1).cast("long").alias("events")))


def merged_sessions(parts: DataFrame) -> DataFrame:
    """Sessions from parts of sessions: those of a device with no longer pause between them are one.

    Parts are exchanged and sorted once. Each session is its first part, which knows what came
    before it; what the next session's first part knows beyond that is the session's own.
    """
    w = Window.partitionBy("dev_type", "devid").orderBy("session_start", "session_end")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    device = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = parts.select(
        "dev_type", "devid", "session_start", "session_end",
        F.max("session_end").over(before).alias("reached"),
        F.coalesce(F.sum("events").over(before), F.lit(0)).alias("counted"),
        F.max("session_end").over(device).alias("last_end"), F.sum("events").over(device).alias("all_events"))
    pause = F.unix_micros("session_start") - F.unix_micros("reached")
    first = known.where(F.col("reached").isNull() | (pause > PAUSE))
    return first.select(
        "dev_type", "devid", "session_start",
        F.coalesce(F.lead("reached").over(w), "last_end").alias("session_end"),
        (F.coalesce(F.lead("counted").over(w), "all_events") - F.col("counted")).alias("events"))


def _final(last_day: Column) -> Column:
    """Whether no event of a row from ``last_day`` on can reach a session."""
    earliest = F.unix_date(F.date_sub(last_day, LATE_DAYS)).cast("long") * 86_400_000_000
    return F.unix_micros("session_end") + PAUSE < earliest


def _take_in(root: str):
    """Writer of one batch. Each batch has a folder of its own, so a repeated one changes nothing."""
    made = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = session_events(batch)
        if batch_id:
            before = spark.read.schema(SESSION + ", final boolean").parquet(f"{root}/batch={batch_id - 1}")
            parts = parts.unionByName(before.where("not final").drop("final"))
        last_day = batch.agg(F.max("day")).first()[0]
        final = _final(F.lit(last_day)) if last_day else F.lit(False)
        merged_sessions(parts).withColumn("final", final).write.mode("overwrite") \
            .option("partitionOverwriteMode", "static").partitionBy("final").parquet(f"{root}/batch={batch_id}")
        made.append(batch_id)
        for old in [b for b in made if b < batch_id - 1]:  # a repeated batch still needs the one before it
            delete_path(spark, f"{root}/batch={old}/final=false")
            made.remove(old)
    return write


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Closed sessions and those still open, as of the last batch that was finished."""
    folders = child_folders(spark, root)
    batches = sorted((int(f.removeprefix("batch=")) for f in folders if f.startswith("batch=")), reverse=True)
    last = next((b for b in batches if path_exists(spark, f"{root}/batch={b}/_SUCCESS")), None)
    if last is None:
        return spark.createDataFrame([], SESSION)
    stored = spark.read.schema(SESSION + ", batch int, final boolean").parquet(root)
    now = (F.col("batch") == last) | (F.col("final") & (F.col("batch") < last))
    return stored.where(now).drop("batch", "final")


def streaming_client_sessions(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every row that has arrived since the last run; returns all sessions.

    Progress is in ``work_dir/checkpoint``, sessions in ``work_dir/sessions``.
    """
    root = work_dir or work_path(spark, "client_sessions")
    (stream_table(spark, base_dir, "client_log", max_files_per_trigger).writeStream
     .foreachBatch(_take_in(f"{root}/sessions")).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return current_sessions(spark, f"{root}/sessions")
