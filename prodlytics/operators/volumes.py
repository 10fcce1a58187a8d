"""Days on which a source delivered unusually many or few rows."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlytics.functions.timecols import epoch_day

WEEKS = 4  # weeks of the same weekday that tell what to expect
MOST_SPREADS = 5
LEAST_CHANGE = 0.1


def daily_rows(client_log: DataFrame, web_log: DataFrame, web_orders: DataFrame, members: DataFrame) -> DataFrame:
    """``series``, ``day`` and ``row_count`` of every source; only the grouping columns are read."""
    named = lambda df, name, day: df.groupBy(name.alias("series"), day.alias("day")).agg(F.count("*").alias("row_count"))
    part = lambda source, *columns: F.concat_ws("/", F.lit(source), *columns)
    return reduce(DataFrame.union, [
        named(client_log, part("client_log", "product", "platform"), F.col("day")),
        named(web_log, part("web_log", "log_source"), F.col("day")),
        named(web_orders, F.lit("web_orders"), epoch_day("inputtime")),
        named(members, F.lit("member_snapshots"), F.col("snapshot_date"))])


def _median(values: Column, n: int) -> Column:
    """Median of an array of ``n`` numbers, ``n`` being even."""
    ordered = F.sort_array(values)
    return (ordered[n // 2 - 1] + ordered[n // 2]) / 2


def unusual_volumes(counts: DataFrame, start: date, end: date, most_spreads: float = MOST_SPREADS,
                    least_change: float = LEAST_CHANGE) -> DataFrame:
    """Each series and day with the expected number of rows, the usual spread, and a flag.

    A day is compared with the median of the four same weekdays before it, so weekends are no
    surprise and one broken day spoils neither the expectation nor the spread. Days without
    rows count as 0. The first eight weeks have no spread and are never flagged.
    """
    counts = counts.where(F.col("day").between(F.lit(start), F.lit(end)))
    calendar = counts.select("series").distinct().select(
        "series", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    rows = calendar.join(counts, ["series", "day"], "left").select(
        "series", "day", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    w = Window.partitionBy("series").orderBy("day")
    before = F.array(*(F.lag("row_count", 7 * i).over(w) for i in range(1, WEEKS + 1)))
    expected = F.when(before[WEEKS - 1].isNotNull(), _median(before, WEEKS).cast("double"))
    gaps = F.collect_list("gap").over(w.rowsBetween(-7 * WEEKS, -1))
    known = rows.withColumn("expected", expected).withColumn("gap", F.abs(F.col("row_count") - F.col("expected")))
    spread = F.when(F.size("gaps") == 7 * WEEKS, _median(F.col("gaps"), 7 * WEEKS))
    flag = (F.col("gap") > most_spreads * F.col("spread")) & (F.col("gap") > least_change * F.col("expected"))
    return (known.withColumn("gaps", gaps).withColumn("spread", spread)
            .select("series", "day", "row_count", "expected", "spread", F.coalesce(flag, F.lit(False)).alias("unusual")))
