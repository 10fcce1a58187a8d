"""Device lifecycle: per-device state, new / active / installed counts and adoption.

A *launch* is a client-log row with ``logitem = 'app_launch'`` and a device id.
A device is keyed by ``(dev_type, devid)`` where ``dev_type`` is
``<product>_<platform>``. Its *state* is ``first_active``, ``last_active``,
``product_id`` and ``app_version``.

Two definitions of the current version exist and both are offered:

* :func:`device_state` (full build) takes the greatest version text ever seen
  and the least product id ever seen.
* :func:`device_state_series` and :func:`advance_device_state` (the daily
  fold) take the greatest version / least product id among the launches of
  the latest day that carries one.

They agree on keys, ``first_active`` and ``last_active``.

Scale notes: every path aggregates launches to one row per device and day
before any join or window, so a hot device id (a broken build sending one
default id) collapses to a handful of rows in the map-side partial
aggregation instead of landing whole in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlytics.functions.periods import period_label, period_start, period_bounds
from prodlytics.functions.timecols import timestamp_utc_day

KEY = ["dev_type", "devid"]
STATE_COLUMNS = ["dev_type", "devid", "first_active", "last_active", "product_id",
                 "app_version", "day"]
REPORT_COLUMNS = ["metric", "grain", "stat_date", "show_date", "dev_type", "app_version",
                  "count"]
GRAINS = ("day", "week", "month")


def dev_type(product: str = "product", platform: str = "platform") -> Column:
    return F.concat(F.col(product), F.lit("_"), F.col(platform))


def launches(log: DataFrame, late_window_days: int | None = None) -> DataFrame:
    """Launch rows as ``dev_type, devid, day, product_id, app_version``.

    With ``late_window_days`` the ``day`` is the event day: the UTC date of
    ``log_time`` when it lies between ``day - late_window_days`` and ``day``,
    else the arrival day. Otherwise ``day`` is the arrival partition.
    """
    rows = log.where((F.col("logitem") == "app_launch") & F.col("devid").isNotNull())
    day = F.col("day")
    if late_window_days is not None:
        ev = timestamp_utc_day("log_time")
        day = F.when(ev.between(F.date_sub(F.col("day"), late_window_days), F.col("day")),
                     ev).otherwise(F.col("day"))
    return rows.select(
        dev_type().alias("dev_type"), F.col("devid"), day.alias("day"),
        F.col("params")["product_id"].alias("product_id"),
        F.col("params")["app_version"].alias("app_version"))


def device_days(launch_rows: DataFrame) -> DataFrame:
    """One row per device and launch day: least product id, greatest version of that day."""
    return launch_rows.groupBy(*KEY, "day").agg(
        F.min("product_id").alias("product_id"),
        F.max("app_version").alias("app_version"))


def device_state(launch_rows: DataFrame, as_of: date) -> DataFrame:
    """Full build: state from every launch up to ``as_of`` (greatest version ever seen)."""
    return (launch_rows.where(F.col("day") <= F.lit(as_of))
            .groupBy(*KEY)
            .agg(F.min("day").alias("first_active"), F.max("day").alias("last_active"),
                 F.min("product_id").alias("product_id"),
                 F.max("app_version").alias("app_version"))
            .withColumn("day", F.lit(as_of))
            .select(*STATE_COLUMNS))


def _latest_valued(value: Column, day: Column, least: bool) -> Column:
    """Aggregate picking, among rows with a value, those of the latest day; then the
    least (``least=True``) or greatest value of that day."""
    if least:
        packed = F.struct((-F.unix_date(day)).alias("k"), value.alias("v"))
        return F.min(F.when(value.isNotNull(), packed))["v"]
    packed = F.struct(day.alias("k"), value.alias("v"))
    return F.max(F.when(value.isNotNull(), packed))["v"]


def device_state_latest(launch_rows: DataFrame, as_of: date) -> DataFrame:
    """Closed form of the daily fold as of ``as_of``, in one aggregation (one shuffle).

    ``max((day, version))`` over the raw launches is the greatest version of the
    latest day that has one, and ``min((-day, product))`` the least product id of
    the latest such day, so no per-day pre-aggregation is needed; both combine
    map-side, which keeps a hot device to one row per task before the shuffle.
    """
    days = launch_rows.where(F.col("day") <= F.lit(as_of))
    return (days.groupBy(*KEY)
            .agg(F.min("day").alias("first_active"), F.max("day").alias("last_active"),
                 _latest_valued(F.col("product_id"), F.col("day"), True).alias("product_id"),
                 _latest_valued(F.col("app_version"), F.col("day"), False).alias("app_version"))
            .withColumn("day", F.lit(as_of))
            .select(*STATE_COLUMNS))


def device_states_latest(launch_rows: DataFrame, days: list[date]) -> dict[date, DataFrame]:
    """Closed-form states as of each of a few ``days``, from one aggregation of the launches.

    Each day's columns are conditional aggregates over launches up to that
    day, so all states share one scan and one shuffle.
    """
    rows = launch_rows.where(F.col("day") <= F.lit(max(days)))
    aggs = []
    for i, d in enumerate(days):
        upto = F.col("day") <= F.lit(d)
        day_c = F.when(upto, F.col("day"))
        aggs += [F.min(day_c).alias(f"f{i}"), F.max(day_c).alias(f"l{i}"),
                 _latest_valued(F.when(upto, F.col("product_id")), F.col("day"), True)
                 .alias(f"p{i}"),
                 _latest_valued(F.when(upto, F.col("app_version")), F.col("day"), False)
                 .alias(f"v{i}")]
    wide = rows.groupBy(*KEY).agg(*aggs)
    return {d: wide.where(F.col(f"f{i}").isNotNull()).select(
        *KEY, F.col(f"f{i}").alias("first_active"), F.col(f"l{i}").alias("last_active"),
        F.col(f"p{i}").alias("product_id"), F.col(f"v{i}").alias("app_version"),
        F.lit(d).alias("day")) for i, d in enumerate(days)}


def device_state_series(launch_rows: DataFrame, start: date, end: date) -> DataFrame:
    """Daily-fold state for every day ``start..end`` (one partition per ``day``).

    Each device's launch days are folded with running aggregates; the state of
    a launch day then holds for every day until the device's next launch, so
    the rows are produced by exploding that day span. One job replaces a
    day-by-day loop over partitions.
    """
    days = device_days(launch_rows.where(F.col("day") <= F.lit(end)))
    w = Window.partitionBy(*KEY).orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pid = F.when(F.col("product_id").isNotNull(),
                 F.struct((-F.unix_date("day")).alias("k"), F.col("product_id").alias("v")))
    ver = F.when(F.col("app_version").isNotNull(),
                 F.struct(F.col("day").alias("k"), F.col("app_version").alias("v")))
    folded = days.select(
        *KEY, F.col("day").alias("last_active"),
        F.min("day").over(running).alias("first_active"),
        F.min(pid).over(running)["v"].alias("product_id"),
        F.max(ver).over(running)["v"].alias("app_version"),
        F.lead("day").over(w).alias("next_day"))
    span_end = F.least(F.coalesce(F.date_sub("next_day", 1), F.lit(end)), F.lit(end))
    span_start = F.greatest(F.col("last_active"), F.lit(start))
    return (folded.where(span_start <= span_end)
            .withColumn("day", F.explode(F.sequence(span_start, span_end)))
            .select(*STATE_COLUMNS))


def advance_device_state(previous: DataFrame, launch_rows: DataFrame, day: date) -> DataFrame:
    """State of ``day`` from the previous day's state and ``day``'s launches.

    Known devices keep ``first_active`` and take today's date, least product id
    and greatest version when today has them; new devices start today; idle
    devices carry over. One full outer join on the device key.
    """
    today = (launch_rows.where(F.col("day") == F.lit(day))
             .groupBy(*KEY)
             .agg(F.min("product_id").alias("t_product_id"),
                  F.max("app_version").alias("t_app_version"))
             .withColumn("t_seen", F.lit(True)))
    prev = previous.select(*KEY, "first_active", "last_active", "product_id", "app_version")
    j = prev.join(today, KEY, "full_outer")
    seen = F.col("t_seen").isNotNull()
    return j.select(
        *KEY,
        F.coalesce(F.col("first_active"), F.lit(day)).alias("first_active"),
        F.when(seen, F.lit(day)).otherwise(F.col("last_active")).alias("last_active"),
        F.coalesce(F.col("t_product_id"), F.col("product_id")).alias("product_id"),
        F.coalesce(F.col("t_app_version"), F.col("app_version")).alias("app_version"),
        F.lit(day).alias("day"))


def _report(df: DataFrame, date_col: str, grain: str, metric: str,
            week_shift: int = 0) -> DataFrame:
    return (df.where(F.col("app_version").isNotNull())
            .select("dev_type", "app_version",
                    period_start(F.col(date_col), grain, week_shift).alias("stat_date"))
            .groupBy("stat_date", "dev_type", "app_version").count()
            .select(F.lit(metric).alias("metric"), F.lit(grain).alias("grain"), "stat_date",
                    period_label(F.col("stat_date"), grain).alias("show_date"),
                    "dev_type", "app_version", "count"))


# Date column of the state each metric is counted on.
METRIC_DATE = {"new": "first_active", "active": "last_active", "last_seen": "last_active"}
# Period of a run date each grain reports on.
GRAIN_RANGE = {"day": "day", "week": "previous_week", "month": None}


def report_range(run_date: date, grain: str) -> tuple[date, date]:
    """Dates a ``grain`` report of ``run_date`` covers: the day; the seven days before;
    or the 1st of the month before the run date's through the day before."""
    if grain == "month":
        start, _ = period_bounds(run_date, "previous_month")
        end, _ = period_bounds(run_date, "previous_day")
        return start, end
    return period_bounds(run_date, GRAIN_RANGE[grain])


def period_devices(state: DataFrame, run_date: date, grain: str, metric: str,
                   week_shift: int = 0) -> DataFrame:
    """New (``metric='new'``) or active devices of the ``grain`` report of ``run_date``.

    Devices are counted in the period of their first or last active date, so a
    week or month range crossing a period boundary gives two ``stat_date`` rows.
    Pass state as of ``run_date`` for days and as of the day before for weeks
    and months. ``week_shift=1`` gives the alternative week buckets in which a
    Monday belongs to the week before.
    """
    start, end = report_range(run_date, grain)
    col = METRIC_DATE[metric]
    return _report(state.where(F.col(col).between(F.lit(start), F.lit(end))), col, grain, metric,
                   week_shift)


def period_reports(state_day: DataFrame, state_before: DataFrame, run_date: date,
                   grains: tuple[str, ...] = GRAINS,
                   metrics: tuple[str, ...] = ("new", "active")) -> DataFrame:
    """All new/active reports of ``run_date`` for ``grains`` in one aggregation.

    Day reports count ``state_day`` (state as of the run date); week and month
    reports count ``state_before`` (as of the day before). Each state row emits
    the (metric, grain, period) tuples it belongs to, and one grouped count
    over both states gives every report.
    """
    def tagged(state: DataFrame, specs: list[tuple[str, str]]) -> DataFrame:
        entries = []
        for metric, grain in specs:
            col = F.col(METRIC_DATE[metric])
            start, end = report_range(run_date, grain)
            entries.append(F.when(col.between(F.lit(start), F.lit(end)), F.struct(
                F.lit(metric).alias("metric"), F.lit(grain).alias("grain"),
                period_start(col, grain).alias("stat_date"))))
        hits = F.filter(F.array(*entries), lambda e: e.isNotNull())
        return (state.where(F.col("app_version").isNotNull())
                .select("dev_type", "app_version", F.explode(hits).alias("r")))
    day_specs = [(m, "day") for m in metrics if "day" in grains]
    before_specs = [(m, g) for g in grains if g != "day" for m in metrics]
    parts = []
    if day_specs:
        parts.append(tagged(state_day, day_specs))
    if before_specs:
        parts.append(tagged(state_before, before_specs))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    counts = (rows.groupBy("r.metric", "r.grain", "r.stat_date", "dev_type", "app_version")
              .agg(F.count(F.lit(1)).alias("count")))
    label = (F.when(F.col("grain") == "day", period_label(F.col("stat_date"), "day"))
             .when(F.col("grain") == "week", period_label(F.col("stat_date"), "week"))
             .otherwise(period_label(F.col("stat_date"), "month")))
    return counts.select("metric", "grain", "stat_date", label.alias("show_date"), "dev_type",
                         "app_version", "count")


# Grains of each series of past totals.
HISTORY_TABLES = {"new": GRAINS, "last_seen": GRAINS, "total_seed": ("day",)}


def history_counts(state: DataFrame) -> DataFrame:
    """New-device, last-seen and first-active totals for every past period of one state.

    The state is first reduced to counts per (type, version, first, last day);
    the seven (metric, grain) series are then fanned out from that small
    aggregate and summed, so the state is scanned and shuffled once.
    """
    base = (state.where(F.col("app_version").isNotNull())
            .groupBy("dev_type", "app_version", "first_active", "last_active")
            .agg(F.count(F.lit(1)).alias("n")))
    specs = [(m, g, "last_active" if m == "last_seen" else "first_active")
             for m, grains in HISTORY_TABLES.items() for g in grains]
    fan = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(g).alias("grain"),
                 period_start(F.col(c), g).alias("stat_date"))
        for m, g, c in specs]))
    out = (base.select("dev_type", "app_version", "n", fan.alias("s"))
           .groupBy("s.metric", "s.grain", "s.stat_date", "dev_type", "app_version")
           .agg(F.sum("n").alias("count")))
    label = (F.when(F.col("grain") == "day", period_label(F.col("stat_date"), "day"))
             .when(F.col("grain") == "week", period_label(F.col("stat_date"), "week"))
             .otherwise(period_label(F.col("stat_date"), "month")))
    return out.select("metric", "grain", "stat_date", label.alias("show_date"),
                      "dev_type", "app_version", F.col("count").cast("long").alias("count"))


def installed_base(state: DataFrame, as_of: date) -> DataFrame:
    """Every device ever seen, by type and version, stamped ``as_of``."""
    return (state.where(F.col("app_version").isNotNull())
            .groupBy("dev_type", "app_version").count()
            .select(F.lit(as_of).alias("stat_date"), F.lit(as_of.isoformat()).alias("show_date"),
                    "dev_type", "app_version", "count"))


def installed_base_cumulative(state: DataFrame, as_of: date) -> DataFrame:
    """Running device total by first-active day, for every day from a group's first to ``as_of``.

    Days without new devices are filled from a per-group calendar so the series
    is dense; the running sum is a window over one group's days.
    """
    daily = (state.where(F.col("app_version").isNotNull()
                         & (F.col("first_active") <= F.lit(as_of)))
             .groupBy("dev_type", "app_version", "first_active").count())
    calendar = (daily.groupBy("dev_type", "app_version")
                .agg(F.min("first_active").alias("start"))
                .select("dev_type", "app_version",
                        F.explode(F.sequence(F.col("start"), F.lit(as_of))).alias("stat_date")))
    dense = calendar.join(
        daily.withColumnRenamed("first_active", "stat_date"),
        ["dev_type", "app_version", "stat_date"], "left")
    w = (Window.partitionBy("dev_type", "app_version").orderBy("stat_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dense.select(
        "stat_date", F.col("stat_date").cast("string").alias("show_date"),
        "dev_type", "app_version",
        F.sum(F.coalesce(F.col("count"), F.lit(0))).over(w).cast("long").alias("count"))


def client_registry(log: DataFrame, before: date) -> DataFrame:
    """Cross-product device registry by platform from launches strictly before ``before``."""
    rows = log.where((F.col("logitem") == "app_launch") & F.col("devid").isNotNull()
                     & (F.col("day") < F.lit(before)))
    return (rows.groupBy("platform", "devid")
            .agg(F.max(F.col("params")["app_version"]).alias("version"),
                 F.min("day").alias("first_active"), F.max("day").alias("last_active"))
            .select("devid", "version", "first_active", "last_active", "platform",
                    F.lit(before).alias("day")))


def registry_reports(registry: DataFrame, as_of: date) -> DataFrame:
    """Totals (stamped the day before ``as_of``) and new / last-seen devices at three grains,
    latest period first and largest count first within it."""
    state = registry.select(F.col("platform").alias("dev_type"),
                            F.col("version").alias("app_version"),
                            "first_active", "last_active")
    hist = history_counts(state).where(F.col("metric") != "total_seed")
    stamp = date.fromordinal(as_of.toordinal() - 1)
    total = (state.where(F.col("app_version").isNotNull())
             .groupBy("dev_type", "app_version").count()
             .select(F.lit("total").alias("metric"), F.lit("day").alias("grain"),
                     F.lit(stamp).alias("stat_date"), F.lit(stamp.isoformat()).alias("show_date"),
                     "dev_type", "app_version", "count"))
    return total.unionByName(hist).orderBy(
        "metric", "grain", F.col("stat_date").desc(), F.col("count").desc(), "dev_type",
        "app_version")


def weekly_version_share(launch_rows: DataFrame) -> DataFrame:
    """Share of each week's launching devices per version, by device type."""
    per_device = (launch_rows.where(F.col("app_version").isNotNull())
                  .withColumn("week", period_start(F.col("day"), "week"))
                  .groupBy("week", *KEY).agg(F.max("app_version").alias("app_version")))
    counts = per_device.groupBy("week", "dev_type", "app_version").agg(
        F.count(F.lit(1)).alias("devices"))
    w = Window.partitionBy("week", "dev_type")
    return counts.select("week", "dev_type", "app_version", "devices",
                         (F.col("devices") / F.sum("devices").over(w)).alias("share"))


def weekly_retention(launch_rows: DataFrame) -> DataFrame:
    """Weekly launch retention of device cohorts by week of first launch.

    Each device's launch weeks are gathered as a set (bounded by the number of
    calendar weeks, and merged map-side, so a hot device stays small).
    """
    weeks = (launch_rows.select(*KEY, period_start(F.col("day"), "week").alias("week"))
             .groupBy(*KEY).agg(F.collect_set("week").alias("weeks")))
    per = weeks.select("dev_type", F.array_min("weeks").alias("cohort_week"),
                       F.explode("weeks").alias("week"))
    per = per.withColumn("week_offset",
                         (F.datediff("week", "cohort_week") / 7).cast("int"))
    retained = per.groupBy("dev_type", "cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("retained"))
    w = Window.partitionBy("dev_type", "cohort_week")
    size = F.sum(F.when(F.col("week_offset") == 0, F.col("retained"))).over(w)
    return retained.select("dev_type", "cohort_week", "week_offset",
                           size.alias("cohort_size"), "retained",
                           (F.col("retained") / size).alias("rate"))


def approx_daily_devices(launch_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Launches (exact) and distinct devices (HyperLogLog++ estimate) per day and type.

    Sketches merge map-side, so the cost stays flat for wide date ranges and
    hot device ids; ``rsd`` is the target relative standard deviation.
    """
    return (launch_rows.groupBy("day", "dev_type")
            .agg(F.count(F.lit(1)).alias("launches"),
                 F.approx_count_distinct("devid", rsd).alias("devices")))


def daily_active_devices(launch_rows: DataFrame) -> DataFrame:
    """Distinct launching devices per day, type and the greatest version each launched that
    day: past daily actives, which the last-seen backfill of one state cannot give."""
    per_device = (launch_rows.groupBy("day", *KEY)
                  .agg(F.max("app_version").alias("app_version"))
                  .where(F.col("app_version").isNotNull()))
    return per_device.groupBy("day", "dev_type", "app_version").agg(
        F.count(F.lit(1)).alias("devices"))


def weekly_version_changes(launch_rows: DataFrame) -> DataFrame:
    """Devices whose weekly version differs from their previous versioned week, counted per
    week, device type and (from, to) version pair: upgrade and rollback flows.

    A device's weekly version is the greatest version text it launched that
    week; the window runs over one device's weeks (bounded by the calendar), so
    a hot device id costs no more than any other.
    """
    weekly = (launch_rows.where(F.col("app_version").isNotNull())
              .select(*KEY, period_start(F.col("day"), "week").alias("week"), "app_version")
              .groupBy("week", *KEY).agg(F.max("app_version").alias("to_version")))
    w = Window.partitionBy(*KEY).orderBy("week")
    moves = (weekly.withColumn("from_version", F.lag("to_version").over(w))
             .where(F.col("from_version").isNotNull()
                    & (F.col("from_version") != F.col("to_version"))))
    return (moves.groupBy("week", "dev_type", "from_version", "to_version")
            .agg(F.count(F.lit(1)).alias("devices")))
