"""User behaviour labels: which features each account touched.

All label scans need an account id (``wsid`` not NULL). The daily labels are
computed in one pass over the day's rows: one aggregation per account with a
conditional ``max`` per flag (a logical OR) and a conditional count, so the
log is scanned and shuffled once however many labels there are. The four
label partitions of a day are projections of that one result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Effect parameters of an export: the flag is set by params['<x>_name_select'].
EFFECT_PARAMS = ("audio", "title", "transition", "effect", "element")

# Editing panels: label column suffix and the exact screen logitem.
PANELS = (
    ("video", "video_property"),
    ("audio", "audio_property"),
    ("image", "image_property"),
    ("effect", "effect_property"),
    ("transition", "transition_property"),
    ("text", "text_property"),
    ("advanced_text", "advanced_text_edit"),
    ("crop", "crop"),
    ("advanced_color_tuning", "advanced_color_tuning"),
)

# Export targets that count as exporting to a video site (compared exactly).
VIDEO_SITES = ("VidHub", "ClipNest")

PARAM_FLAG_COLUMNS = [f"ever_effect_usage_{x}" for x in EFFECT_PARAMS]
PANEL_FLAG_COLUMNS = [f"ever_use_{name}_panel" for name, _ in PANELS]
LABEL_COLUMNS = (["wsid", "export_count", "ever_export_video_site"]
                 + PANEL_FLAG_COLUMNS + PARAM_FLAG_COLUMNS)

WIDE_COLUMNS = (["wsid", "export_count", "first_active", "last_active", "last_1m_duration",
                 "last_1m_use_counts", "last_3m_use_counts", "ever_rundown",
                 "last_1m_ever_use", "ever_export_video_site"]
                + PANEL_FLAG_COLUMNS + PARAM_FLAG_COLUMNS)


def _flag(cond: Column) -> Column:
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("int")


def _is_event(logtype: str, logitem: str) -> Column:
    return (F.col("logtype") == logtype) & (F.col("logitem") == logitem)


def param_present(key: str) -> Column:
    """A parameter is set when present and not the text ``null`` (the empty string counts)."""
    v = F.col("params")[key]
    return v.isNotNull() & (v != F.lit("null"))


def _param_flags() -> list[Column]:
    ev = _is_event("export", "effect_usage")
    return [_flag(ev & param_present(f"{x}_name_select")).alias(f"ever_effect_usage_{x}")
            for x in EFFECT_PARAMS]


def daily_labels(rows: DataFrame, sites: tuple[str, ...] = VIDEO_SITES) -> DataFrame:
    """Per-account feature-use labels of the given log rows (normally one day).

    Adds indicator columns ``has_params``, ``has_panels``, ``has_exports`` and
    ``has_site`` telling which of the four label partitions an account belongs
    to; an account is returned when it belongs to any.
    """
    param_ev = _is_event("export", "effect_usage")
    panel_ev = (F.col("logtype") == "screen") & F.col("logitem").isin([p for _, p in PANELS])
    export_ev = _is_event("export", "export_success")
    site_ev = (_is_event("export", "export_format")
               & F.col("params")["export_type"].isin(list(sites)))
    relevant = param_ev | panel_ev | export_ev | site_ev
    panel_flags = [_flag((F.col("logtype") == "screen") & (F.col("logitem") == item))
                   .alias(f"ever_use_{name}_panel") for name, item in PANELS]
    agg = (rows.where(F.col("wsid").isNotNull() & relevant)
           .groupBy("wsid")
           .agg(F.count(F.when(export_ev, F.lit(1))).alias("export_count"),
                _flag(site_ev).alias("ever_export_video_site"),
                *panel_flags, *_param_flags(),
                F.max(param_ev).alias("has_params"), F.max(panel_ev).alias("has_panels"),
                F.max(export_ev).alias("has_exports"), F.max(site_ev).alias("has_site")))
    return agg


def label_partitions(labels: DataFrame) -> dict[str, DataFrame]:
    """The four narrow label tables of a day, from :func:`daily_labels`."""
    return {
        "parameter_flags": labels.where("has_params").select("wsid", *PARAM_FLAG_COLUMNS),
        "panel_flags": labels.where("has_panels").select("wsid", *PANEL_FLAG_COLUMNS),
        "export_counts": labels.where("has_exports").select("wsid", "export_count"),
        "video_site_flag": labels.where("has_site").select("wsid", "ever_export_video_site"),
    }


def parameter_flags(rows: DataFrame, by: tuple[str, ...] = ("platform",)) -> DataFrame:
    """Effect-parameter flags per account (and ``by`` columns, e.g. per platform)."""
    ev = _is_event("export", "effect_usage")
    flags = [_flag(param_present(f"{x}_name_select")).alias(x) for x in EFFECT_PARAMS]
    return (rows.where(F.col("wsid").isNotNull() & ev)
            .groupBy("wsid", *by).agg(*flags))


def logins(log: DataFrame) -> DataFrame:
    """Login days per account on any product or platform."""
    return (log.where((F.col("logtype") == "base") & (F.col("logitem") == "login_status")
                      & F.col("wsid").isNotNull())
            .select("wsid", "day"))


def member_activity(login_rows: DataFrame, as_of: date) -> DataFrame:
    """First and last login day per account up to ``as_of`` (closed form of the daily fold)."""
    return (login_rows.where(F.col("day") <= F.lit(as_of))
            .groupBy("wsid")
            .agg(F.min("day").alias("first_active"), F.max("day").alias("last_active"))
            .withColumn("day", F.lit(as_of)))


def advance_member_activity(previous: DataFrame, login_rows: DataFrame, day: date) -> DataFrame:
    """Carry accounts over, move ``last_active`` on a login, add first-time accounts."""
    today = (login_rows.where(F.col("day") == F.lit(day)).select("wsid").distinct()
             .withColumn("seen", F.lit(True)))
    j = previous.select("wsid", "first_active", "last_active").join(today, "wsid", "full_outer")
    return j.select(
        "wsid",
        F.coalesce(F.col("first_active"), F.lit(day)).alias("first_active"),
        F.when(F.col("seen").isNotNull(), F.lit(day)).otherwise(F.col("last_active"))
        .alias("last_active"),
        F.lit(day).alias("day"))


def usage_for_month(usage: DataFrame) -> DataFrame:
    """Per account: the duration and use count of its row with the greatest duration
    (NULL lowest; ties by greater use count), and its greatest three-month use count."""
    top = F.max(F.struct(
        F.col("last_1m_duration").isNotNull().alias("a"), F.col("last_1m_duration").alias("b"),
        F.col("last_1m_use_counts").isNotNull().alias("c"), F.col("last_1m_use_counts").alias("d")))
    return (usage.groupBy("wsid")
            .agg(top.alias("top"), F.max("last_3m_use_counts").alias("last_3m_use_counts"))
            .select("wsid", F.col("top.b").alias("last_1m_duration"),
                    F.col("top.d").alias("last_1m_use_counts"), "last_3m_use_counts"))


def _zero(c: str, t: str = "int") -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(t)


def user_label_table(activity: DataFrame, labels: DataFrame, usage: DataFrame,
                     day: date) -> DataFrame:
    """One wide row per known account: activity spine, daily labels, monthly usage.

    ``activity`` is the member-activity state of ``day``; ``labels`` the output of
    :func:`daily_labels` for ``day``; ``usage`` the usage rows of one month.
    """
    lab = labels.select(*LABEL_COLUMNS)
    use = usage_for_month(usage)
    j = (activity.select("wsid", "first_active", "last_active")
         .join(lab, "wsid", "left").join(use, "wsid", "left"))
    out = j.select(
        "wsid", _zero("export_count", "long").alias("export_count"), "first_active",
        "last_active",
        _zero("last_1m_duration", "long").alias("last_1m_duration"),
        _zero("last_1m_use_counts", "long").alias("last_1m_use_counts"),
        _zero("last_3m_use_counts", "long").alias("last_3m_use_counts"),
        F.when(F.coalesce(F.col("export_count"), F.lit(0)) > 0, 1).otherwise(0)
        .cast("int").alias("ever_rundown"),
        F.when(F.col("last_active") < F.lit(day), 1).otherwise(0).cast("int")
        .alias("last_1m_ever_use"),
        _zero("ever_export_video_site").alias("ever_export_video_site"),
        *[_zero(c).alias(c) for c in PANEL_FLAG_COLUMNS + PARAM_FLAG_COLUMNS])
    return out.select(*WIDE_COLUMNS)


def top_effect_names(rows: DataFrame, k: int = 20) -> DataFrame:
    """Most used effect names per week (Monday), ties at the cut kept.

    The rank filter sits right above the window, so Spark limits each week's
    window group to ``k`` ranks before sorting the rest.
    """
    name = F.col("params")["effect_name_select"]
    uses = (rows.where((F.col("logtype") == "export") & (F.col("logitem") == "effect_usage")
                       & name.isNotNull() & (name != "") & (name != "null"))
            .select(F.trunc("day", "week").cast("date").alias("week"), name.alias("name"))
            .groupBy("week", "name").agg(F.count(F.lit(1)).alias("uses")))
    w = Window.partitionBy("week").orderBy(F.col("uses").desc())
    return (uses.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k)
            .select("week", "name", "uses", F.col("rank").cast("int").alias("rank")))
