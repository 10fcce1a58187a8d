"""Features and models: renewal propensity, device churn and behaviour segments.

Features are built with DataFrame aggregations (no per-row Python) and only
from what was known at each example's cut-off date; models are Spark ML
pipelines trained and applied on the executors.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlytics.functions.timecols import SECONDS_PER_DAY
from prodlytics.operators import devices as dev
from prodlytics.operators import renewal as rn

SEED = 17


def _classifier(numeric: list[str], categorical: list[str], label: str = "label") -> Pipeline:
    """Random forest over numeric and one-hot categorical features.

    All trees grow level by level in shared passes over the data, so training
    costs a few distributed jobs per tree level rather than one round per tree.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in categorical],
                                outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=60,
                                    maxDepth=6, minInstancesPerNode=5,
                                    featureSubsetStrategy="sqrt", seed=SEED)
    return Pipeline(stages=[*indexers, encoder, assembler, forest])


def _category(c: F.Column) -> F.Column:
    """A category value usable as a feature name: NULL and empty text get labels."""
    return F.when(c.isNull(), "(none)").when(F.trim(c) == "", "(empty)").otherwise(c)


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(scored["probability"])[1]


# --- renewal propensity -------------------------------------------------------------------

RENEWAL_NUMERIC = ["log_since_update", "log_tenure", "prior_paid", "prior_orders", "prior_gifts",
                   "prior_yearly", "prior_monthly", "paid_recently"]
RENEWAL_CATEGORICAL = ["vip_type", "pay_mode", "status"]
# Code values turned into indicator features (their code tables are fixed).
RENEWAL_INDICATORS = {"vip_type": ("2", "3", "4"), "pay_mode": ("month", "year", "day"),
                      "status": ("1", "2")}


def renewal_examples(snapshots: DataFrame, code_lookup: DataFrame, orders: DataFrame,
                     start: date, end: date, window_days: int = 7) -> DataFrame:
    """One row per (expiry day, member uid) of the cohorts ``start..end`` with features known
    on the snapshot day (expiry - 7) and the label ``renewed``."""
    labels = rn.cohort_labels(snapshots, code_lookup, orders, start, end, window_days)
    chan = rn.channels(code_lookup)
    snap = (snapshots.where(F.col("snapshot_date").between(
                F.lit(start - timedelta(days=window_days)),
                F.lit(end - timedelta(days=window_days))))
            .withColumn("stat_date", F.date_add("snapshot_date", window_days))
            .groupBy("stat_date", "uid")
            .agg(F.max(F.struct("id", "vip_type", "pay_mode", "status", "spread_origin",
                                "inputtime", "updatetime", "endtime", "snapshot_date")).alias("m")))
    # Cohort days begin at midnight UTC+8, so features end there too.
    cut = F.unix_date(F.col("m.snapshot_date")).cast("long") * SECONDS_PER_DAY - 8 * 3600
    ex = (labels.join(snap, ["stat_date", "uid"])
          .join(chan, F.col("m.spread_origin") == F.col("channel_code"), "left")
          .select("stat_date", "uid", "renewed", cut.alias("cut"),
                  _category(F.col("m.vip_type")).alias("vip_type"),
                  _category(F.col("m.pay_mode")).alias("pay_mode"),
                  _category(F.col("m.status")).alias("status"),
                  _category(F.col("channel")).alias("channel"),
                  F.coalesce(F.col("m.spread_origin"), F.lit(-1)).cast("double")
                  .alias("spread_origin"),
                  ((cut - F.col("m.inputtime")) / SECONDS_PER_DAY).alias("tenure_days"),
                  ((cut - F.col("m.updatetime")) / SECONDS_PER_DAY).alias("since_update_days"),
                  ((F.col("m.endtime") - cut) / SECONDS_PER_DAY).alias("days_to_expiry")))
    past = orders.select(F.col("uid").alias("o_uid"), F.col("inputtime").alias("o_time"),
                         "status", "pay_type", "amount", "open_type")
    hist = (ex.select("stat_date", "uid", "cut")
            .join(past, (F.col("uid") == F.col("o_uid")) & (F.col("o_time") < F.col("cut")))
            .groupBy("stat_date", "uid")
            .agg(F.count(F.lit(1)).alias("prior_orders"),
                 F.count(F.when((F.col("status") == "20") & (F.col("pay_type") == "1"), 1))
                 .alias("prior_paid"),
                 F.count(F.when(F.col("pay_type") != "1", 1)).alias("prior_gifts"),
                 F.sum(F.when(F.col("status") == "20", F.col("amount"))).cast("double")
                 .alias("prior_amount"),
                 F.count(F.when(F.col("open_type") == "year", 1)).alias("prior_yearly"),
                 F.count(F.when(F.col("open_type") == "month", 1)).alias("prior_monthly"),
                 F.max(F.when(F.col("status") == "20", F.col("o_time"))).alias("last_paid")))
    out = ex.join(hist, ["stat_date", "uid"], "left")
    return out.select(
        "stat_date", "uid", F.col("renewed").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ["tenure_days", "since_update_days", "days_to_expiry", "prior_paid",
                    "prior_orders", "prior_gifts", "prior_amount", "prior_yearly",
                    "prior_monthly", "spread_origin"]],
        F.coalesce((F.col("cut") - F.col("last_paid")) / SECONDS_PER_DAY, F.lit(9999.0))
        .alias("days_since_paid"),
        *RENEWAL_CATEGORICAL)


def fit_renewal_model(train: DataFrame) -> PipelineModel:
    """Regularised logistic regression: cohorts are small, so a low-variance model on a few
    informative features generalises better than trees over every column."""
    feats = train.select("*", *_renewal_derived()).persist()
    try:
        return _logistic(RENEWAL_NUMERIC + _indicator_names()).fit(feats)
    finally:
        feats.unpersist()


def score_renewals(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples.select("*", *_renewal_derived()))


def _indicator_names() -> list[str]:
    return [f"{c}_{v}" for c, values in RENEWAL_INDICATORS.items() for v in values]


def _renewal_derived() -> list[F.Column]:
    indicators = [(F.col(c) == v).cast("double").alias(f"{c}_{v}")
                  for c, values in RENEWAL_INDICATORS.items() for v in values]
    return [F.log1p(F.greatest(F.col("since_update_days"), F.lit(0.0))).alias("log_since_update"),
            F.log1p(F.greatest(F.col("tenure_days"), F.lit(0.0))).alias("log_tenure"),
            (F.col("days_since_paid") <= 60).cast("double").alias("paid_recently"),
            *indicators]


def _logistic(numeric: list[str], label: str = "label") -> Pipeline:
    """Regularised logistic regression on standardised numeric features; nothing to fit but
    the model itself, so training is the optimiser's passes only."""
    assembler = VectorAssembler(inputCols=numeric, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol=label, featuresCol="features", regParam=0.05,
                            elasticNetParam=0.0, maxIter=20, tol=1e-4, standardization=True)
    return Pipeline(stages=[assembler, lr])


# --- device churn ------------------------------------------------------------------------

CHURN_NUMERIC = ["since_last", "tenure", "days_28", "days_14", "days_7", "launches_28",
                 "versions", "events_28", "exports_28", "accounts"]
CHURN_CATEGORICAL = ["dev_type"]


def churn_examples(log: DataFrame, cutoff: date, lookback_days: int = 28,
                   horizon_days: int = 28, with_label: bool = True) -> DataFrame:
    """Devices with a launch in the ``lookback_days`` before ``cutoff``, features from rows
    before ``cutoff``, and label 1 when no launch falls in the ``horizon_days`` from it."""
    before = log.where(F.col("day") < F.lit(cutoff))
    launches = dev.launches(before)
    recent_lo = cutoff - timedelta(days=lookback_days)
    age = F.datediff(F.lit(cutoff), F.col("day"))
    # Two aggregations, first by day or account, count distinct values without copying rows.
    feats = (launches.groupBy(*dev.KEY, "day")
             .agg(F.count("*").alias("n"), F.collect_set("app_version").alias("used"))
             .groupBy(*dev.KEY)
             .agg(F.min("day").alias("first"), F.max("day").alias("last"),
                  F.count(F.when(age <= 28, 1)).alias("days_28"),
                  F.count(F.when(age <= 14, 1)).alias("days_14"),
                  F.count(F.when(age <= 7, 1)).alias("days_7"),
                  F.sum(F.when(age <= 28, F.col("n"))).alias("launches_28"),
                  F.size(F.array_distinct(F.flatten(F.collect_set("used")))).alias("versions"))
             .where(F.col("last") >= F.lit(recent_lo)))
    activity = (before.where(F.col("devid").isNotNull()
                             & (F.col("day") >= F.lit(recent_lo)))
                .select(dev.dev_type().alias("dev_type"), "devid", "logitem", "wsid")
                .groupBy(*dev.KEY, "wsid")
                .agg(F.count("*").alias("n"),
                     F.count(F.when(F.col("logitem") == "export_success", 1)).alias("exports"))
                .groupBy(*dev.KEY)
                .agg(F.sum("n").alias("events_28"), F.sum("exports").alias("exports_28"),
                     F.count("wsid").alias("accounts")))
    ex = (feats.join(activity, dev.KEY, "left")
          .select(*dev.KEY,
                  F.datediff(F.lit(cutoff), F.col("last")).cast("double").alias("since_last"),
                  F.datediff(F.lit(cutoff), F.col("first")).cast("double").alias("tenure"),
                  *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                    for c in ["days_28", "days_14", "days_7", "launches_28", "versions",
                              "events_28", "exports_28", "accounts"]]))
    if not with_label:
        return ex
    future = (dev.launches(log.where(F.col("day").between(
        F.lit(cutoff), F.lit(cutoff + timedelta(days=horizon_days - 1)))))
        .select(*dev.KEY).distinct().withColumn("returned", F.lit(1)))
    return (ex.join(future, dev.KEY, "left")
            .withColumn("label", F.when(F.col("returned").isNull(), 1.0).otherwise(0.0))
            .drop("returned"))


def fit_churn_model(train: DataFrame) -> PipelineModel:
    train = train.persist()
    try:
        return _classifier(CHURN_NUMERIC, CHURN_CATEGORICAL).fit(train)
    finally:
        train.unpersist()


# --- behaviour segments ------------------------------------------------------------------

SEGMENT_FEATURES = ["export_count", "last_1m_duration", "last_1m_use_counts",
                    "last_3m_use_counts", "ever_rundown", "last_1m_ever_use",
                    "ever_export_video_site", "panels_used", "effects_used", "active_span"]


def segment_features(label_table: DataFrame) -> DataFrame:
    """Numeric behaviour features of the wide label table, log-scaled where heavy-tailed."""
    panels = sum(F.col(c) for c in label_table.columns if c.startswith("ever_use_"))
    effects = sum(F.col(c) for c in label_table.columns if c.startswith("ever_effect_usage_"))
    return label_table.select(
        "wsid",
        F.log1p("export_count").alias("export_count"),
        F.log1p("last_1m_duration").alias("last_1m_duration"),
        F.log1p("last_1m_use_counts").alias("last_1m_use_counts"),
        F.log1p("last_3m_use_counts").alias("last_3m_use_counts"),
        F.col("ever_rundown").cast("double").alias("ever_rundown"),
        F.col("last_1m_ever_use").cast("double").alias("last_1m_ever_use"),
        F.col("ever_export_video_site").cast("double").alias("ever_export_video_site"),
        panels.cast("double").alias("panels_used"),
        effects.cast("double").alias("effects_used"),
        F.log1p(F.datediff("last_active", "first_active")).alias("active_span"))


def behaviour_segments(label_table: DataFrame, k: int = 5) -> DataFrame:
    """K-means segments of accounts on standardised behaviour features."""
    feats = segment_features(label_table).persist()
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(feats)
    feats.unpersist()
    scored = model.transform(segment_features(label_table))
    return scored.select("wsid", F.col("segment").cast("int").alias("segment"),
                         *SEGMENT_FEATURES)
