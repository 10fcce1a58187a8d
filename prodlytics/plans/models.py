"""Modelling jobs: renewal propensity, device churn and behaviour segments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.operators import labels as lab
from prodlytics.operators import models as md
from prodlytics.plans import latest_day
from prodlytics.plans.labels import usage_month_rows
from prodlytics.sources.tables import load_table

RENEWAL_TRAIN = (date(2024, 1, 8), date(2024, 2, 29))
RENEWAL_SCORE = (date(2024, 3, 1), date(2024, 3, 24))
CHURN_SCORING_DATE = date(2024, 3, 1)
CHURN_LOOKBACK_DAYS = 28
CHURN_HORIZON_DAYS = 28
CHURN_TRAINING_CUTOFFS = 4  # weekly cut-off dates that a model learns from


def renewal_propensity(spark: SparkSession, base_dir: str,
                       train: tuple[date, date] = RENEWAL_TRAIN,
                       score: tuple[date, date] = RENEWAL_SCORE) -> DataFrame:
    """Probability that each member of the scored cohorts renews, learned from earlier cohorts.

    Features use only the snapshot seven days before expiry, its channel and
    orders placed before that snapshot; labels of scored rows are not used.
    """
    snaps = load_table(spark, base_dir, "member_snapshots")
    codes = load_table(spark, base_dir, "code_lookup")
    orders = load_table(spark, base_dir, "sub_orders")
    train_df = md.renewal_examples(snaps, codes, orders, *train)
    model = md.fit_renewal_model(train_df)
    to_score = md.renewal_examples(snaps, codes, orders, *score).drop("label")
    scored = md.score_renewals(model, to_score)
    return scored.select(F.col("stat_date").alias("expire_date"), "uid",
                         md.positive_probability(scored).alias("probability"))


def churn_training_cutoffs(scoring_date: date, lookback: int = CHURN_LOOKBACK_DAYS,
                           horizon: int = CHURN_HORIZON_DAYS, first_day: date | None = None,
                           step_days: int = 7, most: int = CHURN_TRAINING_CUTOFFS) -> list[date]:
    """Cut-off dates whose label windows close before ``scoring_date`` (latest first).

    The ``most`` recent ones with a whole lookback in the log. On a log too short for one, the
    latest cut-off is used with the days that there are; without any, ``ValueError``.
    """
    latest = scoring_date - timedelta(days=horizon)
    if first_day is not None and first_day >= latest:
        raise ValueError(f"training needs log days before {latest}; the first is {first_day}")
    cutoffs = [latest - timedelta(days=i * step_days) for i in range(most)]
    whole = [c for c in cutoffs if first_day is None or c - timedelta(days=lookback) >= first_day]
    return whole or [latest]


def device_churn_prediction(spark: SparkSession, base_dir: str,
                            scoring_date: date = CHURN_SCORING_DATE) -> DataFrame:
    """Probability that each recently active device does not launch in the next four weeks."""
    log = load_table(spark, base_dir, "client_log")
    first = log.agg(F.min("day")).first()[0]
    cutoffs = churn_training_cutoffs(scoring_date, first_day=first)
    train = None
    for c in cutoffs:
        ex = md.churn_examples(log, c, CHURN_LOOKBACK_DAYS, CHURN_HORIZON_DAYS)
        train = ex if train is None else train.unionByName(ex)
    model = md.fit_churn_model(train)
    scored = model.transform(md.churn_examples(log, scoring_date, CHURN_LOOKBACK_DAYS,
                                               with_label=False))
    return scored.select("dev_type", "devid",
                         md.positive_probability(scored).alias("churn_probability"))


def user_behaviour_clusters(spark: SparkSession, base_dir: str, run_date: date | None = None,
                            k: int = 5) -> DataFrame:
    """Behaviour segments of accounts from their wide label rows of D."""
    log = load_table(spark, base_dir, "client_log")
    d = run_date or latest_day(log.select("day"))
    activity = lab.member_activity(lab.logins(log), d)
    labels = lab.daily_labels(log.where(F.col("day") == F.lit(d)))
    table = lab.user_label_table(activity, labels, usage_month_rows(spark, base_dir, d), d)
    return md.behaviour_segments(table, k)
