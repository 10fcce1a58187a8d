"""Held-out quality and absence of leakage for the modelling jobs."""

from datetime import timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from prodlytics.operators import models as md
from prodlytics.operators import renewal as rn
from prodlytics.plans import models as jobs
from prodlytics.sources.tables import load_table
from tests.oracle import data_dir


def auc(df):
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(df)


def test_churn_scores_beat_the_bar(spark):
    base = data_dir("sf0.01")
    scored = jobs.device_churn_prediction(spark, base)
    log = load_table(spark, base, "client_log")
    truth = md.churn_examples(log, jobs.CHURN_SCORING_DATE).select("dev_type", "devid", "label")
    j = scored.join(truth, ["dev_type", "devid"])
    assert j.count() == scored.count() == truth.count() >= 500
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert auc(j.select(F.col("churn_probability").alias("p"), "label")) >= 0.68


def test_renewal_scores_beat_the_bar(spark):
    base = data_dir("sf0.1")
    scored = jobs.renewal_propensity(spark, base)
    truth = rn.cohort_labels(load_table(spark, base, "member_snapshots"),
                             load_table(spark, base, "code_lookup"),
                             load_table(spark, base, "sub_orders"), *jobs.RENEWAL_SCORE)
    j = scored.join(truth, (scored.expire_date == truth.stat_date) & (scored.uid == truth.uid))
    assert j.count() == scored.count() == truth.count() >= 200
    assert auc(j.select(F.col("probability").alias("p"),
                        F.col("renewed").cast("double").alias("label"))) >= 0.65


def test_churn_features_ignore_rows_after_the_cutoff(spark):
    log = load_table(spark, data_dir("odd"), "client_log")
    c = jobs.CHURN_SCORING_DATE
    full = md.churn_examples(log, c, with_label=False)
    past = md.churn_examples(log.where(F.col("day") < F.lit(c)), c, with_label=False)
    assert sorted(full.collect()) == sorted(past.collect())


def test_renewal_features_ignore_later_orders(spark):
    base = data_dir("odd")
    snaps = load_table(spark, base, "member_snapshots")
    codes = load_table(spark, base, "code_lookup")
    orders = load_table(spark, base, "sub_orders")
    lo, hi = jobs.RENEWAL_SCORE
    cut = (lo.toordinal() - 7 - 719163) * 86400 - 8 * 3600  # midnight UTC+8
    cols = ["stat_date", "uid", "prior_paid", "prior_orders",
            "prior_amount", "days_since_paid"]
    day = F.col("stat_date") == F.lit(lo)
    a = md.renewal_examples(snaps, codes, orders, lo, lo).where(day).select(*cols)
    b = md.renewal_examples(snaps, codes, orders.where(F.col("inputtime") < cut), lo, lo)
    b = b.where(day).select(*cols)
    assert sorted(a.collect()) == sorted(b.collect())


def test_segments_cover_every_account(spark):
    base = data_dir("sf0.001")
    seg = jobs.user_behaviour_clusters(spark, base, k=3)
    from prodlytics.plans.labels import member_activity_daily
    assert seg.count() == member_activity_daily(spark, base).count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_training_cutoffs_of_short_logs():
    day = jobs.CHURN_SCORING_DATE
    latest = day - timedelta(days=28)
    assert len(jobs.churn_training_cutoffs(day)) == jobs.CHURN_TRAINING_CUTOFFS
    assert jobs.churn_training_cutoffs(day, first_day=latest - timedelta(days=3)) == [latest]
    with pytest.raises(ValueError):
        jobs.churn_training_cutoffs(day, first_day=latest)
