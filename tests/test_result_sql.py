"""Every job with result SQL returns exactly what the SQL states, on two data sets."""

import importlib

import pytest

from prodlytics.plans import result_sql, result_sql_names
from tests.oracle import assert_same, data_dir

MODULES = ["plans.devices", "plans.labels", "plans.funnel", "plans.renewal", "plans.marts",
           "plans.imports", "plans.quality", "plans.usage", "plans.history", "plans.membership", "plans.product_use",
           "plans.cleaning", "plans.deferral",
           "streaming.jobs", "streaming.sessions"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"prodlytics.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", result_sql_names())
def test_job_matches_result_sql(spark, name, dataset):
    base = data_dir(dataset)
    df = job(name)(spark, base)
    assert_same(df, base, result_sql(name))
