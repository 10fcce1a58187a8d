"""Builders of small input tables for worked cases."""

from datetime import date, datetime, timezone

from prodlytics.sources.tables import SCHEMAS


def client_log(spark, rows):
    """Rows as dicts; missing columns are NULL, ``log_time`` defaults to noon of ``day``."""
    names = [f.name for f in SCHEMAS["client_log"].fields]
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("product", "editor")
        r.setdefault("platform", "win")
        if "log_time" not in r and isinstance(r.get("day"), date):
            d = r["day"]
            r["log_time"] = datetime(d.year, d.month, d.day, 12, tzinfo=timezone.utc)
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, SCHEMAS["client_log"])


def table(spark, name, rows):
    names = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])


def launch(devid, day, version=None, product_id=None, **kw):
    params = {}
    if version is not None:
        params["app_version"] = version
    if product_id is not None:
        params["product_id"] = product_id
    return dict(devid=devid, logtype="base", logitem="app_launch", params=params, day=day, **kw)
