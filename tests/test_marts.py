from datetime import date, timedelta
from decimal import Decimal
from prodlytics.operators.prepare import merge_shards
from prodlytics.sources.tables import SCHEMAS

A = date(2024, 4, 1)


def epoch_days_before(n):
    return str(int(((A - timedelta(days=n)) - date(1970, 1, 1)).days * 86400 + 3600))


def lines(spark, rows):
    out = [(i, uid, 800, 1, "t", None, None, None, ono, "tr", 1, t)
           for i, (uid, ono, t) in enumerate(rows)]
    return spark.createDataFrame(out, SCHEMAS["order_lines"])


def test_shard_merge_keeps_id_copies(spark):
    # Made-up customer rows and addresses for the test.
    base = (1, 7, "a@x", "a") + (None,) * 16 + (1,)
    rows = [(0,) + base, (3,) + base, (5, 99) + base[1:], (2, 8, 99999999999, "t@x") + (None,) * 18]
    df = spark.createDataFrame(rows, SCHEMAS["customer_shards"])
    out = merge_shards(df).collect()
    assert len(out) == 2 and out[0] == out[1]
