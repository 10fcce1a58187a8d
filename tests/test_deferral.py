from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from prodlytics.operators.deferral import deferred_revenue
from prodlytics.plans.deferral import deferred_revenue_monthly
from tests.oracle import data_dir
from tests.rows import table

CHINA = timezone(timedelta(hours=8))


def order(id, bought, open_type, amount, type="2", status="20", pay_type="1"):
    return dict(id=id, inputtime=int(datetime(*bought, tzinfo=CHINA).timestamp()), open_type=open_type,
                amount=None if amount is None else Decimal(amount), type=type, status=status, pay_type=pay_type)


def test_worked_case(spark):
    orders = table(spark, "sub_orders", [
        order(1, (2024, 1, 21, 0, 30), "month", "10.00"),  # 11 of 30 days in January, 19 in February
        order(1, (2024, 1, 21, 0, 30), "month", "10.00"),
        order(2, (2024, 1, 31, 23, 59), "day", "0.99"),
        order(3, (2023, 12, 31, 12), "year", "365.00"),  # 1 day in December, 31 in January, 29 in February
        order(4, (2024, 1, 5), "month", "50.00", status="1"), order(5, (2024, 1, 5), "month", "0.00", pay_type="20"),
        order(6, (2024, 1, 5), "month", None), order(7, (2024, 6, 1), "year", "9.00", type="3")])
    got = {(r.month.month, r.type): (str(r.billed), str(r.earned), str(r.deferred))
           for r in deferred_revenue(orders, date(2024, 1, 1), date(2024, 2, 1)).collect()}
    assert got == {(1, "2"): ("10.99", "35.66", "339.33"), (2, "2"): ("0.00", "35.33", "304.00"),
                   (1, "3"): ("0.00", "0.00", "0.00"), (2, "3"): ("0.00", "0.00", "0.00")}


def test_rerun_replaces_its_months_only(spark, scratch):
    base = data_dir("sf0.001")
    whole = sorted(deferred_revenue_monthly(spark, base, path=scratch).collect())
    again = deferred_revenue_monthly(spark, base, date(2024, 2, 1), date(2024, 3, 1), scratch).collect()
    assert sorted(again) == [r for r in whole if r.month in (date(2024, 2, 1), date(2024, 3, 1))]
    assert spark.read.parquet(scratch).count() == len(whole)
