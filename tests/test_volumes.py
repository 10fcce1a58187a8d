from datetime import date, timedelta

from prodlytics.operators.volumes import unusual_volumes

START = date(2024, 1, 1)


def test_a_broken_load_is_flagged_and_weekends_are_not(spark):
    days = [START + timedelta(days=i) for i in range(91)]
    rows = {d: (300 if d.weekday() > 4 else 1000) + i % 5 for i, d in enumerate(days)}
    rows[days[70]] = 500  # half of a Monday's rows
    del rows[days[80]]
    df = spark.createDataFrame([("a", d, n) for d, n in rows.items()], "series string, day date, row_count long")
    got = {r.day: r for r in unusual_volumes(df, START, days[-1]).collect()}
    assert [d for d in days if got[d].unusual] == [days[70], days[80]]
    assert got[days[80]].row_count == 0 and len(got) == 91
    assert got[days[27]].expected is None and got[days[28]].expected == 1001.5
    assert got[days[55]].spread is None and got[days[56]].spread is not None
