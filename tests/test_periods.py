from datetime import date


def test_results_do_not_depend_on_session_time_zone(spark):
    from prodlytics.functions.timecols import epoch_day, epoch_text
    df = spark.createDataFrame([(1554048000,)], "t long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got.append(tuple(df.select(epoch_day("t", 8), epoch_text("t", 8)).first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(date(2019, 4, 1), "2019-04-01 00:00:00")] * 3
