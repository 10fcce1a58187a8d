from datetime import date

from prodlytics.operators import labels as lab
from tests.rows import client_log

D = date(2024, 3, 5)


def ev(wsid, logtype, logitem, params=None, platform="win"):
    return dict(wsid=wsid, devid="d", logtype=logtype, logitem=logitem, params=params or {},
                platform=platform, day=D)


def test_flags_are_or_across_platforms(spark):
    log = client_log(spark, [
        ev("u", "export", "effect_usage", {"audio_name_select": "x", "title_name_select": "null"}),
        ev("u", "export", "effect_usage", {"effect_name_select": ""}, platform="mac"),
    ])
    r = lab.daily_labels(log).first()
    assert (r.ever_effect_usage_audio, r.ever_effect_usage_title, r.ever_effect_usage_transition,
            r.ever_effect_usage_effect, r.ever_effect_usage_element) == (1, 0, 0, 1, 0)
    narrow = sorted(lab.parameter_flags(log).collect())
    assert [(r.platform, r.audio, r.effect) for r in narrow] == [("mac", 0, 1), ("win", 1, 0)]


def test_panel_items_match_exactly_and_counts_keep_repeats(spark):
    log = client_log(spark, [
        ev("a", "screen", "Crop"), ev("a", "screen", "crop "),
        ev("b", "screen", "crop"), ev("b", "export", "export_success"),
        ev("b", "export", "export_success"),
        ev("c", "export", "export_format", {"export_type": "vidhub"}),
        ev("d", "export", "export_format", {"export_type": "VidHub"}),
        ev(None, "screen", "crop"),
    ])
    rows = {r.wsid: r for r in lab.daily_labels(log).collect()}
    assert set(rows) == {"b", "d"}
    assert rows["b"].ever_use_crop_panel == 1 and rows["b"].export_count == 2
    assert rows["d"].ever_export_video_site == 1 and rows["d"].export_count == 0


def test_login_on_any_platform_moves_last_active(spark):
    prev = spark.createDataFrame([("u", date(2024, 1, 1), date(2024, 1, 9), date(2024, 3, 4))],
                                 "wsid string, first_active date, last_active date, day date")
    log = client_log(spark, [dict(wsid="u", logtype="base", logitem="login_status", day=D),
                             dict(wsid="n", logtype="base", logitem="login_status", day=D),
                             dict(wsid="n", logtype="base", logitem="login_status", day=D,
                                  platform="mac")])
    rows = {r.wsid: r for r in lab.advance_member_activity(prev, lab.logins(log), D).collect()}
    assert rows["u"].last_active == D and rows["u"].first_active == date(2024, 1, 1)
    assert (rows["n"].first_active, rows["n"].last_active) == (D, D) and len(rows) == 2


def test_top_effect_names_keeps_ties_and_exact_names(spark):
    composed, decomposed = "Caf\u00e9", "Cafe\u0301"
    names = ["A"] * 3 + ["B"] * 2 + ["C"] * 2 + [composed, decomposed, "", "null"]
    log = client_log(spark, [ev("u", "export", "effect_usage", {"effect_name_select": n})
                             for n in names])
    rows = sorted((r.name, r.uses, r.rank) for r in lab.top_effect_names(log, 2).collect())
    assert rows == [("A", 3, 1), ("B", 2, 2), ("C", 2, 2)]
    all_rows = lab.top_effect_names(log, 20).collect()
    assert {r.name for r in all_rows} == {"A", "B", "C", composed, decomposed}
