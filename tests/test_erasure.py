from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from prodlytics.sources import erasure
from prodlytics.sources.warehouse import overwrite_table

DAYS = [date(2024, 1, d) for d in range(1, 5)]


def stored(spark, root):
    """Two logs of made-up accounts. On day 2 only listed ones occur, on day 4 none."""
    rows = [(day, w, i) for i in range(3) for day in DAYS for w in ("7", "8", "07", None, "")
            if (day == DAYS[1]) == (w == "7") or (w == "7" and day == DAYS[0])]
    for name in ("a", "b"):
        overwrite_table(spark.createDataFrame(rows, "day date, wsid string, n int"), f"{root}/{name}", partition_by="day")
    return {name: f"{root}/{name}" for name in ("a", "b")}, sorted(map(str, rows))


def rows_of(spark, path):
    return sorted(str((r.day, r.wsid, r.n)) for r in spark.read.parquet(path).collect())


def files(path, day):
    return {p.name: p.stat().st_mtime_ns for p in Path(path, f"day={day}").iterdir()}


def test_only_listed_accounts_go(spark, scratch):
    tables, before = stored(spark, scratch)
    listed = spark.createDataFrame([("7",), ("7",), ("unknown",)], "wsid string")
    untouched = files(tables["a"], DAYS[3])
    report = {(r.source, r.day): (r.removed_rows, r.kept_rows)
              for r in erasure.erase_accounts(spark, tables, listed, f"{scratch}/one").collect()}
    want = {DAYS[0]: (3, 12), DAYS[1]: (3, 0), DAYS[2]: (0, 12), DAYS[3]: (0, 12)}
    assert report == {(name, d): n for name in tables for d, n in want.items()}
    assert files(tables["a"], DAYS[3]) == untouched
    left = [r for r in before if "'7'" not in r]
    assert rows_of(spark, tables["a"]) == left == rows_of(spark, tables["b"])
    again = erasure.erase_accounts(spark, tables, listed, f"{scratch}/two")
    assert again.agg(F.sum("removed_rows"), F.sum("kept_rows")).first() == (0, 2 * len(left))
    assert rows_of(spark, tables["a"]) == left


@pytest.mark.parametrize("stop_at", ["staging", "second table", "between partitions", "last mark"])
def test_stopped_runs_are_finished_by_the_next(spark, scratch, monkeypatch, stop_at):
    tables, before = stored(spark, scratch)
    listed = spark.createDataFrame([("7",)], "wsid string")
    calls = []

    def stopping(real, after):
        def run(*args):
            calls.append(args)
            if len(calls) > after:
                raise KeyboardInterrupt
            return real(*args)
        return run
    # The copies of four partitions are written before the first partition is replaced;
    # mark_finished runs when all partitions are in place.
    target, after = {"staging": ("_affected", 0), "second table": ("_replace", 1),
                     "between partitions": ("overwrite_partition", 5), "last mark": ("mark_finished", 0)}[stop_at]
    with monkeypatch.context() as m:
        m.setattr(erasure, target, stopping(getattr(erasure, target), after))
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_accounts(spark, tables, listed, f"{scratch}/batch")
    if stop_at == "staging":
        assert rows_of(spark, tables["a"]) == before
    report = erasure.erase_accounts(spark, tables, listed, f"{scratch}/batch")
    assert report.agg(F.sum("removed_rows")).first()[0] == 12
    left = [r for r in before if "'7'" not in r]
    assert rows_of(spark, tables["a"]) == left == rows_of(spark, tables["b"])


def test_partitions_are_rewritten_without_a_shuffle(spark, scratch, monkeypatch):
    tables, _ = stored(spark, scratch)
    plans, real = [], erasure.overwrite_partition

    def recorded(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, *args)
    monkeypatch.setattr(erasure, "overwrite_partition", recorded)
    listed = spark.createDataFrame([("7",)], "wsid string").repartition(2)
    erasure.erase_accounts(spark, tables, listed, f"{scratch}/one")
    assert len(plans) == 8  # two days of two tables, each copied and replaced
    assert sum("BroadcastHashJoin" in p for p in plans) == 4 and not any("SortMergeJoin" in p for p in plans)


def test_rows_without_a_day_are_erased(spark, scratch):
    rows = [(None, "7", 1), (None, "8", 2), (DAYS[0], "7", 3)]
    overwrite_table(spark.createDataFrame(rows, "day date, wsid string, n int"), f"{scratch}/a", partition_by="day")
    listed = spark.createDataFrame([("7",)], "wsid string")
    erasure.erase_accounts(spark, {"a": f"{scratch}/a"}, listed, f"{scratch}/one")
    assert rows_of(spark, f"{scratch}/a") == ["(None, '8', 2)"]
