from pyspark.sql import functions as F

from prodlytics.operators.history import member_history
from prodlytics.plans import history as jobs
from prodlytics.sources.tables import load_table
from prodlytics.sources.warehouse import overwrite_partition
from tests.oracle import data_dir, spark_rows


def test_advancing_equals_a_full_build(spark, scratch):
    base = data_dir("odd")
    snapshots = load_table(spark, base, "member_snapshots")
    days = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())
    before = member_history(snapshots.where(F.col("snapshot_date") <= F.lit(days[-3])))
    overwrite_partition(before, scratch, "as_of", days[-3])
    jobs.advance_member_history(spark, base, days[-2], days[-3], scratch)
    for _ in range(2):
        last = jobs.advance_member_history(spark, base, days[-1], days[-2], scratch)
        assert spark_rows(last) == spark_rows(member_history(snapshots))
