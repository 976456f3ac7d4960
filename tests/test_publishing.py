"""The quality gate before the published accident table."""

import datetime as dt

from civicflow.plans.publishing import SNAPSHOT_QUALITY_SQL, snapshot_quality_gate
from civicflow.sources import store as ST
from conftest import assert_same, duck


def test_counts_match_sql(spark, odd_root):
    got = snapshot_quality_gate(spark, odd_root).where("rule <> 'lost_offense'").select("exec_date", "rule", "checked", "failed")
    assert_same(got, duck(odd_root, SNAPSHOT_QUALITY_SQL))


def test_a_bad_snapshot_is_held_back_and_never_compared_with(spark, scratch_dir):
    days = [dt.date(2021, 1, n) for n in (1, 2, 3, 4)]
    # Made up: the second snapshot lacks half the offenses, the third is whole, the fourth repeats its rows.
    offenses = {days[0]: range(10), days[1]: range(5), days[2]: range(12), days[3]: [*range(12)] * 2}
    rows = [(str(i), "Baker", dt.datetime(2020, 5, 1), d) for d, ids in offenses.items() for i in ids]
    spark.createDataFrame(rows, "offense_id string, neighborhood_id string, first_occurrence_date timestamp_ntz, exec_date date") \
        .write.parquet(f"{scratch_dir}/accident_reports.parquet")
    spark.createDataFrame([("Baker",)], "nbhd_name string").write.parquet(f"{scratch_dir}/neighborhoods.parquet")
    store = f"{scratch_dir}/store"
    got = {(r.exec_date, r.rule): r for r in snapshot_quality_gate(spark, scratch_dir, store=store).collect()}
    assert [got[d, "repeated_row"].published for d in days] == [True, False, True, False]
    lost = [(got[d, "lost_offense"].checked, got[d, "lost_offense"].failed) for d in days]
    assert lost == [(0, 0), (10, 5), (10, 0), (12, 0)]
    assert (got[days[3], "repeated_row"].failed, got[days[3], "unknown_area"].ok) == (12, True)
    published = spark.read.parquet(ST.table_root(store, "published_accidents"))
    assert published.count() == 12 and published.first().exec_date == days[2]
