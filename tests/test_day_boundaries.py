"""Whole-day boundaries of delay and age buckets, on rows built by the test."""

import datetime as dt

from civicflow.plans import accidents as A

D = dt.date(2021, 9, 17)
T0 = dt.datetime(2019, 3, 1, 12, 0, 0)


def test_late_report_buckets(spark, scratch_dir):
    delays = {
        1: dt.timedelta(days=29, hours=23, minutes=59, seconds=59),  # not late
        2: dt.timedelta(days=30),                                    # 30-89d
        3: dt.timedelta(days=89, hours=23),                          # 30-89d
        4: dt.timedelta(days=90),                                    # 90-364d
        5: dt.timedelta(days=365),                                   # 365d+
    }
    rows = [(i, f"{i}01", T0, T0 + d, D) for i, d in delays.items()]
    rows.append((6, "601", None, T0, D))                             # no occurrence: excluded
    rows.append((5, "502", T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=400), D))  # earliest wins
    spark.createDataFrame(
        rows, "incident_id long, offense_id string, first_occurrence_date timestamp_ntz, "
              "reported_date timestamp_ntz, exec_date date",
    ).write.parquet(f"{scratch_dir}/accident_reports.parquet")
    got = {(r.occurrence_year, r.bucket): r.incidents for r in A.late_reported_accidents(spark, scratch_dir).collect()}
    assert got == {(2019, "30-89d"): 2, (2019, "90-364d"): 1, (2019, "365d+"): 1}
