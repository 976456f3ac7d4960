import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from civicflow.plans import quality as Q
from civicflow.plans import snapshots as S

from conftest import assert_same, duck


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_accident_snapshots_matches_sql(spark, root, scratch_dir):
    got = S.merge_accident_snapshots(spark, root, out=f"{scratch_dir}/cur")
    assert_same(got, duck(root, S.MERGE_ACCIDENT_SNAPSHOTS_SQL))
    assert got.count() == got.select("offense_id").distinct().count()


def test_merge_on_odd_rows(spark, odd_root, scratch_dir):
    got = S.merge_accident_snapshots(spark, odd_root, out=f"{scratch_dir}/cur")
    assert_same(got, duck(odd_root, S.MERGE_ACCIDENT_SNAPSHOTS_SQL))


def test_service_history_matches_sql(spark, root, scratch_dir):
    got = S.service_history_merge(spark, root, out=f"{scratch_dir}/hist")
    assert_same(got, duck(root, S.SERVICE_HISTORY_MERGE_SQL))


def test_upsert_any_order_and_idempotent(spark, root):
    acc = spark.read.parquet(f"{root}/accident_reports.parquet")
    dates = [r[0] for r in acc.select("exec_date").distinct().collect()]
    batch = _sorted_rows(S.current_accidents(acc))
    for seed in (1, 2):
        order = dates[:]
        random.Random(seed).shuffle(order)
        cur = S.current_accidents(acc.where(F.col("exec_date") == order[0]))
        for d in order[1:]:
            cur = S.upsert_accidents(cur, acc.where(F.col("exec_date") == d))
        assert _sorted_rows(cur) == batch
    again = S.upsert_accidents(S.current_accidents(acc), acc.where(F.col("exec_date") == dates[0]))
    assert _sorted_rows(again) == batch


PAIRS = [
    (S.snapshot_changes, S.SNAPSHOT_CHANGES_SQL),
    (S.case_status_transitions, S.CASE_STATUS_TRANSITIONS_SQL),
    (S.read_snapshot, S.READ_SNAPSHOT_SQL),
    (Q.duplicate_rows_report, Q.DUPLICATE_ROWS_REPORT_SQL),
    (Q.column_quality_profile, Q.COLUMN_QUALITY_PROFILE_SQL),
    (Q.snapshot_volume_monitor, Q.SNAPSHOT_VOLUME_MONITOR_SQL),
    (Q.service_window_check, Q.SERVICE_WINDOW_CHECK_SQL),
    (Q.time_order_violations, Q.TIME_ORDER_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_snapshot_and_quality_reports_match_sql(spark, root, fn, sql):
    got = fn(spark, root)
    exp = duck(root, sql)
    if "changed_columns" in exp.columns:
        got = got.withColumn("changed_columns", F.concat_ws(",", "changed_columns"))
        exp["changed_columns"] = exp["changed_columns"].map(lambda v: ",".join(v))
    assert_same(got, exp)


@pytest.mark.parametrize("fn,sql", PAIRS[:2] + PAIRS[3:4] + PAIRS[5:6],
                         ids=["changes", "transitions", "duplicates", "volumes"])
def test_snapshot_reports_on_odd_rows(spark, odd_root, fn, sql):
    got = fn(spark, odd_root)
    exp = duck(odd_root, sql)
    if "changed_columns" in exp.columns:
        got = got.withColumn("changed_columns", F.concat_ws(",", "changed_columns"))
        exp["changed_columns"] = exp["changed_columns"].map(lambda v: ",".join(v))
    assert_same(got, exp)


def test_read_snapshot_missing_date_is_empty(spark, root):
    assert S.read_snapshot(spark, root, exec_date="2020-01-01").count() == 0
    svc = S.read_snapshot(spark, root, dataset="service_requests", exec_date="2021-09-13")
    assert "case_id" in svc.columns and svc.count() > 0


def test_sql_over_snapshots(spark, root):
    got = S.sql_over_snapshots(spark, root)
    assert got.count() == 77
    custom = S.sql_over_snapshots(spark, root, "SELECT count(*) AS n FROM incidents").first().n
    exp = duck(root, "SELECT count(DISTINCT incident_id) AS n FROM accident_reports WHERE exec_date = DATE '2021-09-17'")
    assert custom == exp.n[0]


def test_changes_rules(spark):
    rows = [
        ("a", 1, dt.date(2021, 1, 1)), ("a", 1, dt.date(2021, 1, 2)),   # unchanged
        ("b", 1, dt.date(2021, 1, 1)), ("b", 2, dt.date(2021, 1, 2)),   # update
        ("c", None, dt.date(2021, 1, 1)), ("c", None, dt.date(2021, 1, 2)),  # NULL = NULL
        ("d", 1, dt.date(2021, 1, 2)),                                    # insert
        ("e", 1, dt.date(2021, 1, 1)),                                    # delete
        ("f", 1, dt.date(2021, 1, 1)), ("f", 1, dt.date(2021, 1, 1)), ("f", 1, dt.date(2021, 1, 2)),
        ("g", 1, dt.date(2021, 1, 1)), ("g", None, dt.date(2021, 1, 2)),  # value to NULL
        ("h", 1, dt.date(2021, 1, 2)), ("h", 2, dt.date(2021, 1, 2)), ("h", 1, dt.date(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k string, v int, exec_date date")
    got = {r.k: (r.change, list(r.changed_columns))
           for r in S.changes_between(df, "k", ["k", "v"], "2021-01-01", "2021-01-02").collect()}
    assert got == {"b": ("update", ["v"]), "d": ("insert", []), "e": ("delete", []),
                   "g": ("update", ["v"]), "h": ("update", ["v"])}


def test_column_profile_of_service_snapshot_against_pandas(spark, root):
    import re
    got = {r.column_name: r for r in Q.column_quality_profile(spark, root, table="service_requests").collect()}
    pdf = duck(root, "SELECT * FROM service_requests WHERE exec_date = DATE '2021-09-17'")
    assert set(got) == set(pdf.columns) - {"exec_date"}
    text = {f.name for f in spark.read.parquet(f"{root}/service_requests.parquet").schema.fields
            if f.dataType.simpleString() == "string"}
    for c, r in got.items():
        col = pdf[c]
        assert r.rows == len(pdf)
        assert r.nulls == int(col.isna().sum())
        assert r.distinct == col.dropna().nunique()
        if c in text:
            blanks = sum(1 for v in col.dropna() if re.fullmatch(r"\s*", v))
            assert r.blanks == blanks, c
        else:
            assert r.blanks is None


def test_merging_twice_changes_nothing_and_new_dates_are_added(spark, root, scratch_dir):
    from civicflow.plans import snapshots

    accidents = spark.read.parquet(f"{root}/accident_reports.parquet")
    some, store = f"{scratch_dir}/some", f"{scratch_dir}/merged"
    accidents.where("exec_date < '2021-09-17'").write.parquet(f"{some}/accident_reports.parquet")
    first = snapshots.merge_accident_snapshots(spark, some, store)
    assert snapshots.merge_accident_snapshots(spark, some, store).inputFiles() == first.inputFiles()
    grown = snapshots.merge_accident_snapshots(spark, root, store)
    whole = snapshots.merge_accident_snapshots(spark, root)
    assert grown.count() == whole.count() and grown.exceptAll(whole.select(*grown.columns)).count() == 0


def test_superseded_versions(spark, root, odd_root):
    from civicflow.plans import snapshots

    assert_same(snapshots.snapshot_store_vacuum(spark, root), duck(root, snapshots.SNAPSHOT_STORE_VACUUM_SQL))
    listed = {r.version for r in snapshots.snapshot_store_vacuum(spark, odd_root, retention_days=1).collect()}
    assert {r.version for r in snapshots.snapshot_store_vacuum(spark, odd_root, retention_days=8).collect()} <= listed
