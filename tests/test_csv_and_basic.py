import datetime as dt

import pytest

from civicflow.functions.columns import normalize_columns
from civicflow.operators import basic as B
from civicflow.sources import csv_files as CF
from civicflow.sources import store as ST


def _write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_csv_defaults_and_names(spark, scratch_dir):
    # Made-up delivery text for the test.
    _write(f"{scratch_dir}/a.csv", ' Case  Name ,Amt (x.y),c\n,"", \n007,1\n1,2,3,4\n')
    df = normalize_columns(CF.scan_csv(spark, f"{scratch_dir}/a.csv"))
    assert df.columns == ["case_name", "amt_(x.y)", "c"]
    rows = df.collect()
    assert tuple(rows[0]) == (None, None, " ")
    assert tuple(rows[1]) == ("007", "1", None)
    assert tuple(rows[2]) == ("1", "2", "3")
    inferred = CF.scan_csv_inferred(spark, f"{scratch_dir}/a.csv")
    assert dict(inferred.dtypes)[" Case  Name "] == "int"


def test_header_collision_names_both(spark, scratch_dir):
    _write(f"{scratch_dir}/b.csv", "Case Name,case_name\n1,2\n")
    with pytest.raises(ValueError) as e:
        normalize_columns(CF.scan_csv(spark, f"{scratch_dir}/b.csv"))
    assert "Case Name" in str(e.value) and "case_name" in str(e.value)


def test_csv_to_parquet_and_isolated_datasets(spark, scratch_dir):
    import os
    os.makedirs(f"{scratch_dir}/bronze/2021-09-18")
    _write(f"{scratch_dir}/bronze/2021-09-18/good.csv", "Incident ID,Road Condition\n1,DRY\n2,\n")
    n = CF.csv_to_parquet(spark, f"{scratch_dir}/bronze/2021-09-18/good.csv", f"{scratch_dir}/silver")
    assert n == 2 and CF.scan_parquet(spark, f"{scratch_dir}/silver").columns == ["incident_id", "road_condition"]
    # A dataset may be replaced by one made from itself.
    CF.write_parquet(CF.scan_parquet(spark, f"{scratch_dir}/silver").limit(1).select("road_condition"), f"{scratch_dir}/silver")
    again = CF.scan_parquet(spark, f"{scratch_dir}/silver")
    assert again.columns == ["road_condition"] and again.count() == 1
    status = CF.ingest_datasets(spark, f"{scratch_dir}/bronze", f"{scratch_dir}/store", ["missing", "good"], "2021-09-18")
    assert status[0][:2] == ("missing", False) and status[1] == ("good", True, None)
    assert ST.read_snapshot_from_store(spark, f"{scratch_dir}/store", "good", "2021-09-18").count() == 2


def test_timestamp_casts(spark):
    df = spark.createDataFrame([("2015-01-02 03:04:05",), ("junk",), ("1/2/2015 3:04:05 PM",)], "t string")
    plain = [r.t for r in B.cast_timestamp(df, "t").collect()]
    assert plain == [dt.datetime(2015, 1, 2, 3, 4, 5), None, None]
    fmt = [r.t for r in B.cast_timestamp(df, "t", "M/d/yyyy h:mm:ss a").collect()]
    assert fmt == [None, None, dt.datetime(2015, 1, 2, 15, 4, 5)]


def test_filters_fills_and_keys(spark):
    df = spark.createDataFrame([("a", 1000, 9), (None, 1001, 10), ("b", 5, None)], "k string, c int, m int")
    assert [r.c for r in B.filter_above(df, "c", 1000).collect()] == [1001]
    assert B.filter_in(df, "m", [9, 10]).count() == 2
    assert B.drop_columns(df, "m").columns == ["k", "c"]
    assert [r.m for r in B.fill_nulls(df, 0, ["m"]).collect()] == [9, 10, 0]
    assert {r.k: r.c for r in B.sum_by_key(df, "k", ["c"]).collect()} == {"a": 1000, "b": 5}
    assert B.column_max(df, "c").first()[0] == 1001
    assert [r.c for r in B.first_rows(df, ["c"], 2).collect()] == [5, 1000]


def test_yearly_mean_over_observed_years(spark):
    # One area: 10 events in 2014, none in 2015, 20 in 2016, 3 undated.
    rows = [("A", dt.datetime(2014, 5, 1))] * 10 + [("A", dt.datetime(2016, 5, 1))] * 20 + [("A", None)] * 3
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    yearly = B.count_by_key_year(df, "k", "t")
    assert B.mean_by_key(yearly, "k", "count").first()["count"] == pytest.approx(11.0)


def test_month_category_and_monthly_totals(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2014, 1, 5), "DRY"), (dt.datetime(2014, 1, 6), "DRY"), (dt.datetime(2014, 2, 1), None)],
        "t timestamp_ntz, c string")
    got = {(r.year, r.mth, r.c): r["count"] for r in B.count_by_month_category(df, "t", "c").collect()}
    assert got == {(2014, 1, "DRY"): 2, (2014, 2, None): 1}
    daily = spark.createDataFrame([(dt.date(2014, 1, 5), 2), (dt.date(2014, 1, 6), 3), (None, 7)], "d date, n long")
    assert [(r.mth, r.year, r.n) for r in B.monthly_totals(daily, "d", "n").collect()] == [(1, 2014, 5)]


def test_csv_with_line_breaks_is_read_by_many_tasks(spark, scratch_dir):
    """The rows of Spark's own reader, which gives such a file to one task. Made-up text."""
    import os

    rows = ["Id, Free  Text ,c", '1,"two\nlines, and a ""quote""",x', "2,,", "", '3,"",short', "4", "5,a,b,extra", '6,"\n\n",é']
    os.makedirs(f"{scratch_dir}/in")
    _write(f"{scratch_dir}/in/a.csv", "\n".join(rows + [f'{i},"text\n{i}",z' for i in range(400)]) + "\n")
    _write(f"{scratch_dir}/in/b.csv", "\n".join(rows))
    expected = spark.read.csv(f"{scratch_dir}/in", header=True, multiLine=True, escape='"')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
        got = CF.scan_csv_records(spark, f"{scratch_dir}/in")
        assert spark.read.text(f"{scratch_dir}/in/a.csv").rdd.getNumPartitions() > 5
        found = sorted(map(tuple, got.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got.columns == expected.columns
    assert found == sorted(map(tuple, expected.collect()), key=str)
