import csv
import io

import pytest
from civicflow.sources import store as ST
from civicflow.sources.replace import beside


def _python_records(lines):
    """Reference parse of one file with the csv module: (first line_no, fields)."""
    text = "\n".join(l[:-1] if l.endswith("\r") else l for _, l in lines)
    out = []
    reader = csv.reader(io.StringIO(text, newline=""))
    header = None
    for fields in reader:
        if header is None:
            header = fields
            continue
        if fields == [] or fields == header:
            continue
        out.append(fields)
    return header, out


def test_daily_run_reports(spark, root, scratch_dir):
    from civicflow.plans.daily import daily_run_reports
    got = {(r.step, r.name): r for r in daily_run_reports(spark, root, store=f"{scratch_dir}/d").collect()}
    assert got[("ingest", "traffic_accidents")].ok and got[("ingest", "service_requests")].ok
    reports = [k for k in got if k[0] == "report"]
    assert len(reports) > 40 and all(got[k].ok for k in reports)
    assert got[("report", "area_heat_table")].rows == 77
    assert got[("report", "seasonality_matrix")].rows == 12


def test_reports_of_a_failed_load_are_marked_once(spark, root, scratch_dir):
    from civicflow.plans.daily import daily_run_reports

    for _ in range(2):
        got = [r for r in daily_run_reports(spark, root, "2021-09-19", store=f"{scratch_dir}/f").collect() if r.step == "report"]
        assert len(got) == len({r.name for r in got}) > 40 and not any(r.ok for r in got)


def _tiny_root(spark, base, files):
    """A table root with crafted deliveries and lines (made up for the test)."""
    import datetime as dt
    rows, manifest = [], []
    for i, (name, lines) in enumerate(files.items()):
        manifest.append((name, "traffic_accidents", dt.date(2021, 9, 18), len(lines) - 1,
                         dt.datetime(2021, 9, 18, 5, i)))
        rows += [(name, n + 1, l) for n, l in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{base}/bronze_lines.parquet")
    spark.createDataFrame(manifest, "file_name string, dataset string, exec_date date, declared_rows long, received_at timestamp_ntz") \
        .write.parquet(f"{base}/deliveries.parquet")
    spark.createDataFrame([(1, "x", dt.date(2021, 9, 17))], "incident_id long, offense_id string, exec_date date") \
        .write.parquet(f"{base}/accident_reports.parquet")
    return base


def test_uncommitted_load_is_invisible(spark, scratch_dir):
    import datetime as dt
    store = f"{scratch_dir}/store"
    df = spark.createDataFrame([(1,), (2,)], "v int")
    ST.write_snapshot(spark, df, store, "t", "2021-09-18")
    # A load that stopped after writing its files but before they were put in place.
    df.union(df).write.parquet(beside(ST.date_path(store, "t", "2021-09-18"), "staged"))
    assert ST.read_snapshot_from_store(spark, store, "t", "2021-09-18").count() == 2
    ST.write_snapshot(spark, df.limit(1), store, "t", "2021-09-18")
    assert ST.read_snapshot_from_store(spark, store, "t", "2021-09-18").count() == 1
    assert ST.read_snapshot_from_store(spark, store, "t", dt.date(2021, 9, 19)).count() == 0
