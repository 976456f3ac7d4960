"""Physical plan checks: predicates reach the Parquet scan, scans read only
the needed columns, and event rows never pass through Python."""

import pytest

from civicflow.plans import accidents, areas, seasonality, snapshots


@pytest.fixture(autouse=True)
def _full_metadata(spark):
    # Show whole filter lists in plan text.
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan):
    return [l for l in plan.splitlines() if "FileScan parquet" in l or "Scan parquet" in l]


QUERIES = [
    ("seasonality_matrix", seasonality.seasonality_matrix, "accident_reports", {"first_occurrence_date"}),
    ("road_condition_share_by_year", seasonality.road_condition_share_by_year, "accident_reports",
     {"road_condition", "first_occurrence_date"}),
    ("top_accident_areas", areas.top_accident_areas, "accident_reports", {"neighborhood_id", "first_occurrence_date"}),
    ("area_heat_table", areas.area_heat_table, "service_requests", {"neighborhood"}),
    ("accident_offenses_by_area", accidents.accident_offenses_by_area, "accident_reports",
     {"incident_id", "offense_id", "neighborhood_id", "top_traffic_accident_offense"}),
]


@pytest.mark.parametrize("name,fn,table,needed", QUERIES, ids=[q[0] for q in QUERIES])
def test_snapshot_filter_pushed_and_columns_pruned(spark, root, name, fn, table, needed):
    plan = _plan(fn(spark, root))
    scans = [s for s in _scans(plan) if f"{table}.parquet" in s]
    assert scans, plan
    for s in scans:
        pushed = s.split("PushedFilters: [", 1)[1].split("]", 1)[0]
        assert "EqualTo(exec_date," in pushed, s
        schema = s.split("ReadSchema: struct<", 1)[1]
        cols = {c.split(":", 1)[0] for c in schema.rstrip(">").split(",")}
        assert cols <= needed | {"exec_date"}, (name, cols)


@pytest.mark.parametrize("fn", [seasonality.seasonality_matrix, areas.assign_points_to_neighborhoods,
                                snapshots.snapshot_changes,
                                accidents.rolling_area_counts])
def test_no_python_and_no_cross_product_on_event_rows(spark, root, fn):
    plan = _plan(fn(spark, root))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_date_range_reaches_scan(spark, root):
    plan = _plan(accidents.accidents_by_hour_weekday(spark, root))
    scan = [s for s in _scans(plan) if "accident_reports" in s][0]
    assert "GreaterThanOrEqual(first_occurrence_date" in scan and "LessThan(first_occurrence_date" in scan


def test_point_placement_broadcasts_the_area_index(spark, root):
    plan = _plan(areas.assign_points_to_neighborhoods(spark, root))
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan
