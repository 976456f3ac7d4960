"""The daily run: ingest a run date's deliveries, then write every report for
that date to the report store."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from civicflow import config as C
from civicflow.plans import accidents, areas, quality, seasonality, service
from civicflow.plans.ingest import DEFAULT_RUN_DATE, ingest_run_date
from civicflow.sources import store as ST
from civicflow.sources.tables import as_date, load_table

log = logging.getLogger(__name__)

# Every report on the snapshot of one run date.
REPORTS = (
    seasonality.daily_accident_counts, seasonality.seasonality_matrix, seasonality.month_effects,
    seasonality.month_effects_fit, seasonality.month_effects_diagnostics, seasonality.monthly_forecast,
    seasonality.monthly_forecast_intervals, seasonality.road_condition_share_by_year,
    seasonality.road_condition_share_fall,
    areas.service_counts_by_area, areas.area_heat_table, areas.max_area_count, areas.area_hotspots,
    areas.top_accident_areas, areas.hotspot_overlap, areas.area_rank_comparison, areas.area_count_correlation,
    areas.assign_points_to_neighborhoods, areas.service_counts_by_polygon, areas.neighborhood_name_reconciliation,
    areas.accidents_around_requests,
    accidents.accidents_by_hour_weekday, accidents.accident_offenses_by_area, accidents.injuries_by_condition,
    accidents.vulnerable_user_accidents, accidents.district_accident_rates, accidents.year_over_year_by_area,
    accidents.late_reported_accidents, accidents.grid_cell_hotspots, accidents.rolling_area_counts,
    accidents.anomalous_days, accidents.approx_distinct_addresses, accidents.approx_top_addresses,
    service.daily_service_counts, service.request_types_by_area, service.request_seasonality_by_type,
    service.resolution_time_by_type, service.resolution_time_by_area, service.resolution_time_by_source,
    service.open_case_backlog, service.first_call_resolution_rate, service.daily_count_correlation,
    quality.column_quality_profile, quality.time_order_violations,
)


def daily_run_reports(spark: SparkSession, root: str, exec_date=DEFAULT_RUN_DATE, store: str | None = None,
                      at_once: int = 4) -> DataFrame:
    """Ingests every dataset announced for the run date into the store (on top
    of the stored tables under ``root``), computes the reports from that
    date's snapshots, ``at_once`` at a time, and writes each to the store as
    ``report_<name>``.

    Returns one row per step: ``(step, name, ok, rows)``. A report that needs a
    dataset that was not loaded is not written and marked as failed, as is one
    that cannot be computed; the others go on.
    """
    store = store or C.run_dir(spark, "daily-run")
    d = as_date(exec_date)
    status = ingest_run_date(spark, root, d, store).collect()
    tables = {C.NEIGHBORHOODS: load_table(spark, root, C.NEIGHBORHOODS)}
    for s in status:
        if s.ok:
            name = C.DATASET_TABLES[s.dataset]
            tables[name] = ST.read_table(spark, store, name, base=load_table(spark, root, name))

    def write(report) -> tuple[str, str, bool, int | None]:
        name = report.__name__
        try:
            rows = ST.write_snapshot(spark, report(spark, tables, exec_date=d), store, f"report_{name}", d)["rows"]
            return "report", name, True, rows
        except KeyError as exc:
            log.warning("report %s of %s not written: %s was not loaded", name, d, exc)
        except PySparkException:
            log.exception("report %s of %s failed", name, d)
        return "report", name, False, None

    with ThreadPoolExecutor(at_once) as pool:
        reports = list(pool.map(write, REPORTS))
    steps = [("ingest", s.dataset, s.ok, s.rows) for s in status] + reports
    return spark.createDataFrame(steps, "step string, name string, ok boolean, rows bigint")
