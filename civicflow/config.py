"""Defaults shared by the reports and helpers for locating shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Run date of the snapshot most reports read unless told otherwise.
DEFAULT_EXEC_DATE = "2021-09-17"
# Earlier snapshot used by the snapshot-to-snapshot comparisons.
DEFAULT_PREVIOUS_DATE = "2021-09-15"
# Full pre-pandemic years the seasonal analysis covers: [start, end).
DEFAULT_START = "2014-01-01"
DEFAULT_END = "2020-01-01"
DEFAULT_YEARS = (2014, 2015, 2016, 2017, 2018, 2019)
# Autumn months singled out by the road-condition analysis.
DEFAULT_FALL_MONTHS = (9, 10)

ACCIDENTS = "accident_reports"
SERVICE = "service_requests"
NEIGHBORHOODS = "neighborhoods"
BRONZE_LINES = "bronze_lines"
DELIVERIES = "deliveries"
UPDATE_LINES = "update_lines"
UPDATE_FILES = "update_files"

# Delivered dataset name -> stored table it feeds.
DATASET_TABLES = {
    "traffic_accidents": ACCIDENTS,
    "service_requests": SERVICE,
}
# Natural key of each stored table (one value per offense / case).
TABLE_KEYS = {ACCIDENTS: "offense_id", SERVICE: "case_id"}


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; it is read from the
    session. Only when no folder is configured (a developer session) is one
    chosen under the SQL warehouse and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/civicflow-checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/civicflow-runs/{label}-{uuid.uuid4().hex[:12]}"


def recommended_conf(target_partition_mb: int = 256) -> dict[str, str]:
    """Session settings suited to large histories, to set when building the
    session (the library changes no session setting, except naming a
    checkpoint folder when none is configured).

    Adaptive execution sizes shuffle partitions from measured data, splits
    skewed join partitions and turns joins with small measured sides into
    broadcasts; scans read about ``target_partition_mb`` per task.
    """
    size = f"{target_partition_mb}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": "4000",
        "spark.sql.parquet.filterPushdown": "true",
    }
