"""Stored snapshots and state tables: plain Parquet, replaced as a whole.

::

    <store>/<table>/exec_date=<D>/...     one run date's copy of a dataset
    <store>/<table>/...                   a table without run dates

Each load of a run date replaces that date's folder (see
:mod:`civicflow.sources.replace`), so loading twice leaves one load's rows, other
dates stay as they are, and any Parquet reader can use the tables.

A store may sit on top of a base table (a stored table with an ``exec_date``
column): dates that the store lacks are read from the base.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicflow.sources.replace import beside, exists, folders, put_in_place, replace_table
from civicflow.sources.tables import as_date

DATE_FOLDER = "exec_date="


def table_root(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def date_path(store: str, table: str, exec_date) -> str:
    return f"{table_root(store, table)}/{DATE_FOLDER}{as_date(exec_date).isoformat()}"


# --- dated snapshots ------------------------------------------------------------

def write_snapshot(spark: SparkSession, df: DataFrame, store: str, table: str, exec_date,
                   metrics: dict[str, Column] | None = None, drop: tuple[str, ...] = ()) -> dict:
    """Makes ``df`` the snapshot of ``table`` for one run date; an ``exec_date`` column is left to the folder's name.

    The number of rows and any ``metrics`` (aggregate Columns over ``df``) are
    observed while the rows are written, without a second pass. Columns in
    ``drop`` feed the metrics only. Returns ``{"rows", **metrics}``.
    """
    path = date_path(store, table, exec_date)
    counted = Observation(f"load_{uuid.uuid4().hex[:8]}")
    values = {"rows": F.count(F.lit(1)), **(metrics or {})}
    # The names of metrics may differ from each other in case only.
    observed = df.observe(counted, *[c.alias(f"m{i}") for i, c in enumerate(values.values())])
    staged = beside(path, "staged")
    observed.drop(*drop, "exec_date").write.mode("errorifexists").parquet(staged)
    got = counted.get
    put_in_place(spark, staged, path)
    return {name: got[f"m{i}"] for i, name in enumerate(values)}


def stored_dates(spark: SparkSession, store: str, table: str) -> list[_dt.date]:
    """Run dates that the store has of a table: one folder each."""
    names = folders(spark, table_root(store, table))
    return [as_date(n.removeprefix(DATE_FOLDER)) for n in names if n.startswith(DATE_FOLDER)]


def read_table(spark: SparkSession, store: str, table: str, base: DataFrame | None = None) -> DataFrame:
    """All run dates of a table, with the base table's rows for dates that the store lacks."""
    dates = stored_dates(spark, store, table)
    if not dates:
        if base is None:
            raise FileNotFoundError(f"table {table!r} has no stored snapshots in {store}")
        return base
    own = spark.read.parquet(table_root(store, table))
    if base is None:
        return own
    return own.select(*base.columns).unionByName(base.where(~F.col("exec_date").isin(dates)))


def read_snapshot_from_store(spark: SparkSession, store: str, table: str, exec_date,
                             base: DataFrame | None = None) -> DataFrame:
    """Rows of one run date exactly as stored (repeats kept)."""
    d = as_date(exec_date)
    if d in stored_dates(spark, store, table):
        return spark.read.option("basePath", table_root(store, table)).parquet(date_path(store, table, d))
    return read_table(spark, store, table, base).where(F.col("exec_date") == F.lit(d))


# --- tables without run dates -------------------------------------------------------

def replace_state(df: DataFrame, store: str, table: str, merged: Iterable[str] = ()) -> None:
    """Makes ``df`` the table, and notes in it which inputs (such as run dates) it has ``merged``."""
    first = df.columns[0]
    replace_table(df.withMetadata(first, {"merged": sorted(merged)}), table_root(store, table))


def read_state(spark: SparkSession, store: str, table: str) -> tuple[DataFrame | None, set[str]]:
    """The table and the inputs that it has merged, or None before it was first written."""
    path = table_root(store, table)
    if not exists(spark, path):
        return None, set()
    found = spark.read.parquet(path)
    return found, set(found.schema[0].metadata.get("merged", []))


def add_part(df: DataFrame, store: str, table: str) -> None:
    """Adds rows to a table that only grows; readers see all of them or none."""
    path = f"{table_root(store, table)}/part={uuid.uuid4().hex}"
    staged = beside(path, "staged")
    df.write.mode("errorifexists").parquet(staged)
    put_in_place(df.sparkSession, staged, path)


def read_parts(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """All rows added to a growing table, or None if there are no parts yet."""
    path = table_root(store, table)
    return spark.read.parquet(path).drop("part") if folders(spark, path) else None
