"""The table store: stored tables under one root folder, and their snapshots.

A table is a Parquet dataset ``<root>/<name>.parquet``. Accident and service
tables hold one full copy of the source per run date in the ``exec_date``
column. Paths are passed through untouched so any Hadoop URI works
(``s3a://``, ``hdfs://``, local paths).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str | Mapping[str, DataFrame], name: str) -> DataFrame:
    """Read one stored table (all snapshots). Reports also take the tables
    themselves, by name, in place of the folder that holds them."""
    if isinstance(root, Mapping):
        return root[name]
    return spark.read.parquet(table_path(root, name))


def as_date(value) -> _dt.date:
    """Validate a run date given as ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    try:
        return _dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise ValueError(f"run date must be YYYY-MM-DD, got {value!r}") from exc


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def ts_lit(value) -> Column:
    """A wall-clock timestamp literal (no zone) for ``YYYY-MM-DD[ HH:MM:SS]``."""
    if isinstance(value, _dt.datetime):
        stamp = value
    else:
        text = str(value)
        stamp = (
            _dt.datetime.fromisoformat(text)
            if len(text) > 10
            else _dt.datetime.combine(as_date(text), _dt.time())
        )
    # Built from text so that no time zone (Python's or the session's) applies.
    return F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")


def midnight(value) -> Column:
    """The run date at 00:00 as a wall-clock timestamp."""
    return ts_lit(as_date(value).isoformat())


def snapshot(df: DataFrame, exec_date) -> DataFrame:
    """Rows of one run date; the predicate reaches the Parquet scan."""
    return df.where(F.col("exec_date") == date_lit(exec_date))


def load_snapshot(spark: SparkSession, root: str, name: str, exec_date) -> DataFrame:
    return snapshot(load_table(spark, root, name), exec_date)


def staged(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read back, for rows that are used more than once."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
