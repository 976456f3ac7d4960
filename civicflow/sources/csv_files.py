"""CSV files on storage to Parquet: the file-based ingest path.

Where deliveries arrive as CSV files (``<bronze>/<exec_date>/<dataset>.csv``
or a folder of parts), Spark's CSV reader does the parsing: a header line,
comma separated, empty fields NULL, a lone space kept, short rows padded and
long rows cut. Types are all text unless inference is asked for; reader
options (``multiLine``, ``escape``, a schema, ...) pass straight through.
Column names are normalised (lower case, trimmed, whitespace runs as ``_``)
and two headers that collapse to one name are an error naming both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from civicflow.functions.columns import normalize_columns
from civicflow.sources import store as ST
from civicflow.sources.csv_records import scan_csv_records
from civicflow.sources.replace import replace_table

log = logging.getLogger(__name__)


def scan_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """A CSV file or folder with a header; every column is text."""
    return spark.read.options(header=True, **options).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",", **options) -> DataFrame:
    """A delimited file with a header, column types inferred (an extra pass
    over the data; pass ``schema=`` through ``spark.read`` to avoid it)."""
    return spark.read.options(header=True, sep=sep, inferSchema=True, **options).csv(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Makes ``df`` the Parquet dataset at ``path``, in place of one that is there."""
    replace_table(df, path)


def _reader(infer: bool, split: bool):
    if infer and split:
        raise ValueError("types are inferred by Spark's reader, which cannot split records with line breaks")
    return scan_csv_records if split else scan_csv_inferred if infer else scan_csv


def csv_to_parquet(spark: SparkSession, src: str, dst: str, infer: bool = False, split: bool = False, **options) -> int:
    """Scans a CSV delivery, normalises its column names and makes it the
    Parquet dataset at ``dst``; returns the rows written.

    ``split``: quoted fields may hold line breaks, and still many tasks read one
    file (see :mod:`civicflow.sources.csv_records`).
    """
    write_parquet(normalize_columns(_reader(infer, split)(spark, src, **options)), dst)
    return spark.read.parquet(dst).count()


def ingest_datasets(spark: SparkSession, bronze: str, store: str, datasets, exec_date,
                    infer: bool = False, split: bool = False, **options) -> list[tuple[str, bool, str | None]]:
    """Loads each dataset's CSV delivery of a run date
    (``<bronze>/<exec_date>/<dataset>.csv``) into the snapshot store; one
    dataset's failure does not stop the others. Returns
    ``(dataset, ok, error)`` per dataset."""
    out = []
    for ds in datasets:
        src = f"{bronze.rstrip('/')}/{exec_date}/{ds}.csv"
        try:
            df = normalize_columns(_reader(infer, split)(spark, src, **options))
            ST.write_snapshot(spark, df, store, ds, exec_date)
            out.append((ds, True, None))
        except Exception as exc:  # isolate any failure to its dataset
            log.warning("dataset %s for %s not loaded: %s", ds, exec_date, exc)
            out.append((ds, False, f"{type(exc).__name__}: {exc}"))
    return out
