"""Intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicflow.config import run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a fresh shared folder and reads it back.

    What follows then survives lost executors without repeating earlier steps,
    and a table that is read twice is computed once.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
