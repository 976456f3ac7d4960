"""CSV files with line breaks inside quoted fields, read by many tasks each.

Spark's own reader gives a file to one task when a record may span lines. Here
a file is read as lines, in as many pieces as any text file. Each piece is a
block of the file with a known start, so counting the lines of every block
numbers all lines; whether a line begins inside quotes is then carried from
block to block (see :mod:`civicflow.sources.delivery`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.config import run_dir
from civicflow.sources import delivery as V
from civicflow.sources.tables import staged


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a file or folder: ``file_name``, ``line_no`` (from 1 per file) and ``line``."""
    # Rows of one block keep their order, so their ids rise by one from line to line.
    text = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    text = staged(text, run_dir(spark, "csv-lines"))
    blocks = text.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return text.join(blocks, ["file_name", "block"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def scan_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header per file; every column is text.

    Gives the rows of ``spark.read.csv`` with ``header``, ``multiLine`` and
    doubled quotes as escapes: fields by position under the names of the first
    file's header, empty fields NULL, short rows padded, long rows cut, blank
    lines skipped.
    """
    lines = numbered_lines(spark, path)
    headers = V.collect_headers(lines)
    if not headers:
        return spark.createDataFrame([], "struct<>")
    names = headers[min(headers)].fields
    records = V.assemble_records(lines).where("line_no > 1 AND record <> ''")
    fields = records.select(V.split_fields("record", len(names)).alias("fields"))
    # Spark's reader gives NULL for quoted empty fields too.
    return fields.select(*[F.nullif(F.col("fields")[i], F.lit("")).alias(n) for i, n in enumerate(names)])
