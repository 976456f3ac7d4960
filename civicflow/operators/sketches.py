"""One-pass summaries for very large histories.

* :func:`heavy_hitters` -- values holding at least a given share of rows, by
  mergeable Misra-Gries summaries: each partition reduces its values to at
  most ``k`` counters (error at most n_p / (k + 1)), the summaries are merged
  by a sum per value, so the shuffle carries at most ``k`` rows per
  partition however skewed or numerous the values are.
* :func:`approx_distinct` -- HyperLogLog distinct counts per group, with
  sketches that keep exact coupon lists while a group is small.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.config import run_dir
from civicflow.sources.tables import staged


def _mg_reduce(counts: dict, k: int) -> dict:
    """Misra-Gries reduction: subtract the (k+1)-th largest count from every
    counter and keep the positive ones (at most k remain)."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _mg_partition(column: str, k: int):
    def summarise(batches):
        counts: dict = {}
        rows = 0
        for pdf in batches:
            vc = pdf[column].value_counts(dropna=True)
            rows += int(vc.sum())
            for key, c in vc.items():
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > 4 * k:
                counts = _mg_reduce(counts, k)
        counts = _mg_reduce(counts, k)
        # The partition's row count travels under the NULL key (values are
        # never NULL here), so one pass yields both summaries and total.
        yield pd.DataFrame({column: list(counts.keys()) + [None], "_est": list(counts.values()) + [rows]})

    return summarise


def heavy_hitters(df: DataFrame, column: str, report_share: float = 0.005,
                  error_share: float = 0.001, out: str = "count") -> DataFrame:
    """Values of ``column`` holding at least ``report_share`` of the non-NULL
    rows, with estimated counts.

    Guarantees, with N the non-NULL rows: every value with at least
    ``report_share * N`` rows is reported; none with fewer than
    ``(report_share - error_share) * N`` is; every estimate is within
    ``error_share * N`` below the exact count.
    """
    k = int(1.0 / error_share) + 1
    vals = df.select(column).where(F.col(column).isNotNull())
    schema = T.StructType([
        T.StructField(column, df.schema[column].dataType), T.StructField("_est", T.LongType())
    ])
    summaries = vals.mapInPandas(_mg_partition(column, k), schema)
    # Read twice below; stored, so that the rows are summarised once.
    merged = staged(summaries.groupBy(column).agg(F.sum("_est").alias(out)), run_dir(df.sparkSession, "frequent-values"))
    n = merged.where(F.col(column).isNull()).select(F.col(out).alias("_n"))
    floor = (report_share - error_share)
    return merged.where(F.col(column).isNotNull()).crossJoin(F.broadcast(n)).where(
        F.col(out) >= F.lit(floor) * F.col("_n")
    ).select(column, F.col(out).cast("bigint").alias(out))


def approx_distinct(df: DataFrame, group: str, column: str, lg_k: int = 16,
                    out: str = "distinct") -> DataFrame:
    """Exact row count and approximate distinct count of non-NULL ``column``
    per ``group`` (NULL a group).

    Uses mergeable HLL sketches with 2^lg_k registers (relative standard
    error about 1.04 / 2^(lg_k/2), 0.4% at the default); while a group has few
    values the sketch keeps a list of hashes, so small counts are exact and an
    empty group gives 0. Sketches are partial aggregates, so a hot group is
    merged from per-partition sketches, never gathered in one task. The
    sketches skip empty text, so a character stands before every value.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), column), lg_k)), F.lit(0)).cast("bigint").alias(out),
    )
