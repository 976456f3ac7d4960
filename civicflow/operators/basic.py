"""Small building blocks the reports are composed of: casts, filters,
fills, per-key totals and ordered previews. Each is one or two native
DataFrame operations, named for what the analysis does with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.columns import quoted


def parse_timestamp(c: Column, fmt: str | None = None) -> Column:
    """Text (or a timestamp) to a wall-clock timestamp; bad text gives NULL.

    Without a format Spark's own text form is read; with one, the text is
    validated with ``try_to_timestamp`` and read with ``to_timestamp_ntz`` so
    no time zone shifts the wall-clock value.
    """
    if fmt is None:
        return c.try_cast("timestamp_ntz")
    f = F.lit(fmt)
    return F.when(F.try_to_timestamp(c, f).isNotNull(), F.to_timestamp_ntz(c, f))


def cast_timestamp(df: DataFrame, col: str, fmt: str | None = None) -> DataFrame:
    """Replaces ``col`` by its timestamp value (see :func:`parse_timestamp`)."""
    return df.withColumn(col, parse_timestamp(quoted(col), fmt))


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    return df.where(quoted(col).isin(list(values)))


def filter_above(df: DataFrame, col: str, threshold) -> DataFrame:
    """Rows strictly above ``threshold``."""
    return df.where(quoted(col) > F.lit(threshold))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*cols)


def fill_nulls(df: DataFrame, value, cols: Sequence[str]) -> DataFrame:
    """Fills NULL cells of the listed columns with a constant."""
    return df.fillna(value, subset=list(cols))


def count_by_month_category(df: DataFrame, ts: str, category: str) -> DataFrame:
    """Events per (year, mth, category); NULL keys are groups."""
    return df.groupBy(
        F.year(ts).alias("year"), F.month(ts).alias("mth"), quoted(category).alias(category)
    ).agg(F.count(F.lit(1)).alias("count"))


def count_by_key_year(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Events per (key, calendar year), with no date filter; NULLs are groups."""
    return df.groupBy(quoted(key).alias(key), F.year(ts).alias("year")).agg(F.count(F.lit(1)).alias("count"))


def monthly_totals(daily: DataFrame, day: str, value: str) -> DataFrame:
    """Daily values summed to (mth, year) totals; NULL days dropped first."""
    d = daily.where(quoted(day).isNotNull())
    return d.groupBy(F.month(day).alias("mth"), F.year(day).alias("year")).agg(
        F.sum(quoted(value)).alias(value)
    )


def sum_by_key(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per non-NULL key, the sum of each listed column."""
    return df.where(quoted(key).isNotNull()).groupBy(quoted(key).alias(key)).agg(
        *[F.sum(quoted(c)).alias(c) for c in cols]
    )


def mean_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per non-NULL key, the mean of ``value``."""
    return df.where(quoted(key).isNotNull()).groupBy(quoted(key).alias(key)).agg(
        F.avg(quoted(value)).alias(value)
    )


def column_max(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.max(quoted(col)).alias(f"max_{col}"))


def first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """The first n rows in key order (a preview); sort and limit stay
    adjacent so each partition keeps only its own n best rows."""
    return df.orderBy(*[quoted(c) for c in order_by]).limit(n)
