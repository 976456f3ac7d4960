"""Choosing one row per key.

All of these are aggregations on the key: Spark combines partial results
map-side before the shuffle, so a key that holds a large share of the rows
costs one partial row per input partition rather than a hot task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys, order, cols, largest: bool) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    cols = [c for c in (cols or df.columns) if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + cols])
    agg = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(
        *keys, *[F.col("_row")[c].alias(c) for c in order + cols]
    )


def first_row_per_key(df: DataFrame, keys, order, cols=None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value.

    Ties (repeated rows) resolve deterministically by the remaining columns.
    Used for "an incident's values are those of its smallest offense_id".
    """
    return _pick(df, keys, order, cols, largest=False)


def last_row_per_key(df: DataFrame, keys, order, cols=None) -> DataFrame:
    """One row per key: the row with the largest ``order`` value (NULL lowest)."""
    return _pick(df, keys, order, cols, largest=True)


def any_row_per_key(df: DataFrame, keys, cols=None) -> DataFrame:
    """One row per key when its rows may differ: deterministically the least row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    return _pick(df, keys, cols[:1], cols[1:], largest=False)


def incidents(accidents: DataFrame, cols) -> DataFrame:
    """Accident rows reduced to one row per incident_id, taking the values of
    its row with the smallest offense_id."""
    return first_row_per_key(accidents, "incident_id", "offense_id", cols)


def cases(service: DataFrame, cols) -> DataFrame:
    """Service rows reduced to one row per case_id (rows of a case that differ
    resolve to the least one, deterministically)."""
    return any_row_per_key(service, "case_id", cols)


def row_digest(columns: list[str]) -> list[Column]:
    """128 bits that tell rows apart, NULLs included.

    Spark's hash passes over a NULL, so which columns are NULL is hashed as well.
    """
    missing = reduce(lambda a, b: a.bitwiseOR(b), [F.when(F.col(c).isNull(), 1 << i).otherwise(0).cast("bigint") for i, c in enumerate(columns)])
    return [F.xxhash64(missing, *columns), F.xxhash64(F.lit("again"), *reversed(columns), missing)]
