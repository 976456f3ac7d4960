"""Merging full snapshots into one current table, keyed by a natural key.

The merged state of a key is ``(latest row, first_seen, last_seen)``. Two
states combine by keeping the row with the later ``last_seen`` and the
earlier ``first_seen``; identical repeated rows collapse. The combination is
associative, commutative and idempotent, so

* rebuilding from every stored snapshot is one aggregation on the key
  (partial results combine map-side);
* a daily upsert is the same aggregation over the current table plus the
  new snapshot, and re-applying a snapshot changes nothing;
* snapshots may be merged in any order, one at a time, with the same result.

Rows of one key that differ on the same date resolve deterministically (the
greatest row wins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST, LAST = "first_seen", "last_seen"


def snapshot_states(snapshot: DataFrame, key: str, cols: Sequence[str], date_col: str = "exec_date") -> DataFrame:
    """Snapshot rows as merge states: the row's columns plus first/last seen."""
    return snapshot.select(
        *cols, F.col(date_col).alias(FIRST), F.col(date_col).alias(LAST)
    )


def combine_states(states: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Reduce any number of states per key to one."""
    others = [c for c in cols if c != key]
    latest = F.max(F.struct(F.col(LAST), *[F.col(c) for c in others]))
    return states.groupBy(key).agg(latest.alias("_l"), F.min(FIRST).alias(FIRST)).select(
        *[F.col(key) if c == key else F.col("_l")[c].alias(c) for c in cols],
        F.col(FIRST), F.col("_l")[LAST].alias(LAST),
    )


def merge_snapshots(table: DataFrame, key: str, cols: Sequence[str], flag: str,
                    date_col: str = "exec_date") -> DataFrame:
    """Current table from all snapshots in ``table``; ``flag`` is true for
    keys present in the table's latest snapshot date."""
    merged = combine_states(snapshot_states(table, key, cols, date_col), key, cols)
    return with_current_flag(merged, table.agg(F.max(date_col).alias("_latest")), flag)


def upsert(current: DataFrame, snapshot: DataFrame, key: str, cols: Sequence[str], flag: str,
           date_col: str = "exec_date") -> DataFrame:
    """Apply one more snapshot to a stored current table (with first/last seen
    columns); returns the new current table. Idempotent."""
    states = current.select(*cols, FIRST, LAST).unionByName(snapshot_states(snapshot, key, cols, date_col))
    merged = combine_states(states, key, cols)
    latest = states.agg(F.max(LAST).alias("_latest"))
    return with_current_flag(merged, latest, flag)


def with_current_flag(merged: DataFrame, latest_row: DataFrame, flag: str) -> DataFrame:
    """Flags rows last seen on the latest date (``latest_row`` holds one row)."""
    return merged.crossJoin(F.broadcast(latest_row)).withColumn(
        flag, F.col(LAST) == F.col("_latest")
    ).drop("_latest")
