"""Counts, shares, pivots and rankings over aggregated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.columns import percent_label, quoted


def totals_row(df: DataFrame, cols: Sequence[str], suffix: str = "__total") -> DataFrame:
    """One-row table of column sums: a size-bounded side for a broadcast join."""
    return df.agg(*[F.sum(quoted(c)).alias(c + suffix) for c in cols])


def percent_of_total(df: DataFrame, cols: Sequence[str], label: bool = False) -> DataFrame:
    """Replaces each listed cell by 100 * cell / its column total.

    The totals are one aggregated row joined back with a broadcast, the
    distributed form of ``SUM(c) OVER ()`` without moving every row into one
    partition. A zero total gives NULL. With ``label`` the result is text such
    as ``'80.7%'`` (ties rounded to even).
    """
    totals = F.broadcast(totals_row(df, cols))
    out = df.crossJoin(totals)
    for c in cols:
        total = F.col(c + "__total").cast("double")
        pct = F.when(total != 0.0, 100.0 * quoted(c).cast("double") / total)
        out = out.withColumn(c, percent_label(pct) if label else pct)
    return out.drop(*[c + "__total" for c in cols])


def share_within(count_col: str, group_cols: Sequence[str]):
    """100 * count / the group's total count, as a window over aggregated rows."""
    w = Window.partitionBy(*group_cols)
    total = F.sum(count_col).over(w).cast("double")
    return F.when(total != 0.0, 100.0 * F.col(count_col) / total)


def pivot_fixed(df: DataFrame, index, col: str, values, measure: str) -> DataFrame:
    """Sums ``measure`` into one column per listed value of ``col``.

    Listing the values avoids the extra job Spark runs to discover them.
    Missing cells are NULL; rows whose values all fall outside the list survive
    with NULL cells.
    """
    index = [index] if isinstance(index, str) else list(index)
    return df.groupBy(*index).pivot(col, list(values)).agg(F.sum(measure))


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The k rows with the greatest ``by``, ranked 1..k, ties by ``tiebreak`` ascending.

    Sort and limit stay adjacent so Spark plans a ``TakeOrderedAndProject``:
    each partition keeps only its own k best rows.
    """
    order = [F.col(by).desc()] + [F.col(c).asc() for c in tiebreak]
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # Ranking k rows (a bounded set) in one partition is intended here.
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def competition_rank(count_col: str, order_desc: bool = True):
    """1 + number of rows with a strictly greater value (SQL ``RANK``), over a
    small aggregated table."""
    w = Window.orderBy(F.col(count_col).desc() if order_desc else F.col(count_col).asc())
    return F.rank().over(w).cast("int")
