"""When did the level of accidents change, and by how much?

Accidents are counted per day or month by Spark; the statistics then see one
row per day or month of the calendar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.functions.columns import filter_date_range
from civicflow.operators.series import lagged_regression, level_breaks
from civicflow.sources.tables import as_date, date_lit, load_snapshot

TS = "first_occurrence_date"
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _counts(spark: SparkSession, root: str, exec_date, start, end, unit: str) -> DataFrame:
    """Accident rows per ``unit`` from ``start`` to before ``end``, in order and in one partition; 0 where there are none."""
    rows = filter_date_range(load_snapshot(spark, root, C.ACCIDENTS, exec_date).select(TS), TS, start, end)
    found = rows.groupBy(F.to_date(F.date_trunc(unit, TS)).alias("period")).agg(F.count("*").alias("found"))
    every = spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end), F.expr(f"INTERVAL 1 {unit}"))).alias("period"))
    every = every.where(F.col("period") < date_lit(end))
    return every.join(found, "period", "left").select("period", F.coalesce("found", F.lit(0)).alias("n")).coalesce(1).sortWithinPartitions("period")


def _whole(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """All rows of the one partition that holds a series."""
    found = list(batches)
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"period": [], "n": []})


def accident_series_breaks(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, start=C.DEFAULT_START,
                           shortest: int = 28, strictness: float = 3.0) -> DataFrame:
    """Spans of days in which accidents kept one level, apart from season and weekday.

    Each day's count is compared with the mean of the days with its month and
    weekday, and the days are cut where that difference changed lastingly. A
    further span must explain more than ``strictness * ln(days)`` times the
    variance that neighbouring days show. Returns per ``segment`` its
    ``first_day``, ``last_day``, ``mean_count`` and ``change_pct`` from the one
    before (NULL for the first, or after a mean of 0).
    """

    def breaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        days = _whole(batches)
        if not len(days):
            return
        counts, day = days["n"].to_numpy(float), pd.to_datetime(days["period"])
        usual = days["n"].groupby([day.dt.month, day.dt.weekday]).transform("mean").to_numpy()
        values = counts - usual
        noise = (np.diff(values) ** 2).mean() / 2 if len(values) > 1 else 0.0
        starts = level_breaks(values, shortest, strictness * np.log(len(values)) * noise)
        ends = [*starts[1:], len(values)]
        means = [counts[a:b].mean() for a, b in zip(starts, ends)]
        change = [None] + [100 * (new - old) / old if old else None for old, new in zip(means, means[1:])]
        yield pd.DataFrame({
            "segment": range(1, len(starts) + 1), "first_day": days["period"].iloc[starts].to_numpy(),
            "last_day": days["period"].iloc[[e - 1 for e in ends]].to_numpy(), "mean_count": means,
            "change_pct": pd.array(change, "Float64"),
        })

    days = _counts(spark, root, exec_date, start, exec_date, "DAY")
    return days.mapInPandas(breaks, "segment int, first_day date, last_day date, mean_count double, change_pct double")


def accident_shift_estimate(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, start=C.DEFAULT_START,
                            shift="2020-04-01", lags: int = 12) -> DataFrame:
    """How far monthly accidents moved from ``shift`` on, beside their season and trend.

    Monthly totals are regressed on the month of the year (against April), a
    linear trend and the shift. Neighbouring months depend on each other, which
    the errors allow for over ``lags`` months. The month of the run date is left
    out, as it is not over. Returns one row per ``term``: ``estimate``,
    ``std_error``, ``z_value``, ``p_value``, ``ci_low`` and ``ci_high``; what the data
    do not determine is NULL.
    """
    since = as_date(shift)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        months = _whole(batches)
        period = pd.to_datetime(months["period"])
        terms = {"Intercept": np.ones(len(months))}
        terms |= {name: (period.dt.month == i).to_numpy(float) for i, name in enumerate(MONTHS, 1) if name != "Apr"}
        terms |= {"trend": np.arange(len(months), dtype=float), "shift": (period >= pd.Timestamp(since)).to_numpy(float)}
        rows = lagged_regression(np.column_stack(list(terms.values())), months["n"].to_numpy(float), lags)
        names = ["estimate", "std_error", "z_value", "p_value", "ci_low", "ci_high"]
        out = pd.DataFrame(rows, columns=names, dtype="Float64")
        out.insert(0, "term", list(terms))
        yield out

    months = _counts(spark, root, exec_date, start, as_date(exec_date).replace(day=1), "MONTH")
    return months.mapInPandas(fit, "term string, estimate double, std_error double, z_value double, p_value double, ci_low double, ci_high double")
