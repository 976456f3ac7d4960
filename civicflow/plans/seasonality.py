"""Are accidents seasonal, and do road conditions explain them?

Reports over one accident snapshot: the daily series, the month-by-year
matrix, the month-effects regression with its fit and diagnostics, a
month-plus-trend forecast and road-condition shares. Every accident row of the
snapshot counts, repeats included, as the stored snapshot is the unit of
record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.functions.columns import (
    day_key, filter_date_range, filter_present, month_abbrev, with_year_month,
)
from civicflow.operators import regression as R
from civicflow.operators.shares import percent_of_total, pivot_fixed
from civicflow.sources.tables import as_date, load_snapshot

TS = "first_occurrence_date"


def _accidents(spark: SparkSession, root: str, exec_date, cols) -> DataFrame:
    return load_snapshot(spark, root, C.ACCIDENTS, exec_date).select(*cols)


# --- daily series -------------------------------------------------------------

def accidents_per_day(events: DataFrame, ts: str = TS) -> DataFrame:
    """Events per calendar day as ``yyyy-MM-dd`` text; NULL dates form one row.
    Days without events are absent."""
    return events.groupBy(day_key(ts).alias("day")).agg(F.count(F.lit(1)).alias("count"))


def daily_accident_counts(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Accidents per calendar day over the whole history (the trend chart's series)."""
    return accidents_per_day(_accidents(spark, root, exec_date, [TS]))


DAILY_ACCIDENTS_SQL = """
SELECT strftime(first_occurrence_date, '%Y-%m-%d') AS day, count(*) AS count
FROM accident_reports WHERE exec_date = DATE '2021-09-17'
GROUP BY 1
"""


# --- month by year matrix ---------------------------------------------------------

def monthly_counts(events: DataFrame, ts: str, start, end) -> DataFrame:
    """(year, mth, count) for months with at least one event in [start, end)."""
    kept = filter_date_range(events.select(ts), ts, start, end)
    return with_year_month(kept, ts).groupBy("year", "mth").agg(F.count(F.lit(1)).alias("count"))


def seasonality_table(events: DataFrame, ts: str = TS, start=C.DEFAULT_START, end=C.DEFAULT_END) -> DataFrame:
    """Month-by-year totals: ``(mth, month_name, <year>...)``.

    One column per year with an event in range, ascending; a cell with no
    events is NULL. The pivot runs on the (year, month) totals, so the year
    discovery Spark performs touches a few hundred aggregated rows.
    """
    m = monthly_counts(events, ts, start, end)
    p = m.groupBy("mth").pivot("year").agg(F.sum("count"))
    years = [c for c in p.columns if c != "mth"]
    return p.select(
        F.col("mth").cast("int").alias("mth"),
        month_abbrev("mth").alias("month_name"),
        *[F.col(f"`{y}`").cast("bigint").alias(str(y)) for y in years],
    )


def seasonality_matrix(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                       start=C.DEFAULT_START, end=C.DEFAULT_END) -> DataFrame:
    """Accident totals by calendar month and year, to show whether accidents are seasonal."""
    return seasonality_table(_accidents(spark, root, exec_date, [TS]), TS, start, end)


SEASONALITY_MATRIX_SQL = """
WITH m AS (
  SELECT month(first_occurrence_date) AS mth, year(first_occurrence_date) AS yr, count(*) AS c
  FROM accident_reports
  WHERE exec_date = DATE '2021-09-17'
    AND first_occurrence_date >= TIMESTAMP '2014-01-01' AND first_occurrence_date < TIMESTAMP '2020-01-01'
  GROUP BY 1, 2)
SELECT CAST(mth AS INTEGER) AS mth, strftime(make_date(2000, CAST(mth AS INTEGER), 1), '%b') AS month_name,
  sum(CASE WHEN yr = 2014 THEN c END)::BIGINT AS "2014",
  sum(CASE WHEN yr = 2015 THEN c END)::BIGINT AS "2015",
  sum(CASE WHEN yr = 2016 THEN c END)::BIGINT AS "2016",
  sum(CASE WHEN yr = 2017 THEN c END)::BIGINT AS "2017",
  sum(CASE WHEN yr = 2018 THEN c END)::BIGINT AS "2018",
  sum(CASE WHEN yr = 2019 THEN c END)::BIGINT AS "2019"
FROM m GROUP BY mth
"""


# --- month-effects regression ------------------------------------------------------

def month_observations(events: DataFrame, ts: str, start, end) -> DataFrame:
    """One observation per (year, month) with events in range: its count and month name."""
    return monthly_counts(events, ts, start, end).withColumn("month_name", month_abbrev("mth"))


def month_effects(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                  start=C.DEFAULT_START, end=C.DEFAULT_END, baseline: str = "Apr") -> DataFrame:
    """OLS of monthly accident totals on month name (baseline April): each
    term's estimate, standard error, t, two-sided p and 95% interval."""
    obs = month_observations(_accidents(spark, root, exec_date, [TS]), TS, start, end)
    return R.ols_coefficients(obs, "count", "month_name", baseline=baseline)


MONTH_EFFECTS_ESTIMATES_SQL = """
WITH obs AS (
  SELECT strftime(first_occurrence_date, '%b') AS month_name, year(first_occurrence_date) AS yr, count(*) AS c
  FROM accident_reports
  WHERE exec_date = DATE '2021-09-17'
    AND first_occurrence_date >= TIMESTAMP '2014-01-01' AND first_occurrence_date < TIMESTAMP '2020-01-01'
  GROUP BY 1, 2),
lv AS (SELECT month_name, count(*) AS nj, avg(c) AS mj, var_pop(c) AS vj FROM obs GROUP BY 1),
g AS (SELECT sum(nj) AS n, count(*) AS k, sum(nj * vj) AS sse FROM lv),
b AS (SELECT nj AS nb, mj AS mb FROM lv WHERE month_name = 'Apr')
SELECT CASE WHEN month_name = 'Apr' THEN 'Intercept' ELSE month_name END AS term,
  CASE WHEN month_name = 'Apr' THEN mb ELSE mj - mb END AS estimate,
  sqrt(sse / (n - k) * CASE WHEN month_name = 'Apr' THEN 1.0 / nb ELSE 1.0 / nj + 1.0 / nb END) AS std_error,
  (CASE WHEN month_name = 'Apr' THEN mb ELSE mj - mb END)
    / sqrt(sse / (n - k) * CASE WHEN month_name = 'Apr' THEN 1.0 / nb ELSE 1.0 / nj + 1.0 / nb END) AS t_value
FROM lv, g, b
"""


def month_effects_fit(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                      start=C.DEFAULT_START, end=C.DEFAULT_END) -> DataFrame:
    """Overall fit of the month-effects regression: n, degrees of freedom, R²,
    adjusted R², F and its p-value, log-likelihood, AIC and BIC."""
    obs = month_observations(_accidents(spark, root, exec_date, [TS]), TS, start, end)
    return R.ols_fit_summary(obs, "count", "month_name")


MONTH_EFFECTS_FIT_SQL = """
WITH obs AS (
  SELECT strftime(first_occurrence_date, '%b') AS month_name, year(first_occurrence_date) AS yr, count(*) AS c
  FROM accident_reports
  WHERE exec_date = DATE '2021-09-17'
    AND first_occurrence_date >= TIMESTAMP '2014-01-01' AND first_occurrence_date < TIMESTAMP '2020-01-01'
  GROUP BY 1, 2),
lv AS (SELECT month_name, count(*) AS nj, avg(c) AS mj, var_pop(c) AS vj FROM obs GROUP BY 1),
g AS (SELECT sum(nj) AS n, count(*) AS k, sum(nj * vj) AS sse, sum(nj * mj) / sum(nj) AS grand FROM lv),
s AS (SELECT n, k, sse, (SELECT sum(nj * (mj - grand) * (mj - grand)) FROM lv) AS ssb FROM g)
SELECT n::BIGINT AS n, (k - 1)::BIGINT AS df_model, (n - k)::BIGINT AS df_resid,
  1 - sse / (sse + ssb) AS r_squared,
  1 - (sse / (sse + ssb)) * (n - 1) / (n - k) AS adj_r_squared,
  (ssb / (k - 1)) / (sse / (n - k)) AS f_stat,
  -n / 2.0 * (ln(2 * pi() * sse / n) + 1) AS log_likelihood,
  2 * k + n * (ln(2 * pi() * sse / n) + 1) AS aic,
  k * ln(n) + n * (ln(2 * pi() * sse / n) + 1) AS bic
FROM s
"""


def month_effects_diagnostics(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                              start=C.DEFAULT_START, end=C.DEFAULT_END) -> DataFrame:
    """Residual diagnostics of the month-effects regression: skew, kurtosis,
    omnibus and Jarque-Bera normality tests, Durbin-Watson (observations in
    month, then year order) and the condition number."""
    obs = month_observations(_accidents(spark, root, exec_date, [TS]), TS, start, end)
    return R.ols_diagnostics(obs, "count", "month_name", order_by=["mth", "year"])


def monthly_forecast(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                     start=C.DEFAULT_START, end=C.DEFAULT_END, year: int | None = None) -> DataFrame:
    """Next year's monthly accident totals from month effects plus a linear
    yearly trend (OLS of count on month and year, with intercept)."""
    target = year if year is not None else as_date(end).year
    obs = monthly_counts(_accidents(spark, root, exec_date, [TS]), TS, start, end)
    fc = R.ols_factor_plus_trend_forecast(obs, "count", "mth", "year", at=target)
    return fc.select(
        F.col("mth").cast("int").alias("mth"), month_abbrev("mth").alias("month_name"), "forecast"
    )


MONTHLY_FORECAST_SQL = """
WITH obs AS (
  SELECT month(first_occurrence_date) AS mth, year(first_occurrence_date)::DOUBLE AS yr, count(*)::DOUBLE AS c
  FROM accident_reports
  WHERE exec_date = DATE '2021-09-17'
    AND first_occurrence_date >= TIMESTAMP '2014-01-01' AND first_occurrence_date < TIMESTAMP '2020-01-01'
  GROUP BY 1, 2),
m AS (SELECT mth, avg(yr) AS xm, avg(c) AS ym FROM obs GROUP BY 1),
s AS (SELECT sum((o.yr - m.xm) * (o.c - m.ym)) / sum((o.yr - m.xm) * (o.yr - m.xm)) AS slope
      FROM obs o JOIN m USING (mth))
SELECT CAST(mth AS INTEGER) AS mth, strftime(make_date(2000, CAST(mth AS INTEGER), 1), '%b') AS month_name,
  ym + slope * (2020 - xm) AS forecast
FROM m, s
"""


def monthly_forecast_intervals(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, start=C.DEFAULT_START,
                               end=C.DEFAULT_END, year: int | None = None, level: float = 0.95) -> DataFrame:
    """Next year's monthly accident totals with their prediction intervals.

    Same model as :func:`monthly_forecast`. All twelve months are listed; what
    the data do not determine is NULL.
    """
    target = year if year is not None else as_date(end).year
    obs = monthly_counts(_accidents(spark, root, exec_date, [TS]), TS, start, end)
    fc = R.factor_plus_trend_intervals(obs, "count", "mth", "year", target, level)
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("mth"))
    return months.join(fc, "mth", "left").select("mth", month_abbrev("mth").alias("month_name"), "forecast", "lower", "upper")


# --- road conditions ---------------------------------------------------------

def condition_shares(events: DataFrame, category: str, ts: str, years, months=None) -> DataFrame:
    """Each category's share of each year's kept events as text labels.

    Kept events: category not NULL and not exactly one space (exact text
    otherwise). One row per category among kept events (within ``months``
    when given), whatever the year; per listed year the label is
    ``100 * count / that year's total`` rounded half to even to one decimal
    with '%'. A category without events in a year shows '0.0%'; a year
    without events gives NULL labels.
    """
    kept = filter_present(events.select(category, ts), category)
    if months is not None:
        kept = kept.where(F.month(ts).isin(list(months)))
    counted = kept.withColumn("_year", F.year(ts)).withColumn("_one", F.lit(1))
    years = [int(y) for y in years]
    pivoted = pivot_fixed(counted, category, "_year", years, "_one")
    cols = [str(y) for y in years]
    pivoted = pivoted.fillna(0, subset=cols)
    return percent_of_total(pivoted, cols, label=True).select(category, *cols)


def road_condition_share_by_year(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                                 years=C.DEFAULT_YEARS) -> DataFrame:
    """Each road condition's share of each year's accidents."""
    ev = _accidents(spark, root, exec_date, ["road_condition", TS])
    return condition_shares(ev, "road_condition", TS, years)


def road_condition_share_fall(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                              years=C.DEFAULT_YEARS, months=C.DEFAULT_FALL_MONTHS) -> DataFrame:
    """Road condition shares within chosen months of each year (default September and October)."""
    ev = _accidents(spark, root, exec_date, ["road_condition", TS])
    return condition_shares(ev, "road_condition", TS, years, months)


def _condition_share_sql(month_filter: str) -> str:
    years = C.DEFAULT_YEARS
    counts = ",\n  ".join(
        f"sum(CASE WHEN year(first_occurrence_date) = {y} THEN 1 ELSE 0 END) AS c{y}" for y in years
    )
    labels = ",\n  ".join(
        f"CASE WHEN sum(c{y}) OVER () = 0 THEN NULL ELSE "
        f"printf('%.1f%%', round_even(CAST(100 AS DOUBLE) * c{y} / sum(c{y}) OVER () * 10, 0) / 10) END AS \"{y}\""
        for y in years
    )
    return f"""
WITH k AS (
  SELECT road_condition, first_occurrence_date FROM accident_reports
  WHERE exec_date = DATE '2021-09-17' AND road_condition IS NOT NULL AND road_condition <> ' '
  {month_filter}),
c AS (SELECT road_condition,
  {counts}
  FROM k GROUP BY road_condition)
SELECT road_condition,
  {labels}
FROM c
"""


ROAD_CONDITION_SHARE_BY_YEAR_SQL = _condition_share_sql("")
ROAD_CONDITION_SHARE_FALL_SQL = _condition_share_sql("AND month(first_occurrence_date) IN (9, 10)")
