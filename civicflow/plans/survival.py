"""How long service requests really take, when those still open count too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.functions.columns import wall_clock_micros
from civicflow.operators.rows import last_row_per_key
from civicflow.sources.tables import load_snapshot, midnight

HOUR = 3_600_000_000
DAY = 24 * HOUR


def survival(cases: DataFrame, key: str, days: list[int]) -> DataFrame:
    """The Kaplan-Meier estimate per ``key``: the share of cases still open after each number of ``days``.

    ``cases`` has ``duration`` (microseconds) and ``done`` (resolved then, or else
    still open after it). At each duration at which cases were resolved, the
    share falls by their part of all cases that lasted as long. Cases are first
    counted by duration. Running sums go over one day's durations at a time and
    over the days, so no task sorts all cases of a common type.
    """
    name, key = key, "_of"
    cases = cases.withColumnRenamed(name, key)
    counts = cases.groupBy(key, F.floor(F.col("duration") / DAY).alias("day"), "duration").agg(
        F.count_if("done").alias("r"), F.count("*").alias("n"))
    per_day = counts.groupBy(key, "day").agg(F.sum("n").alias("day_n"))
    later_days = Window.partitionBy(key).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(F.col(key).alias("_key"), F.col("day").alias("_day"), F.coalesce(F.sum("day_n").over(later_days), F.lit(0)).alias("later"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("day") == F.col("_day"))
    rest = Window.partitionBy(key, "day").orderBy(F.desc("duration"))
    steps = counts.join(per_day, same).withColumn("k", F.col("later") + F.sum("n").over(rest)).where("r > 0")
    # A step at which nobody is left has no logarithm; it is kept apart.
    gone = F.col("r") == F.col("k")
    steps = steps.select(key, "day", "duration", gone.alias("gone"), F.when(~gone, F.log1p(-F.col("r") / F.col("k"))).otherwise(0.0).alias("fall"))

    # The median: first the day on which half are resolved, then the moment.
    falls = steps.groupBy(key, "day").agg(F.sum("fall").alias("fall"), F.max("gone").alias("gone"))
    upto = Window.partitionBy(key).orderBy("day")
    half = F.log(F.lit(0.5 + 1e-9))
    reached = falls.withColumn("total", F.sum("fall").over(upto)).where((F.col("total") <= half) | F.col("gone"))
    first = reached.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct("day", (F.col("total") - F.col("fall")).alias("before"))).alias("at"))
    within = Window.partitionBy(key).orderBy("duration")
    on_day = steps.join(first, F.col(key).eqNullSafe(F.col("_key")) & (F.col("day") == F.col("at.day")))
    median = on_day.withColumn("total", F.col("at.before") + F.sum("fall").over(within)).where((F.col("total") <= half) | F.col("gone"))
    median = median.groupBy(F.col(key).alias("_key")).agg((F.min("duration") / HOUR).alias("median_hours"))

    def open_after(d: int) -> Column:
        upto = F.col("duration") <= d * DAY
        left = F.exp(F.coalesce(F.sum(F.when(upto, F.col("fall"))), F.lit(0.0)))
        return F.when(F.coalesce(F.max(F.when(upto, F.col("gone"))), F.lit(False)), 0.0).otherwise(left).alias(f"open_{d}d")

    shares = steps.groupBy(F.col(key).alias("_key")).agg(*[open_after(d) for d in days])
    totals = cases.groupBy(key).agg(F.count_if("done").alias("resolved"), F.count_if(~F.col("done")).alias("running"))
    totals = totals.join(shares, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    totals = totals.join(median, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    return totals.fillna(1.0, [f"open_{d}d" for d in days]).withColumnRenamed(key, name)


def request_survival_by_type(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Share of each request type's cases still unresolved after a day, week, month and quarter, and the median hours.

    A case is resolved if it has a closing status and a closing time that is not
    before its creation; one without a closing status runs until the run date.
    Cases that are neither, such as closed ones without a time, are left out.
    """
    rows = load_snapshot(spark, root, C.SERVICE, exec_date)
    closed_at, created = F.col("case_closed_dttm"), F.col("case_created_dttm")
    unit = last_row_per_key(rows, "case_id", "case_closed_dttm", ["case_created_dttm", "case_status", "request_type"])
    closed = F.col("case_status").startswith("Closed")
    done = closed & closed_at.isNotNull() & (closed_at >= created)
    running = ~closed & (created < midnight(exec_date))
    end = F.when(done, closed_at).otherwise(midnight(exec_date))
    known = unit.where(done | running).select("request_type", F.coalesce(done, F.lit(False)).alias("done"), (wall_clock_micros(end) - wall_clock_micros(created)).alias("duration"))
    return survival(known, "request_type", [1, 7, 30, 90]).select(
        "request_type", "resolved", "running", "open_1d", "open_7d", "open_30d", "open_90d", "median_hours")


REQUEST_SURVIVAL_BY_TYPE_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) * FROM service_requests WHERE exec_date = DATE '2021-09-17'
           ORDER BY case_id, case_closed_dttm DESC NULLS LAST, case_created_dttm DESC, case_status DESC NULLS LAST, request_type DESC NULLS LAST),
k AS (SELECT request_type, starts_with(case_status, 'Closed') AS done,
        epoch_us(CASE WHEN starts_with(case_status, 'Closed') THEN case_closed_dttm ELSE TIMESTAMP '2021-09-17' END) - epoch_us(case_created_dttm) AS u
      FROM c WHERE (starts_with(case_status, 'Closed') AND case_closed_dttm >= case_created_dttm)
        OR (NOT starts_with(case_status, 'Closed') AND case_created_dttm < TIMESTAMP '2021-09-17')),
n AS (SELECT request_type, u, count(*) FILTER (WHERE done) AS r, count(*) AS n FROM k GROUP BY 1, 2),
s AS (SELECT request_type, u, r, sum(n) OVER (PARTITION BY request_type ORDER BY u DESC) AS k FROM n),
f AS (SELECT *, product(1 - r / k) OVER (PARTITION BY request_type ORDER BY u) AS left_open FROM s WHERE r > 0),
t AS (SELECT request_type, count(*) FILTER (WHERE done) AS resolved, count(*) FILTER (WHERE NOT done) AS running FROM k GROUP BY 1)
SELECT t.*, coalesce(min(left_open) FILTER (WHERE u <= 86400000000), 1) AS open_1d,
  coalesce(min(left_open) FILTER (WHERE u <= 7 * 86400000000), 1) AS open_7d,
  coalesce(min(left_open) FILTER (WHERE u <= 30 * 86400000000), 1) AS open_30d,
  coalesce(min(left_open) FILTER (WHERE u <= 90 * 86400000000), 1) AS open_90d,
  min(u) FILTER (WHERE left_open <= 0.5 + 1e-9) / 3600000000 AS median_hours
FROM t LEFT JOIN f ON f.request_type IS NOT DISTINCT FROM t.request_type GROUP BY ALL
"""
