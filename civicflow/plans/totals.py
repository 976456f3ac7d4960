"""Stored accident totals: kept up to date from a snapshot's changes, and at
every level of area, category and year for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.operators.rows import incidents, row_digest
from civicflow.sources import store as ST
from civicflow.sources.tables import as_date, date_lit, load_snapshot, load_table

GROUP = ["year", "mth", "neighborhood_id", "road_condition"]


# --- totals brought up to date ---------------------------------------------------------

def _groups(rows: DataFrame) -> DataFrame:
    when = F.col("first_occurrence_date")
    return rows.withColumns({"year": F.year(when), "mth": F.month(when)})


def changed_rows(rows: DataFrame, d1, d2, keep: list[str]) -> DataFrame:
    """Per group of ``keep`` columns, how many rows ``added`` and ``removed`` lead from one run date to the other.

    Equal rows cancel out before groups are formed; only digests are shuffled.
    """
    columns = [c for c in rows.columns if c != "exec_date"]
    sign = F.when(F.col("exec_date") == date_lit(d2), 1).otherwise(-1)
    both = _groups(rows.where(F.col("exec_date").isin(as_date(d1), as_date(d2))))
    first, second = row_digest(columns)
    change = both.select(*keep, first.alias("_h1"), second.alias("_h2"), sign.alias("_n")).groupBy(*keep, "_h1", "_h2").agg(F.sum("_n").alias("_n"))
    return change.where("_n <> 0").groupBy(*keep).agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("removed"))


def refresh_accident_totals(spark: SparkSession, root: str, d1=C.DEFAULT_PREVIOUS_DATE, d2=C.DEFAULT_EXEC_DATE,
                            store: str | None = None) -> DataFrame:
    """Accident rows per month, neighbourhood and road condition, brought from run date ``d1`` to ``d2``.

    The totals stored for ``d1`` (counted once if there are none yet) are
    corrected by the rows that were added or removed since, and stored for
    ``d2``. Returns every group with a row on either date: ``accidents`` on ``d2``,
    and the ``added`` and ``removed`` rows. A corrected row may leave one group and
    enter another.
    """
    store = store or C.run_dir(spark, "accident-totals")
    rows = load_table(spark, root, C.ACCIDENTS)
    if as_date(d1) not in ST.stored_dates(spark, store, "accident_totals"):
        counted = _groups(rows.where(F.col("exec_date") == date_lit(d1))).groupBy(*GROUP).agg(F.count("*").alias("accidents"))
        none = F.lit(0).cast("bigint")
        ST.write_snapshot(spark, counted.withColumns({"added": none, "removed": none}), store, "accident_totals", d1)
    before = ST.read_snapshot_from_store(spark, store, "accident_totals", d1).where("accidents > 0")
    before = before.select(*GROUP, "accidents", F.lit(0).alias("added"), F.lit(0).alias("removed"))
    changes = changed_rows(rows, d1, d2, GROUP).withColumn("accidents", F.col("added") - F.col("removed"))
    # Added up by group, as a join would not match NULLs.
    after = before.unionByName(changes).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("accidents", "added", "removed")])
    ST.write_snapshot(spark, after, store, "accident_totals", d2)
    return ST.read_snapshot_from_store(spark, store, "accident_totals", d2).drop("exec_date")


REFRESH_ACCIDENT_TOTALS_SQL = """
WITH r AS (SELECT * EXCLUDE (exec_date), count(*) FILTER (WHERE exec_date = DATE '2021-09-15') AS m,
             count(*) FILTER (WHERE exec_date = DATE '2021-09-17') AS n
           FROM accident_reports WHERE exec_date IN (DATE '2021-09-15', DATE '2021-09-17') GROUP BY ALL)
SELECT year(first_occurrence_date)::INTEGER AS year, month(first_occurrence_date)::INTEGER AS mth, neighborhood_id, road_condition,
  sum(n)::BIGINT AS accidents, sum(greatest(n - m, 0))::BIGINT AS added, sum(greatest(m - n, 0))::BIGINT AS removed
FROM r GROUP BY 1, 2, 3, 4
"""


# --- totals at every level --------------------------------------------------------------

LEVELS = {"neighborhood_id": "all_areas", "top_traffic_accident_offense": "all_categories", "year": "all_years"}
MEASURES = ["seriously_injured", "fatalities"]


def mark_new_addresses(rows: DataFrame) -> DataFrame:
    """Adds ``new_0`` to ``new_7``, one per level as numbered by ``grouping_id``: 1 in one row of each address in each
    group of that level, else 0. Their sums are the groups' distinct addresses.

    ``rows`` are unique by address and dimensions. Sorted within their address, starting from each dimension
    in turn, those of one group are neighbours; so one exchange by address and three sorts serve all levels.
    """
    names = list(LEVELS)
    known = F.col("incident_address").isNotNull()
    for start in range(len(names)):
        order = names[start:] + names[:start]
        in_address = Window.partitionBy("incident_address").orderBy(*order)
        new, level, marks = F.lag("incident_address").over(in_address).isNull(), 2 ** len(names) - 1, {}
        for c in order:
            marks[f"new_{level}"] = (known & new).cast("int")
            new = new | ~F.col(c).eqNullSafe(F.lag(c).over(in_address))
            level -= 2 ** (len(names) - 1 - names.index(c))
        rows = rows.withColumns(marks)
    return rows.withColumn("new_0", known.cast("int"))


def totals_by_level(accidents: DataFrame) -> DataFrame:
    """Totals of ``accidents``, one row each, for every combination of the dimensions in ``LEVELS``, and with any of them left out.

    They are first counted per address at the finest level, then added up without
    the addresses, and only those totals are repeated for the eight levels.
    """
    finest = accidents.groupBy(*LEVELS, "incident_address").agg(
        F.count("*").alias("accidents"), *[F.sum(F.coalesce(m, F.lit(0))).alias(m) for m in MEASURES])
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in LEVELS.items()]
    totals = [F.sum(c).alias(c) for c in ("accidents", *MEASURES)]
    new = [f"new_{level}" for level in range(2 ** len(LEVELS))]
    groups = mark_new_addresses(finest).groupBy(*LEVELS).agg(*totals, *[F.sum(c).alias(c) for c in new])
    addresses = F.array(*[F.sum(c) for c in new])[F.grouping_id()]
    return groups.cube(*LEVELS).agg(*flags, *totals, addresses.alias("addresses"))


def accident_report_cube(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, store: str | None = None) -> DataFrame:
    """Accident totals for every combination of area, category and year, and with any of them left out.

    A dimension that a row adds up over is NULL and has its flag set
    (``all_areas``, ``all_categories``, ``all_years``); a NULL of the data is a value
    with the flag unset. ``addresses`` counts distinct addresses in the row's
    whole group. The table is written to the report store and read back.
    """
    store = store or C.run_dir(spark, "accident-cube")
    columns = ["neighborhood_id", "top_traffic_accident_offense", "first_occurrence_date", "incident_address", *MEASURES]
    unit = incidents(load_snapshot(spark, root, C.ACCIDENTS, exec_date), columns).withColumn("year", F.year("first_occurrence_date"))
    ST.write_snapshot(spark, totals_by_level(unit), store, "accident_report_cube", exec_date)
    found = ST.read_snapshot_from_store(spark, store, "accident_report_cube", exec_date)
    return found.select(*LEVELS.values(), *LEVELS, "accidents", *MEASURES, "addresses")


ACCIDENT_REPORT_CUBE_SQL = """
WITH i AS (SELECT DISTINCT ON (incident_id) *, year(first_occurrence_date)::INTEGER AS year FROM accident_reports
           WHERE exec_date = DATE '2021-09-17'
           ORDER BY incident_id, offense_id, neighborhood_id NULLS FIRST, top_traffic_accident_offense NULLS FIRST,
             first_occurrence_date NULLS FIRST, incident_address NULLS FIRST, seriously_injured NULLS FIRST, fatalities NULLS FIRST)
SELECT grouping(neighborhood_id) = 1 AS all_areas, grouping(top_traffic_accident_offense) = 1 AS all_categories,
  grouping(year) = 1 AS all_years, neighborhood_id, top_traffic_accident_offense, year, count(*) AS accidents,
  sum(coalesce(seriously_injured, 0))::BIGINT AS seriously_injured, sum(coalesce(fatalities, 0))::BIGINT AS fatalities,
  count(DISTINCT incident_address) AS addresses
FROM i GROUP BY CUBE (neighborhood_id, top_traffic_accident_offense, year)
"""
