"""Accident reports beyond seasonality: who and what is involved, where, when
in the week, how late reports arrive, and unusual days.

Reports whose unit is the incident reduce the snapshot to one row per
incident_id first, taking the values of its row with the smallest offense_id;
the reduction is an aggregation with map-side partial results, so a hot
incident or neighbourhood does not create a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.functions.columns import filter_date_range
from civicflow.operators.rows import incidents
from civicflow.operators.shares import share_within, top_k
from civicflow.operators.sketches import approx_distinct, heavy_hitters
from civicflow.sources.tables import load_snapshot

TS = "first_occurrence_date"


def _acc(spark, root, exec_date) -> DataFrame:
    return load_snapshot(spark, root, C.ACCIDENTS, exec_date)


_INCIDENTS_SQL = """
WITH i AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY offense_id) AS rn
    FROM accident_reports WHERE exec_date = DATE '2021-09-17') WHERE rn = 1)
"""


# --- time of week -------------------------------------------------------------

def accidents_by_hour_weekday(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                              start=C.DEFAULT_START, end=C.DEFAULT_END) -> DataFrame:
    """Accidents by day of week (1 = Monday ... 7 = Sunday) and hour of day."""
    ev = filter_date_range(_acc(spark, root, exec_date).select(TS), TS, start, end)
    return ev.groupBy(
        (F.weekday(TS) + 1).cast("int").alias("weekday"), F.hour(TS).cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("accidents"))


ACCIDENTS_BY_HOUR_WEEKDAY_SQL = """
SELECT isodow(first_occurrence_date)::INTEGER AS weekday, hour(first_occurrence_date)::INTEGER AS hour,
  count(*) AS accidents
FROM accident_reports
WHERE exec_date = DATE '2021-09-17'
  AND first_occurrence_date >= TIMESTAMP '2014-01-01' AND first_occurrence_date < TIMESTAMP '2020-01-01'
GROUP BY 1, 2
"""


# --- incident mixes -------------------------------------------------------------

def accident_offenses_by_area(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Mix of accident categories (hit and run, DUI, serious injury, fatal...) per neighbourhood."""
    inc = incidents(_acc(spark, root, exec_date),
                    ["incident_id", "offense_id", "neighborhood_id", "top_traffic_accident_offense"])
    counts = inc.where(F.col("neighborhood_id").isNotNull()).groupBy(
        "neighborhood_id", "top_traffic_accident_offense"
    ).agg(F.count(F.lit(1)).alias("incidents"))
    return counts.withColumn("share", share_within("incidents", ["neighborhood_id"]))


ACCIDENT_OFFENSES_BY_AREA_SQL = _INCIDENTS_SQL + """,
c AS (SELECT neighborhood_id, top_traffic_accident_offense, count(*) AS incidents
      FROM i WHERE neighborhood_id IS NOT NULL GROUP BY 1, 2)
SELECT neighborhood_id, top_traffic_accident_offense, incidents,
  CAST(100 AS DOUBLE) * incidents / sum(incidents) OVER (PARTITION BY neighborhood_id) AS share
FROM c
"""


def injuries_by_condition(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Serious injuries and deaths per road and light condition, as rates per incident."""
    inc = incidents(_acc(spark, root, exec_date),
                    ["incident_id", "offense_id", "road_condition", "light_condition",
                     "seriously_injured", "fatalities"])
    g = inc.groupBy("road_condition", "light_condition").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("seriously_injured").cast("bigint").alias("seriously_injured"),
        F.sum("fatalities").cast("bigint").alias("fatalities"),
    )
    return g.withColumn("injury_rate", F.col("seriously_injured") / F.col("incidents")).withColumn(
        "fatality_rate", F.col("fatalities") / F.col("incidents")
    )


INJURIES_BY_CONDITION_SQL = _INCIDENTS_SQL + """
SELECT road_condition, light_condition, count(*) AS incidents,
  sum(seriously_injured)::BIGINT AS seriously_injured, sum(fatalities)::BIGINT AS fatalities,
  sum(seriously_injured)::DOUBLE / count(*) AS injury_rate,
  sum(fatalities)::DOUBLE / count(*) AS fatality_rate
FROM i GROUP BY 1, 2
"""


def vulnerable_user_accidents(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Incidents involving cyclists or pedestrians per neighbourhood and year."""
    inc = incidents(_acc(spark, root, exec_date),
                    ["incident_id", "offense_id", "neighborhood_id", TS, "bicycle_ind", "pedestrian_ind"])
    kept = inc.where((F.col("bicycle_ind") == 1) | (F.col("pedestrian_ind") == 1))
    return kept.groupBy("neighborhood_id", F.year(TS).cast("int").alias("year")).agg(
        F.count(F.when(F.col("bicycle_ind") == 1, 1)).alias("bicycle"),
        F.count(F.when(F.col("pedestrian_ind") == 1, 1)).alias("pedestrian"),
        F.count(F.lit(1)).alias("either"),
    )


VULNERABLE_USER_ACCIDENTS_SQL = _INCIDENTS_SQL + """
SELECT neighborhood_id, year(first_occurrence_date)::INTEGER AS year,
  count(*) FILTER (WHERE bicycle_ind = 1) AS bicycle,
  count(*) FILTER (WHERE pedestrian_ind = 1) AS pedestrian,
  count(*) AS either
FROM i WHERE bicycle_ind = 1 OR pedestrian_ind = 1 GROUP BY 1, 2
"""


def district_accident_rates(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Incidents and serious injuries per incident, by year, for each police
    precinct and for each district as a whole (precinct_id NULL)."""
    inc = incidents(_acc(spark, root, exec_date),
                    ["incident_id", "offense_id", "district_id", "precinct_id", TS, "seriously_injured"])
    totals = [F.sum("accidents").alias("accidents"), F.sum("seriously_injured").alias("seriously_injured")]
    precincts = inc.groupBy("district_id", "precinct_id", F.year(TS).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.sum(F.coalesce("seriously_injured", F.lit(0))).alias("seriously_injured"),
    )
    districts = precincts.groupBy("district_id", "year").agg(*totals).withColumn("precinct_id", F.lit(None).cast("int"))
    both = precincts.withColumn("level", F.lit("precinct")).unionByName(districts.withColumn("level", F.lit("district")))
    return both.select(
        "level", "district_id", "precinct_id", "year", "accidents", "seriously_injured",
        (F.col("seriously_injured") / F.col("accidents")).alias("injury_rate"),
    )


DISTRICT_ACCIDENT_RATES_SQL = """
WITH i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY offense_id) AS rn
    FROM accident_reports WHERE exec_date = DATE '2021-09-17') WHERE rn = 1),
g AS (SELECT CASE WHEN grouping(precinct_id) = 1 THEN 'district' ELSE 'precinct' END AS level, district_id, precinct_id,
    year(first_occurrence_date)::INTEGER AS year, count(*) AS accidents,
    sum(coalesce(seriously_injured, 0))::BIGINT AS seriously_injured
  FROM i GROUP BY GROUPING SETS ((district_id, precinct_id, year(first_occurrence_date)),
                                 (district_id, year(first_occurrence_date))))
SELECT *, seriously_injured / accidents::DOUBLE AS injury_rate FROM g
"""


# --- change over time -----------------------------------------------------------

def year_over_year_by_area(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Yearly accident counts per neighbourhood with the change from the previous calendar year."""
    ev = _acc(spark, root, exec_date).select("neighborhood_id", TS).where(
        F.col("neighborhood_id").isNotNull() & F.col(TS).isNotNull()
    )
    yearly = ev.groupBy("neighborhood_id", F.year(TS).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("accidents")
    )
    # One window partition per area over its few yearly rows.
    w = Window.partitionBy("neighborhood_id").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("accidents").over(w)).otherwise(0)
    out = yearly.withColumn("prev", prev.cast("bigint"))
    return out.withColumn(
        "change_pct",
        F.when(F.col("prev") != 0, 100.0 * (F.col("accidents") - F.col("prev")) / F.col("prev")),
    )


YEAR_OVER_YEAR_BY_AREA_SQL = """
WITH y AS (SELECT neighborhood_id, year(first_occurrence_date)::INTEGER AS year, count(*) AS accidents
           FROM accident_reports WHERE exec_date = DATE '2021-09-17'
             AND neighborhood_id IS NOT NULL AND first_occurrence_date IS NOT NULL GROUP BY 1, 2)
SELECT a.neighborhood_id, a.year, a.accidents, coalesce(b.accidents, 0)::BIGINT AS prev,
  CASE WHEN coalesce(b.accidents, 0) <> 0 THEN CAST(100 AS DOUBLE) * (a.accidents - b.accidents) / b.accidents END AS change_pct
FROM y a LEFT JOIN y b ON a.neighborhood_id = b.neighborhood_id AND b.year = a.year - 1
"""


def late_reported_accidents(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                            min_days: int = 30) -> DataFrame:
    """Incidents reported at least ``min_days`` after they happened, by year of
    occurrence and delay bucket ('30-89d', '90-364d', '365d+')."""
    inc = _acc(spark, root, exec_date).groupBy("incident_id").agg(
        F.min(TS).alias("occ"), F.min("reported_date").alias("rep")
    ).where(F.col("occ").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("occ"), F.col("rep"))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    late = inc.withColumn("_d", days).where(F.col("_d") >= min_days)
    bucket = (
        F.when(F.col("_d") < 90, "30-89d" if min_days == 30 else f"{min_days}-89d")
        .when(F.col("_d") < 365, "90-364d")
        .otherwise("365d+")
    )
    return late.groupBy(F.year("occ").cast("int").alias("occurrence_year"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


LATE_REPORTED_ACCIDENTS_SQL = """
WITH i AS (SELECT incident_id, min(first_occurrence_date) AS occ, min(reported_date) AS rep
           FROM accident_reports WHERE exec_date = DATE '2021-09-17' GROUP BY 1),
d AS (SELECT occ, floor(date_diff('microsecond', occ, rep) / 86400000000.0)::BIGINT AS days FROM i WHERE occ IS NOT NULL)
SELECT year(occ)::INTEGER AS occurrence_year,
  CASE WHEN days < 90 THEN '30-89d' WHEN days < 365 THEN '90-364d' ELSE '365d+' END AS bucket,
  count(*) AS incidents
FROM d WHERE days >= 30 GROUP BY 1, 2
"""


# --- places -------------------------------------------------------------------

def grid_cell_hotspots(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                       cell: float = 0.01, k: int = 20) -> DataFrame:
    """The k busiest map cells of size ``cell`` by accident coordinates."""
    ev = _acc(spark, root, exec_date).select("geo_lon", "geo_lat").where(
        F.col("geo_lon").isNotNull() & F.col("geo_lat").isNotNull()
        & ~((F.col("geo_lon") == 0.0) & (F.col("geo_lat") == 0.0))
    )
    s = F.lit(float(cell))
    cells = ev.groupBy(
        F.floor(F.col("geo_lon") / s).cast("bigint").alias("cell_x"),
        F.floor(F.col("geo_lat") / s).cast("bigint").alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("accidents"))
    return top_k(cells, "accidents", k, tiebreak=["cell_x", "cell_y"]).select(
        "rank", "cell_x", "cell_y", "accidents"
    )


GRID_CELL_HOTSPOTS_SQL = """
WITH c AS (SELECT floor(geo_lon / 0.01)::BIGINT AS cell_x, floor(geo_lat / 0.01)::BIGINT AS cell_y, count(*) AS accidents
           FROM accident_reports WHERE exec_date = DATE '2021-09-17'
             AND geo_lon IS NOT NULL AND geo_lat IS NOT NULL AND NOT (geo_lon = 0 AND geo_lat = 0)
           GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY accidents DESC, cell_x, cell_y))::INTEGER AS rank, cell_x, cell_y, accidents
FROM c ORDER BY accidents DESC, cell_x, cell_y LIMIT 20
"""


def rolling_area_counts(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, days: int = 28) -> DataFrame:
    """Per neighbourhood and day with accidents: that day's count and the
    trailing ``days``-day count (calendar days, empty days included)."""
    ev = _acc(spark, root, exec_date).select("neighborhood_id", TS).where(
        F.col("neighborhood_id").isNotNull() & F.col(TS).isNotNull()
    )
    daily = ev.groupBy("neighborhood_id", F.to_date(TS).alias("day")).agg(
        F.count(F.lit(1)).alias("day_count")
    )
    # Pre-aggregated to one row per area and day, so a busy area's window
    # partition holds at most one row per calendar day.
    w = Window.partitionBy("neighborhood_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("trailing_28d", F.sum("day_count").over(w).cast("bigint"))


ROLLING_AREA_COUNTS_SQL = """
WITH d AS (SELECT neighborhood_id, CAST(first_occurrence_date AS DATE) AS day, count(*) AS day_count
           FROM accident_reports WHERE exec_date = DATE '2021-09-17'
             AND neighborhood_id IS NOT NULL AND first_occurrence_date IS NOT NULL GROUP BY 1, 2)
SELECT a.neighborhood_id, a.day, a.day_count, sum(b.day_count)::BIGINT AS trailing_28d
FROM d a JOIN d b ON a.neighborhood_id = b.neighborhood_id AND b.day BETWEEN a.day - 27 AND a.day
GROUP BY 1, 2, 3
"""


def anomalous_days(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                   window: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose accident count exceeds the mean plus ``sigmas`` sample
    standard deviations of the preceding ``window`` days (empty days 0).

    Each day's count is sent forward to the ``window`` days it precedes and
    summed there (count and square), which gives every day's trailing moments
    with one aggregation and no global ordering. Days without accidents are
    never anomalous, so only days with rows are tested.
    """
    ev = _acc(spark, root, exec_date).select(F.to_date(TS).alias("day")).where(F.col("day").isNotNull())
    daily = ev.groupBy("day").agg(F.count(F.lit(1)).alias("count"))
    first = daily.agg(F.min("day").alias("_first"))
    sent = daily.select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", window))).alias("day"),
        F.col("count").cast("double").alias("_c"),
    )
    moments = sent.groupBy("day").agg(F.sum("_c").alias("_s1"), F.sum(F.col("_c") * F.col("_c")).alias("_s2"))
    n = float(window)
    t = daily.join(moments, "day").crossJoin(F.broadcast(first)).where(
        F.col("day") >= F.date_add("_first", window)
    )
    mean = F.col("_s1") / n
    var = F.greatest(F.lit(0.0), (F.col("_s2") - F.col("_s1") * F.col("_s1") / n) / (n - 1))
    t = t.withColumn("mean_28d", mean).withColumn("stddev_28d", F.sqrt(var))
    return t.where(
        (F.col("stddev_28d") > 0) & (F.col("count") > F.col("mean_28d") + sigmas * F.col("stddev_28d"))
    ).select("day", "count", "mean_28d", "stddev_28d")


ANOMALOUS_DAYS_SQL = """
WITH d AS (SELECT CAST(first_occurrence_date AS DATE) AS day, count(*) AS c
           FROM accident_reports WHERE exec_date = DATE '2021-09-17' AND first_occurrence_date IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(g AS DATE) AS day FROM generate_series(
        (SELECT min(day) FROM d)::TIMESTAMP, (SELECT max(day) FROM d)::TIMESTAMP, INTERVAL 1 DAY) t(g)),
f AS (SELECT r.day, coalesce(d.c, 0) AS c, row_number() OVER (ORDER BY r.day) AS i FROM r LEFT JOIN d USING (day)),
w AS (SELECT day, c, i,
        avg(c) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m,
        stddev_samp(c) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS s
      FROM f)
SELECT day, c::BIGINT AS count, m AS mean_28d, s AS stddev_28d
FROM w WHERE i > 28 AND s > 0 AND c > m + 3 * s
"""


# --- one-pass summaries ---------------------------------------------------------

def approx_distinct_addresses(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Per neighbourhood: exact rows and approximate distinct addresses (HLL sketches, 0.4% error)."""
    ev = _acc(spark, root, exec_date).select("neighborhood_id", "incident_address")
    return approx_distinct(ev, "neighborhood_id", "incident_address", out="addresses")


def approx_top_addresses(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                         report_share: float = 0.005, error_share: float = 0.001) -> DataFrame:
    """Addresses and intersections with at least 0.5% of accidents, found
    with mergeable frequent-item summaries (estimates within 0.1% of rows)."""
    ev = _acc(spark, root, exec_date).select("incident_address")
    return heavy_hitters(ev, "incident_address", report_share, error_share, out="accidents")
