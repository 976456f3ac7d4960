"""Where do service calls occur, and are those the places with accidents?

Neighbourhood reports: request counts per typed name, the choropleth table
and its hot spots, accident rankings, rank comparison and correlation, point
placement by coordinates, centroids and name reconciliation.

Event tables are aggregated to one row per name before they meet the
neighbourhood table, so every join here is between small tables; only the
point placement touches event rows, through a grid-indexed broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.functions.columns import normal_name_udf, percent_label
from civicflow.functions.geometry import polygon_area, polygon_centroid
from civicflow.operators.rows import incidents
from civicflow.operators.shares import competition_rank, top_k
from civicflow.operators.spatial import locate_points
from civicflow.sources.tables import load_snapshot, load_table, midnight


def _areas(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, C.NEIGHBORHOODS)


# --- service requests per typed name ------------------------------------------

def count_by_key(df: DataFrame, key: str, out: str = "ct") -> DataFrame:
    """Rows per exact key value; NULL forms its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def service_counts_by_area(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Service requests per neighbourhood name as delivered, missing names included."""
    sr = load_snapshot(spark, root, C.SERVICE, exec_date).select("neighborhood")
    return count_by_key(sr, "neighborhood")


SERVICE_COUNTS_BY_AREA_SQL = """
SELECT neighborhood, count(*) AS ct FROM service_requests
WHERE exec_date = DATE '2021-09-17' GROUP BY 1
"""


# --- choropleth table ---------------------------------------------------------

def filled_counts(counts: DataFrame, key: str, areas: DataFrame, name: str = "nbhd_name",
                  fill: int = 300) -> DataFrame:
    """Every area with its count ``(name, ct, imputed)``: exact name match,
    ``fill`` and ``imputed`` for areas without one."""
    c = counts.select(F.col(key).alias("_k"), F.col("ct").alias("_ct"))
    return areas.select(name).join(c, F.col(name) == F.col("_k"), "left").select(
        name,
        F.coalesce(F.col("_ct"), F.lit(fill).cast("bigint")).alias("ct"),
        F.col("_ct").isNull().alias("imputed"),
    )


def heat_table(counts: DataFrame, key: str, areas: DataFrame, name: str = "nbhd_name",
               fill: int = 300, scale=None) -> DataFrame:
    """Every area with its count: ``(name, ct, imputed, intensity)``.

    Names match exactly (SQL join: NULL never matches); counts for names that
    are not areas are left out. An area without a match is flagged
    ``imputed`` and given ``fill`` (default 300, the map's customary value
    for areas without data).
    ``intensity = (ct - lo) / (hi - lo)`` with lo, hi the output's least and
    greatest ct unless ``scale=(lo, hi)`` is given; NULL when hi = lo.
    """
    t = filled_counts(counts, key, areas, name, fill)
    if scale is None:
        # One aggregated row over the area table, joined back by broadcast.
        bounds = t.agg(F.min("ct").alias("_lo"), F.max("ct").alias("_hi"))
        t = t.crossJoin(F.broadcast(bounds))
    else:
        t = t.withColumn("_lo", F.lit(float(scale[0]))).withColumn("_hi", F.lit(float(scale[1])))
    span = F.col("_hi") - F.col("_lo")
    return t.withColumn(
        "intensity", F.when(span != 0, (F.col("ct") - F.col("_lo")).cast("double") / span)
    ).drop("_lo", "_hi")


def _service_heat(spark, root, exec_date, fill):
    sr = load_snapshot(spark, root, C.SERVICE, exec_date).select("neighborhood")
    return heat_table(count_by_key(sr, "neighborhood"), "neighborhood", _areas(spark, root), fill=fill)


def _service_filled(spark, root, exec_date, fill):
    sr = load_snapshot(spark, root, C.SERVICE, exec_date).select("neighborhood")
    return filled_counts(count_by_key(sr, "neighborhood"), "neighborhood", _areas(spark, root), fill=fill)


def area_heat_table(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, fill: int = 300) -> DataFrame:
    """Service request counts for every mapped neighbourhood, with a 0-1 intensity."""
    return _service_heat(spark, root, exec_date, fill)


AREA_HEAT_TABLE_SQL = """
WITH c AS (SELECT neighborhood, count(*) AS ct FROM service_requests
           WHERE exec_date = DATE '2021-09-17' GROUP BY 1),
h AS (SELECT n.nbhd_name, coalesce(c.ct, 300)::BIGINT AS ct, c.ct IS NULL AS imputed
      FROM neighborhoods n LEFT JOIN c ON c.neighborhood = n.nbhd_name)
SELECT nbhd_name, ct, imputed,
  CASE WHEN max(ct) OVER () = min(ct) OVER () THEN NULL
       ELSE (ct - min(ct) OVER ())::DOUBLE / (max(ct) OVER () - min(ct) OVER ()) END AS intensity
FROM h
"""


def max_area_count(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, fill: int = 300) -> DataFrame:
    """The largest filled neighbourhood count: the top of the map's colour scale."""
    return _service_filled(spark, root, exec_date, fill).agg(F.max("ct").alias("max_ct"))


MAX_AREA_COUNT_SQL = """
WITH c AS (SELECT neighborhood, count(*) AS ct FROM service_requests
           WHERE exec_date = DATE '2021-09-17' GROUP BY 1)
SELECT max(coalesce(c.ct, 300))::BIGINT AS max_ct
FROM neighborhoods n LEFT JOIN c ON c.neighborhood = n.nbhd_name
"""


# --- geometry -----------------------------------------------------------------

def centroids(areas: DataFrame, name: str = "nbhd_name", geometry: str = "geometry") -> DataFrame:
    c = polygon_centroid(geometry)
    return areas.select(
        "nbhd_id", name, polygon_area(geometry).alias("area"), c["x"].alias("x"), c["y"].alias("y")
    )


def neighborhood_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted centroid and area of every neighbourhood outline."""
    return centroids(_areas(spark, root))


_EDGES_SQL = """
WITH rings AS (SELECT nbhd_id, nbhd_name, geometry[1][1] AS o, unnest(geometry) AS ring FROM neighborhoods),
e AS (SELECT nbhd_id, nbhd_name, ring[i].x - o.x AS px, ring[i].y - o.y AS py,
             ring[i + 1].x - o.x AS qx, ring[i + 1].y - o.y AS qy, o.x AS x0, o.y AS y0
      FROM rings, range(1, len(ring)) AS t(i)),
s AS (SELECT nbhd_id, nbhd_name, any_value(x0) AS x0, any_value(y0) AS y0,
             sum(px * qy - qx * py) AS a2,
             sum((px + qx) * (px * qy - qx * py)) AS mx,
             sum((py + qy) * (px * qy - qx * py)) AS my
      FROM e GROUP BY 1, 2)
"""

NEIGHBORHOOD_CENTROIDS_SQL = _EDGES_SQL + """
SELECT nbhd_id, nbhd_name, abs(a2) / 2 AS area,
  CASE WHEN a2 <> 0 THEN x0 + mx / (3 * a2) END AS x,
  CASE WHEN a2 <> 0 THEN y0 + my / (3 * a2) END AS y
FROM s
"""


def area_hotspots(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                  threshold: int = 1000, fill: int = 300) -> DataFrame:
    """Neighbourhoods with more than ``threshold`` service requests, with a
    label position at each one's centroid."""
    heat = _service_filled(spark, root, exec_date, fill).where(F.col("ct") > threshold)
    pos = centroids(_areas(spark, root)).select("nbhd_name", "x", "y")
    return heat.join(pos, "nbhd_name").select("nbhd_name", "ct", "x", "y")


AREA_HOTSPOTS_SQL = _EDGES_SQL + """,
c AS (SELECT neighborhood, count(*) AS ct FROM service_requests
      WHERE exec_date = DATE '2021-09-17' GROUP BY 1),
h AS (SELECT n.nbhd_name, coalesce(c.ct, 300)::BIGINT AS ct
      FROM neighborhoods n LEFT JOIN c ON c.neighborhood = n.nbhd_name)
SELECT h.nbhd_name, h.ct,
  CASE WHEN a2 <> 0 THEN x0 + mx / (3 * a2) END AS x,
  CASE WHEN a2 <> 0 THEN y0 + my / (3 * a2) END AS y
FROM h JOIN s USING (nbhd_name) WHERE h.ct > 1000
"""


# --- accident rankings --------------------------------------------------------

def area_shares_of_mean_year(events: DataFrame, key: str, ts: str) -> DataFrame:
    """Per area: mean of its yearly counts over the years it has events (a
    NULL date is one more year), and that mean's share of all areas' means."""
    yearly = events.where(F.col(key).isNotNull()).groupBy(key, F.year(ts).alias("_y")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    means = yearly.groupBy(key).agg(F.avg("_c").alias("mean_ct"))
    total = means.agg(F.sum("mean_ct").alias("_t"))
    return means.crossJoin(F.broadcast(total)).withColumn(
        "pct", F.when(F.col("_t") != 0, 100.0 * F.col("mean_ct") / F.col("_t"))
    ).drop("_t")


def top_areas(events: DataFrame, key: str, ts: str, k: int = 10) -> DataFrame:
    """The k areas with the greatest share, ranked by the number (not the
    label text), ties by name."""
    shares = area_shares_of_mean_year(events, key, ts).withColumn("label", percent_label("pct"))
    best = top_k(shares, "pct", k, tiebreak=[key])
    return best.select("rank", key, "mean_ct", "pct", "label")


def top_accident_areas(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, k: int = 10) -> DataFrame:
    """Neighbourhoods ranked by their share of mean yearly accidents; the ten largest."""
    ev = load_snapshot(spark, root, C.ACCIDENTS, exec_date).select("neighborhood_id", "first_occurrence_date")
    return top_areas(ev, "neighborhood_id", "first_occurrence_date", k)


TOP_ACCIDENT_AREAS_SQL = """
WITH y AS (SELECT neighborhood_id, year(first_occurrence_date) AS yr, count(*) AS c
           FROM accident_reports WHERE exec_date = DATE '2021-09-17' AND neighborhood_id IS NOT NULL
           GROUP BY 1, 2),
m AS (SELECT neighborhood_id, avg(c) AS mean_ct FROM y GROUP BY 1),
p AS (SELECT neighborhood_id, mean_ct, CAST(100 AS DOUBLE) * mean_ct / sum(mean_ct) OVER () AS pct FROM m)
SELECT (row_number() OVER (ORDER BY pct DESC, neighborhood_id))::INTEGER AS rank, neighborhood_id, mean_ct, pct,
  printf('%.1f%%', round_even(pct * 10, 0) / 10) AS label
FROM p ORDER BY pct DESC, neighborhood_id LIMIT 10
"""


def hotspot_overlap(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                    threshold: int = 1000, k: int = 10) -> DataFrame:
    """Which service-request hot spots are also top-k accident neighbourhoods."""
    hot = area_hotspots(spark, root, exec_date, threshold).select("nbhd_name", "ct")
    top = top_accident_areas(spark, root, exec_date, k).select(
        F.col("neighborhood_id").alias("_n"), F.col("rank").alias("accident_rank")
    )
    return hot.join(F.broadcast(top), F.col("nbhd_name") == F.col("_n"), "left").select(
        "nbhd_name", "ct", F.col("_n").isNotNull().alias("in_top"), "accident_rank"
    )


# --- service versus accidents -------------------------------------------------

def _area_pair_counts(spark, root, exec_date) -> DataFrame:
    areas = _areas(spark, root).select("nbhd_name")
    req = count_by_key(load_snapshot(spark, root, C.SERVICE, exec_date).select("neighborhood"),
                       "neighborhood", "_r")
    acc = count_by_key(load_snapshot(spark, root, C.ACCIDENTS, exec_date).select("neighborhood_id"),
                       "neighborhood_id", "_a")
    return (
        areas.join(req, areas.nbhd_name == req.neighborhood, "left")
        .join(acc, areas.nbhd_name == acc.neighborhood_id, "left")
        .select(
            "nbhd_name",
            F.coalesce("_r", F.lit(0)).cast("bigint").alias("requests"),
            F.coalesce("_a", F.lit(0)).cast("bigint").alias("accidents"),
        )
    )


def area_rank_comparison(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Each neighbourhood's rank in service requests against its rank in accidents."""
    t = _area_pair_counts(spark, root, exec_date)
    t = t.withColumn("request_rank", competition_rank("requests")).withColumn(
        "accident_rank", competition_rank("accidents")
    )
    return t.withColumn("rank_gap", (F.col("request_rank") - F.col("accident_rank")).cast("int"))


_PAIR_COUNTS_SQL = """
WITH r AS (SELECT neighborhood, count(*) AS c FROM service_requests WHERE exec_date = DATE '2021-09-17' GROUP BY 1),
a AS (SELECT neighborhood_id, count(*) AS c FROM accident_reports WHERE exec_date = DATE '2021-09-17' GROUP BY 1),
t AS (SELECT n.nbhd_name, coalesce(r.c, 0)::BIGINT AS requests, coalesce(a.c, 0)::BIGINT AS accidents
      FROM neighborhoods n LEFT JOIN r ON r.neighborhood = n.nbhd_name
      LEFT JOIN a ON a.neighborhood_id = n.nbhd_name)
"""

AREA_RANK_COMPARISON_SQL = _PAIR_COUNTS_SQL + """
SELECT nbhd_name, requests, accidents,
  (rank() OVER (ORDER BY requests DESC))::INTEGER AS request_rank,
  (rank() OVER (ORDER BY accidents DESC))::INTEGER AS accident_rank,
  ((rank() OVER (ORDER BY requests DESC)) - (rank() OVER (ORDER BY accidents DESC)))::INTEGER AS rank_gap
FROM t
"""


def _mean_rank(col: str):
    """Ascending rank with ties taking the mean of their positions."""
    lo = F.rank().over(Window.orderBy(col))
    ties = F.count(F.lit(1)).over(Window.partitionBy(col))
    return lo + (ties - 1) / 2.0


def _corr_or_null(a: str, b: str):
    return F.when(
        (F.stddev_pop(a) > 0) & (F.stddev_pop(b) > 0), F.corr(a, b)
    )


def area_count_correlation(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Pearson and Spearman correlation, across neighbourhoods, of service
    request counts and accident counts."""
    t = _area_pair_counts(spark, root, exec_date)
    t = t.withColumn("_rr", _mean_rank("requests")).withColumn("_ra", _mean_rank("accidents"))
    return t.agg(
        F.count(F.lit(1)).alias("areas"),
        _corr_or_null("requests", "accidents").alias("pearson"),
        _corr_or_null("_rr", "_ra").alias("spearman"),
    )


AREA_COUNT_CORRELATION_SQL = _PAIR_COUNTS_SQL + """,
rk AS (SELECT requests, accidents,
  (rank() OVER (ORDER BY requests) + (count(*) OVER (PARTITION BY requests) - 1) / 2.0)::DOUBLE AS rr,
  (rank() OVER (ORDER BY accidents) + (count(*) OVER (PARTITION BY accidents) - 1) / 2.0)::DOUBLE AS ra
  FROM t)
SELECT count(*)::BIGINT AS areas,
  CASE WHEN stddev_pop(requests) > 0 AND stddev_pop(accidents) > 0 THEN corr(requests, accidents) END AS pearson,
  CASE WHEN stddev_pop(rr) > 0 AND stddev_pop(ra) > 0 THEN corr(rr, ra) END AS spearman
FROM rk
"""


# --- placement by coordinates ---------------------------------------------------

def assign_points_to_neighborhoods(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Each incident placed in the neighbourhood containing its coordinates,
    compared with the neighbourhood name its report gives."""
    acc = load_snapshot(spark, root, C.ACCIDENTS, exec_date)
    inc = incidents(acc, ["incident_id", "offense_id", "geo_lon", "geo_lat", "neighborhood_id"])
    pts = inc.where(F.col("geo_lon").isNotNull() & F.col("geo_lat").isNotNull())
    located = locate_points(pts, "geo_lon", "geo_lat", _areas(spark, root))
    return located.select(
        "incident_id", "geo_lon", "geo_lat", "located",
        F.col("neighborhood_id").alias("named"),
        F.coalesce(F.col("neighborhood_id") == F.col("located"), F.lit(False)).alias("agrees"),
    )


def service_counts_by_polygon(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Service requests per neighbourhood by the request's coordinates, plus
    one NULL row for requests without a point or outside every neighbourhood."""
    sr = load_snapshot(spark, root, C.SERVICE, exec_date).select("longitude", "latitude")
    areas = _areas(spark, root)
    located = locate_points(sr, "longitude", "latitude", areas)
    counts = located.groupBy("located").agg(F.count(F.lit(1)).alias("_c"))
    unplaced = spark.range(1).select(F.lit(None).cast("string").alias("nbhd_name"))
    names = areas.select("nbhd_name").union(unplaced)
    return names.join(
        F.broadcast(counts), names.nbhd_name.eqNullSafe(counts.located), "left"
    ).select("nbhd_name", F.coalesce("_c", F.lit(0)).cast("bigint").alias("located"))


# --- name reconciliation ------------------------------------------------------------

def reconcile_names(raw_counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Match typed names to official ones: exact, else by normal form (NFC,
    trimmed, single spaces, case-folded) when exactly one official name has
    that form, else none. ``raw_counts`` holds distinct (table_name,
    raw_name, rows); the Python normalisation runs on those distinct names."""
    off = areas.select("nbhd_name").withColumn("_norm", normal_name_udf("nbhd_name"))
    by_norm = off.groupBy("_norm").agg(
        F.count(F.lit(1)).alias("_n"), F.min("nbhd_name").alias("_only")
    )
    exact = off.select(F.col("nbhd_name").alias("_exact"))
    r = raw_counts.withColumn("_rnorm", normal_name_udf("raw_name"))
    r = r.join(F.broadcast(exact), r.raw_name == exact._exact, "left")
    r = r.join(F.broadcast(by_norm), r._rnorm == by_norm._norm, "left")
    match = (
        F.when(F.col("_exact").isNotNull(), "exact")
        .when(F.col("_n") == 1, "normalized")
        .otherwise("none")
    )
    return r.select(
        "table_name", "raw_name", "rows", match.alias("match"),
        F.when(F.col("_exact").isNotNull(), F.col("_exact"))
        .when(F.col("_n") == 1, F.col("_only")).alias("matched_name"),
    )


def neighborhood_name_reconciliation(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Typed neighbourhood names of both datasets matched to official names."""
    def names(table, col):
        df = load_snapshot(spark, root, table, exec_date).select(F.col(col).alias("raw_name"))
        return df.where(F.col("raw_name").isNotNull()).groupBy("raw_name").agg(
            F.count(F.lit(1)).alias("rows")
        ).withColumn("table_name", F.lit(table))

    raw = names(C.ACCIDENTS, "neighborhood_id").unionByName(names(C.SERVICE, "neighborhood"))
    return reconcile_names(raw, _areas(spark, root))


# --- accidents around service requests ------------------------------------------------

def accidents_around_requests(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE,
                              radius: float = 0.002, days: int = 28) -> DataFrame:
    """Accidents near service requests in the ``days`` before and after each,
    by request type, to see whether reported problems go with accidents.

    Only cases with ``days`` of accidents after them count. Places and times
    are cut into cells twice as wide as the reach. A case is copied into the periods
    that it reaches, an accident into the places, so each near pair meets in one cell.
    Requests cover a year and accidents many, so accidents in periods that no
    request reaches are left out before they are copied.
    """
    reach = F.expr(f"INTERVAL {int(days)} DAYS")
    requests = load_snapshot(spark, root, C.SERVICE, exec_date)
    rows = requests.where("longitude IS NOT NULL AND latitude IS NOT NULL")
    cases = rows.groupBy("case_id").agg(
        F.max(F.struct("request_type", "longitude", "latitude", F.col("case_created_dttm").alias("created"))).alias("c")
    ).select("c.*").where(F.col("created") <= midnight(exec_date) - reach)
    when = F.col("first_occurrence_date")
    near = incidents(load_snapshot(spark, root, C.ACCIDENTS, exec_date), ["geo_lon", "geo_lat", "first_occurrence_date"])
    near = near.where(when.isNotNull() & F.col("geo_lon").isNotNull() & F.col("geo_lat").isNotNull()
                      & ~((F.col("geo_lon") == 0) & (F.col("geo_lat") == 0)))

    def day(t):
        return F.unix_date(F.to_date(t))

    def cell(value, size):
        return F.floor(value / (2 * size))

    def reached(value, size, margin):
        return F.explode(F.sequence(cell(value - size - margin, size), cell(value + size + margin, size)))

    cases_in_cells = cases.withColumns({"_x": cell(F.col("longitude"), radius), "_y": cell(F.col("latitude"), radius)}).withColumn(
        "_t", reached(day("created"), days, 0))
    # One row per period of the calendar, however many requests there are.
    periods = requests.select(reached(day("case_created_dttm"), days, 0).alias("_t")).distinct()
    near = near.select("geo_lon", "geo_lat", when.alias("at"), cell(day(when), days).alias("_t")).join(F.broadcast(periods), "_t", "left_semi")
    # The time limits are worked out per accident, not for every pair in a crowded place.
    at, created = F.col("at"), F.col("created")
    near = near.withColumns({"since": at - reach, "until": at + reach})
    near = near.withColumn("_x", reached(F.col("geo_lon"), radius, 1e-9)).withColumn("_y", reached(F.col("geo_lat"), radius, 1e-9))
    apart = F.hypot(F.col("geo_lon") - F.col("longitude"), F.col("geo_lat") - F.col("latitude"))
    pairs = cases_in_cells.join(near, ["_x", "_y", "_t"]).where(
        (created > F.col("since")) & (created <= F.col("until")) & (apart <= radius)
    ).select("request_type", F.lit(0).alias("case"), (at < created).cast("int").alias("before"), (at >= created).cast("int").alias("after"))
    none = F.lit(0)
    every = cases.select("request_type", F.lit(1).alias("case"), none.alias("before"), none.alias("after"))
    out = every.unionByName(pairs).groupBy("request_type").agg(
        F.sum("case").alias("cases"), F.sum("before").alias("before"), F.sum("after").alias("after"))
    change = 100.0 * (F.col("after") - F.col("before")) / F.when(F.col("before") > 0, F.col("before"))
    return out.withColumn("change_pct", change)


ACCIDENTS_AROUND_REQUESTS_SQL = """
WITH c AS (SELECT * FROM (SELECT DISTINCT ON (case_id) case_id, request_type, longitude, latitude, case_created_dttm AS created
             FROM service_requests WHERE exec_date = DATE '2021-09-17' AND longitude IS NOT NULL AND latitude IS NOT NULL
             ORDER BY case_id, request_type DESC NULLS LAST, longitude DESC, latitude DESC, created DESC)
           WHERE created <= TIMESTAMP '2021-09-17' - INTERVAL 28 DAYS),
a AS (SELECT * FROM (SELECT DISTINCT ON (incident_id) geo_lon, geo_lat, first_occurrence_date AS happened
             FROM accident_reports WHERE exec_date = DATE '2021-09-17' ORDER BY incident_id, offense_id)
      WHERE happened IS NOT NULL AND geo_lon IS NOT NULL AND geo_lat IS NOT NULL AND NOT (geo_lon = 0 AND geo_lat = 0)),
p AS (SELECT c.case_id, count(*) FILTER (WHERE happened < created) AS before, count(*) FILTER (WHERE happened >= created) AS after
      FROM c JOIN a ON abs(geo_lon - longitude) <= 0.0021 AND abs(geo_lat - latitude) <= 0.0021
       AND sqrt((geo_lon - longitude) ** 2 + (geo_lat - latitude) ** 2) <= 0.002
       AND happened >= created - INTERVAL 28 DAYS AND happened < created + INTERVAL 28 DAYS GROUP BY 1),
t AS (SELECT request_type, count(*) AS cases, coalesce(sum(before), 0)::BIGINT AS before, coalesce(sum(after), 0)::BIGINT AS after
      FROM c LEFT JOIN p USING (case_id) GROUP BY 1)
SELECT *, 100.0 * (after - before) / nullif(before, 0) AS change_pct FROM t
"""
