"""Data quality checks over the stored snapshots: repeated rows, column
profiles, snapshot volumes, rolling-window coverage and impossible times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import config as C
from civicflow.sources.tables import load_snapshot, load_table, midnight


C_CREATED = "case_created_dttm"


# --- repeated rows --------------------------------------------------------------

def repeated_row_groups(df: DataFrame, key: str) -> DataFrame:
    """Groups of two or more rows equal in every column (NULL equal to NULL):
    ``(exec_date, <key>, copies)`` per group.

    Most rows are unique, so a first aggregation on (exec_date, key, row
    hash) -- a narrow shuffle -- finds candidate groups; only candidate rows
    are then grouped on all their columns to confirm exact equality. A hash
    collision can only add candidates, never hide a group.
    """
    cols = df.columns
    h = F.xxhash64(*[F.col(c) for c in cols])
    hashed = df.withColumn("_h", h)
    cand = hashed.groupBy("exec_date", key, "_h").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= 2
    ).drop("_n")
    rows = hashed.join(cand, ["exec_date", key, "_h"], "left_semi").drop("_h")
    groups = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return groups.select("exec_date", key, "copies")


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered more than once within the same snapshot, for both tables."""
    out = []
    for table in (C.ACCIDENTS, C.SERVICE):
        key = C.TABLE_KEYS[table]
        g = repeated_row_groups(load_table(spark, root, table), key)
        out.append(g.select(
            F.lit(table).alias("table_name"), "exec_date",
            F.col(key).cast("string").alias("row_key"), "copies",
        ))
    return out[0].unionByName(out[1])


def _duplicates_sql() -> str:
    return """
SELECT 'accident_reports' AS table_name, exec_date, offense_id AS row_key, copies FROM (
  SELECT exec_date, offense_id, count(*) AS copies FROM accident_reports
  GROUP BY incident_id, offense_id, offense_code, offense_code_extension, top_traffic_accident_offense,
    first_occurrence_date, last_occurrence_date, reported_date, incident_address, geo_lon, geo_lat,
    district_id, precinct_id, neighborhood_id, bicycle_ind, pedestrian_ind, road_description,
    road_condition, light_condition, seriously_injured, fatalities, exec_date
  HAVING count(*) >= 2)
UNION ALL
SELECT 'service_requests', exec_date, CAST(case_id AS VARCHAR), copies FROM (
  SELECT exec_date, case_id, count(*) AS copies FROM service_requests
  GROUP BY case_id, case_summary, case_status, case_source, case_created_dttm, case_closed_dttm,
    first_call_resolution, incident_address, incident_zip, longitude, latitude, agency, division,
    major_area, request_type, topic, council_district, police_district, neighborhood, exec_date
  HAVING count(*) >= 2)
"""


DUPLICATE_ROWS_REPORT_SQL = _duplicates_sql()


# --- column profile ----------------------------------------------------------------

def column_profile(df: DataFrame, skip=("exec_date",)) -> DataFrame:
    """Per column: rows, NULLs, blanks (text that is empty or white space;
    NULL for other types) and distinct non-NULL values (exact)."""
    cols = [f for f in df.schema.fields if f.name not in skip]
    text = [f.name for f in cols if isinstance(f.dataType, T.StringType)]

    def value(f: T.StructField):
        # Adding zero makes negative zero equal to zero as text too.
        number = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        return (F.col(f.name) + 0.0 if number else F.col(f.name)).cast("string")

    # Narrow (column, value) rows, counted before anything else is done with them.
    narrow = df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), value(f).alias("value")) for f in cols])))
    counted = narrow.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value").rlike(r"^\s*$"), F.col("n"))).alias("blanks"), F.count("value").alias("distinct"),
    )
    names = df.sparkSession.createDataFrame([(f.name,) for f in cols], "column_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("rows", zero).alias("rows"), F.coalesce("nulls", zero).alias("nulls"),
        F.when(F.col("column_name").isin(text), F.coalesce("blanks", zero)).alias("blanks"),
        F.coalesce("distinct", zero).alias("distinct"),
    )


def column_quality_profile(spark: SparkSession, root: str, table: str = C.ACCIDENTS,
                           exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Per-column quality profile of one snapshot: missing, blank and distinct values."""
    return column_profile(load_snapshot(spark, root, table, exec_date))


def _profile_sql() -> str:
    cols = [
        ("incident_id", False), ("offense_id", True), ("offense_code", True), ("offense_code_extension", False),
        ("top_traffic_accident_offense", True), ("first_occurrence_date", False), ("last_occurrence_date", False),
        ("reported_date", False), ("incident_address", True), ("geo_lon", False), ("geo_lat", False),
        ("district_id", False), ("precinct_id", False), ("neighborhood_id", True), ("bicycle_ind", False),
        ("pedestrian_ind", False), ("road_description", True), ("road_condition", True),
        ("light_condition", True), ("seriously_injured", False), ("fatalities", False),
    ]
    parts = []
    for name, text in cols:
        blanks = f"count(*) FILTER (WHERE regexp_full_match({name}, '\\s*'))" if text else "NULL::BIGINT"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
            f"{blanks} AS blanks, count(DISTINCT {name}) AS \"distinct\" FROM s"
        )
    return "WITH s AS (SELECT * FROM accident_reports WHERE exec_date = DATE '2021-09-17')\n" + "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _profile_sql()


# --- snapshot volumes --------------------------------------------------------------

def snapshot_volumes(df: DataFrame, table: str) -> DataFrame:
    key = C.TABLE_KEYS[table]
    base = df.groupBy("exec_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")
    )
    rep = repeated_row_groups(df, key).groupBy("exec_date").agg(
        F.sum(F.col("copies") - 1).alias("_rep")
    )
    return base.join(rep, "exec_date", "left").select(
        F.lit(table).alias("table_name"), "exec_date", "rows", "keys",
        F.coalesce("_rep", F.lit(0)).cast("bigint").alias("repeated"),
    )


def snapshot_volume_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Each stored snapshot's rows, keys and repeated rows, with the change
    in rows from the table's previous snapshot."""
    t = snapshot_volumes(load_table(spark, root, C.ACCIDENTS), C.ACCIDENTS).unionByName(
        snapshot_volumes(load_table(spark, root, C.SERVICE), C.SERVICE)
    )
    # One row per stored snapshot: a small table.
    w = Window.partitionBy("table_name").orderBy("exec_date")
    t = t.withColumn("prev_rows", F.lag("rows").over(w))
    return t.withColumn(
        "change_pct",
        F.when(F.col("prev_rows").isNotNull() & (F.col("prev_rows") != 0),
               100.0 * (F.col("rows") - F.col("prev_rows")) / F.col("prev_rows")),
    )


def _volume_sql() -> str:
    return """
WITH a AS (SELECT 'accident_reports' AS table_name, exec_date, count(*) AS rows, count(DISTINCT offense_id) AS keys,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accident_reports x WHERE x.exec_date = r.exec_date)) AS repeated
           FROM accident_reports r GROUP BY exec_date),
s AS (SELECT 'service_requests' AS table_name, exec_date, count(*) AS rows, count(DISTINCT case_id) AS keys,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM service_requests x WHERE x.exec_date = r.exec_date)) AS repeated
      FROM service_requests r GROUP BY exec_date),
t AS (SELECT * FROM a UNION ALL SELECT * FROM s)
SELECT table_name, exec_date, rows, keys, repeated::BIGINT AS repeated,
  lag(rows) OVER (PARTITION BY table_name ORDER BY exec_date) AS prev_rows,
  CAST(100 AS DOUBLE) * (rows - lag(rows) OVER (PARTITION BY table_name ORDER BY exec_date))
    / lag(rows) OVER (PARTITION BY table_name ORDER BY exec_date) AS change_pct
FROM t
"""


SNAPSHOT_VOLUME_MONITOR_SQL = _volume_sql()


# --- rolling window coverage --------------------------------------------------------

def service_window_check(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """For each service snapshot: rows created outside its rolling year, and
    cases of the previous snapshot still inside the window but missing."""
    sr = load_table(spark, root, C.SERVICE)
    start = F.date_sub("exec_date", days).cast("timestamp_ntz")
    end = F.col("exec_date").cast("timestamp_ntz")
    outside = (F.col(C_CREATED) < start) | (F.col(C_CREATED) >= end)
    per_date = sr.groupBy("exec_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(outside, 1)).alias("outside")
    )
    dates = per_date.select("exec_date")
    pairs = dates.withColumn("_prev", F.lag("exec_date").over(Window.orderBy("exec_date")))
    cases = sr.groupBy("exec_date", "case_id").agg(F.max(C_CREATED).alias("_created"))
    prev_cases = cases.join(
        F.broadcast(pairs.where(F.col("_prev").isNotNull()).select(
            F.col("_prev").alias("exec_date"), F.col("exec_date").alias("_next"))),
        "exec_date",
    ).where(F.col("_created") >= F.date_sub("_next", days).cast("timestamp_ntz"))
    now = cases.select(F.col("exec_date").alias("_next"), "case_id")
    dropped = prev_cases.join(now, ["_next", "case_id"], "left_anti").groupBy("_next").agg(
        F.count(F.lit(1)).alias("_dropped")
    )
    out = per_date.join(pairs, "exec_date").join(
        dropped, F.col("exec_date") == F.col("_next"), "left"
    )
    return out.select(
        "exec_date", "rows", "outside",
        F.when(F.col("_prev").isNotNull(), F.coalesce("_dropped", F.lit(0))).cast("bigint").alias("dropped"),
    )

SERVICE_WINDOW_CHECK_SQL = """
WITH d AS (SELECT exec_date, count(*) AS rows,
             count(*) FILTER (WHERE case_created_dttm < CAST(exec_date - 365 AS TIMESTAMP)
                                 OR case_created_dttm >= CAST(exec_date AS TIMESTAMP)) AS outside
           FROM service_requests GROUP BY 1),
p AS (SELECT exec_date, lag(exec_date) OVER (ORDER BY exec_date) AS prev FROM d),
c AS (SELECT exec_date, case_id, max(case_created_dttm) AS created FROM service_requests GROUP BY 1, 2),
dr AS (SELECT p.exec_date, count(*) AS dropped
       FROM p JOIN c ON c.exec_date = p.prev
       WHERE c.created >= CAST(p.exec_date - 365 AS TIMESTAMP)
         AND NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.exec_date = p.exec_date AND c2.case_id = c.case_id)
       GROUP BY 1)
SELECT d.exec_date, d.rows, d.outside,
  CASE WHEN p.prev IS NOT NULL THEN coalesce(dr.dropped, 0) END::BIGINT AS dropped
FROM d JOIN p USING (exec_date) LEFT JOIN dr USING (exec_date)
"""


# --- impossible times ----------------------------------------------------------------

def time_order_violations(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Counts of rows whose timestamps are out of order or lie in the future
    of the snapshot date, one row per rule (zero included)."""
    d0 = midnight(exec_date)
    acc = load_snapshot(spark, root, C.ACCIDENTS, exec_date)
    srv = load_snapshot(spark, root, C.SERVICE, exec_date)
    fo, rep, last = F.col("first_occurrence_date"), F.col("reported_date"), F.col("last_occurrence_date")
    a = acc.agg(
        F.count(F.when(fo > rep, 1)).alias("occurrence_after_report"),
        F.count(F.when(fo >= d0, 1)).alias("occurrence_in_future"),
        F.count(F.when(last < fo, 1)).alias("last_before_first"),
    )
    cr, cl = F.col("case_created_dttm"), F.col("case_closed_dttm")
    s = srv.agg(
        F.count(F.when(cl < cr, 1)).alias("closed_before_created"),
        F.count(F.when(cr >= d0, 1)).alias("created_in_future"),
    )

    def rows(df, table, rules):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.lit(table).alias("table_name"), F.col(r).alias("violations"))
            for r in rules
        ])))

    return rows(a, C.ACCIDENTS, ["occurrence_after_report", "occurrence_in_future", "last_before_first"]).unionByName(
        rows(s, C.SERVICE, ["closed_before_created", "created_in_future"])
    )


TIME_ORDER_VIOLATIONS_SQL = """
WITH a AS (SELECT * FROM accident_reports WHERE exec_date = DATE '2021-09-17'),
s AS (SELECT * FROM service_requests WHERE exec_date = DATE '2021-09-17')
SELECT 'occurrence_after_report' AS rule, 'accident_reports' AS table_name,
  (SELECT count(*) FROM a WHERE first_occurrence_date > reported_date) AS violations
UNION ALL SELECT 'occurrence_in_future', 'accident_reports',
  (SELECT count(*) FROM a WHERE first_occurrence_date >= TIMESTAMP '2021-09-17 00:00:00')
UNION ALL SELECT 'last_before_first', 'accident_reports',
  (SELECT count(*) FROM a WHERE last_occurrence_date < first_occurrence_date)
UNION ALL SELECT 'closed_before_created', 'service_requests',
  (SELECT count(*) FROM s WHERE case_closed_dttm < case_created_dttm)
UNION ALL SELECT 'created_in_future', 'service_requests',
  (SELECT count(*) FROM s WHERE case_created_dttm >= TIMESTAMP '2021-09-17 00:00:00')
"""


# --- drift of category columns -----------------------------------------------------

WATCHED_COLUMNS = {
    C.ACCIDENTS: ["top_traffic_accident_offense", "neighborhood_id", "road_description", "road_condition", "light_condition"],
    C.SERVICE: ["case_status", "case_source", "first_call_resolution", "agency", "request_type", "neighborhood"],
}


def value_drift(table: DataFrame, columns: list[str]) -> DataFrame:
    """How far each column's mix of values moved from the run date before:
    half the sum of the shares' absolute differences (0 same mix, 1 nothing in
    common), and the number of values gained and lost. NULL is a value.

    Rows are counted per value first; the rest works on these counts.
    """
    narrow = table.select("exec_date", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = narrow.groupBy("exec_date", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    dates = table.groupBy("exec_date").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy("exec_date")  # over one row per run date
    dates = dates.withColumns({"before": F.lag("exec_date").over(order), "after": F.lead("exec_date").over(order)})
    shares = counts.join(dates, "exec_date").withColumn("share", F.col("n") / F.col("rows"))
    # Every share counts for its own date and, as the earlier one, for the next.
    none = F.lit(0.0)
    sides = shares.select("column_name", "value", F.inline(F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("exec_date")).alias("exec_date"), F.col("share").alias("now"), none.alias("then")),
        F.struct(F.col("after").alias("exec_date"), none.alias("now"), F.col("share").alias("then")),
    ))).where(F.col("exec_date").isNotNull())
    values = sides.groupBy("column_name", "exec_date", "value").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    return values.groupBy("column_name", "exec_date").agg(
        (F.sum(F.abs(F.col("now") - F.col("then"))) / 2).alias("drift"),
        F.count_if(F.col("then") == 0).alias("new_values"), F.count_if(F.col("now") == 0).alias("lost_values"),
    )


def snapshot_drift_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Drift of the category columns of both stored tables between run dates."""
    parts = [value_drift(load_table(spark, root, t), cols).select(F.lit(t).alias("table_name"), "*")
             for t, cols in WATCHED_COLUMNS.items()]
    return parts[0].unionByName(parts[1])


def _drift_sql() -> str:
    parts = []
    for table, columns in WATCHED_COLUMNS.items():
        for c in columns:
            parts.append(f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, exec_date, sum(abs(a - b)) / 2 AS drift,
  count(*) FILTER (WHERE b = 0) AS new_values, count(*) FILTER (WHERE a = 0) AS lost_values
FROM (SELECT p.exec_date, t.{c} AS v, count(*) FILTER (WHERE t.exec_date = p.exec_date) / any_value(p.n) AS a,
        count(*) FILTER (WHERE t.exec_date = p.before) / any_value(p.n_before) AS b
      FROM (SELECT exec_date, count(*) AS n, lag(exec_date) OVER (ORDER BY exec_date) AS before,
              lag(count(*)) OVER (ORDER BY exec_date) AS n_before FROM {table} GROUP BY 1) p
      JOIN {table} t ON t.exec_date IN (p.exec_date, p.before) WHERE p.before IS NOT NULL GROUP BY 1, 2)
GROUP BY exec_date""")
    return "\nUNION ALL".join(parts)


SNAPSHOT_DRIFT_MONITOR_SQL = _drift_sql()
