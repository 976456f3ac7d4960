"""Snapshot history: current tables, changes between snapshots, status flows,
reading one run date, and SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.operators.merge import merge_snapshots, upsert
from civicflow.operators.rows import incidents, row_digest
from civicflow.sources import store as ST
from civicflow.sources.replace import replace_table
from civicflow.sources.tables import as_date, load_table

ACCIDENT_COLS = [
    "incident_id", "offense_id", "offense_code", "offense_code_extension", "top_traffic_accident_offense",
    "first_occurrence_date", "last_occurrence_date", "reported_date", "incident_address", "geo_lon",
    "geo_lat", "district_id", "precinct_id", "neighborhood_id", "bicycle_ind", "pedestrian_ind",
    "road_description", "road_condition", "light_condition", "seriously_injured", "fatalities",
]
SERVICE_HISTORY_COLS = [
    "case_id", "case_status", "case_source", "case_created_dttm", "case_closed_dttm", "request_type",
    "neighborhood", "first_call_resolution",
]


# --- current tables ------------------------------------------------------------

def current_accidents(accidents: DataFrame) -> DataFrame:
    """One row per offense_id in its latest version, with first_seen,
    last_seen and is_current (present in the latest snapshot)."""
    return merge_snapshots(accidents, "offense_id", ACCIDENT_COLS, "is_current")


def upsert_accidents(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Apply one more accident snapshot to a stored current table."""
    return upsert(current, snapshot, "offense_id", ACCIDENT_COLS, "is_current")


def service_history(service: DataFrame) -> DataFrame:
    """Every case ever delivered, in its latest state, with first_seen,
    last_seen and in_window (present in the latest snapshot)."""
    return merge_snapshots(service, "case_id", SERVICE_HISTORY_COLS, "in_window")


def upsert_service_history(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    return upsert(history, snapshot, "case_id", SERVICE_HISTORY_COLS, "in_window")


def _merge_new_dates(spark: SparkSession, rows: DataFrame, out: str | None, name: str,
                     build, apply, flag: str) -> DataFrame:
    """Merges the run dates that the stored table lacks into it.

    The table says which dates it has merged, so a rerun reads and changes
    nothing and a new run date reads only the stored table and itself.
    """
    store = out or C.run_dir(spark, name)
    stored, merged = ST.read_state(spark, store, name)
    new = {str(r[0]) for r in rows.select("exec_date").distinct().collect()} - merged
    if new:
        snapshots = rows.where(F.col("exec_date").isin([as_date(date) for date in new]))
        table = build(snapshots) if stored is None else apply(stored.drop(flag), snapshots)
        ST.replace_state(table, store, name, merged | new)
        stored, _ = ST.read_state(spark, store, name)
    return build(rows.limit(0)) if stored is None else stored


def merge_accident_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keeps the current accident table up to date with the stored snapshots.

    ``out`` is the store that holds the table (default: a fresh one under the
    session's shared checkpoint folder); the result is read back from it.
    """
    rows = load_table(spark, root, C.ACCIDENTS).select(*ACCIDENT_COLS, "exec_date")
    return _merge_new_dates(spark, rows, out, "current_accidents", current_accidents, upsert_accidents, "is_current")


def service_history_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keeps the service case history (every case, latest state) up to date."""
    rows = load_table(spark, root, C.SERVICE).select(*SERVICE_HISTORY_COLS, "exec_date")
    return _merge_new_dates(spark, rows, out, "service_history", service_history, upsert_service_history, "in_window")


def publish_accident_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replaces the published accident table by each stored snapshot in turn,
    earliest first, and returns it as readers then see it.

    ``path`` is the table's fixed place, to be read with ``spark.read.parquet``.
    """
    path = path or f"{C.run_dir(spark, 'published')}/accidents"
    rows = load_table(spark, root, C.ACCIDENTS)
    for date in sorted(r[0] for r in rows.select("exec_date").distinct().collect()):
        replace_table(rows.where(F.col("exec_date") == F.lit(date)), path)
    return spark.read.parquet(path) if ST.exists(spark, path) else rows.limit(0)


PUBLISH_ACCIDENT_TABLE_SQL = """
SELECT * FROM accident_reports WHERE exec_date = (SELECT max(exec_date) FROM accident_reports)
"""


# --- version history -------------------------------------------------------------

def version_periods(rows: DataFrame, cols: list[str], dates: list, still_valid: DataFrame | None = None) -> DataFrame:
    """The periods in which each distinct combination of ``cols`` was present.

    ``dates`` are the run dates of ``rows`` in order. ``still_valid`` holds the
    periods open at the first of them, which go on from there. A version keeps
    one number per run date, so a group stays small however often rows repeat.
    """
    at = F.array(*[F.lit(d) for d in dates])
    present = rows.select(*cols, F.array_position(at, F.col("exec_date")).cast("int").alias("_at"),
                          F.lit(None).cast("date").alias("_since"))
    if still_valid is not None:
        present = present.unionByName(still_valid.select(*cols, F.lit(1).alias("_at"), F.col("valid_from").alias("_since")))
    versions = present.groupBy(*cols).agg(F.sort_array(F.collect_set("_at")).alias("_at"), F.min("_since").alias("_since"))
    first = F.filter("_at", lambda p: ~F.array_contains("_at", p - 1))
    last = F.filter("_at", lambda p: ~F.array_contains("_at", p + 1))
    periods = versions.select(*cols, "_since", F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("_p"))
    began = F.get(at, F.col("_p.first") - 1)
    return periods.select(
        *cols, F.when(F.col("_p.first") == 1, F.coalesce("_since", began)).otherwise(began).alias("valid_from"),
        F.get(at, F.col("_p.last")).alias("valid_to"),
    )


def accident_version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keeps every version of every accident record with the run dates from
    which and until which it was valid (``valid_to`` NULL: still valid).

    ``out`` is the store of the history. New run dates are added to it, from
    the open periods and the new snapshots alone; a snapshot that arrives after
    later ones makes the history be built again.
    """
    store = out or C.run_dir(spark, "version-history")
    rows = load_table(spark, root, C.ACCIDENTS).select(*ACCIDENT_COLS, "exec_date")
    stored, notes = ST.read_state(spark, store, "accident_versions")
    dates = sorted(r[0] for r in rows.select("exec_date").distinct().collect())
    merged = {as_date(date) for date in notes}
    new = [d for d in dates if d not in merged]
    if new:
        if merged and min(new) > max(merged):
            added = rows.where(F.col("exec_date").isin(new))
            open_ = stored.where(F.col("valid_to").isNull())
            table = stored.where(F.col("valid_to").isNotNull()).unionByName(
                version_periods(added, ACCIDENT_COLS, [max(merged), *new], open_))
        else:
            table = version_periods(rows, ACCIDENT_COLS, dates)
        ST.replace_state(table, store, "accident_versions", map(str, dates))
        stored, _ = ST.read_state(spark, store, "accident_versions")
    return version_periods(rows, ACCIDENT_COLS, [as_date("1970-01-01")]) if stored is None else stored


ACCIDENT_VERSION_HISTORY_SQL = f"""
WITH d AS (SELECT exec_date, row_number() OVER (ORDER BY exec_date) AS n FROM (SELECT DISTINCT exec_date FROM accident_reports)),
r AS (SELECT DISTINCT a.*, d.n FROM accident_reports a JOIN d USING (exec_date)),
g AS (SELECT *, n - row_number() OVER (PARTITION BY {", ".join(ACCIDENT_COLS)} ORDER BY n) AS island FROM r),
p AS (SELECT {", ".join(ACCIDENT_COLS)}, min(exec_date) AS valid_from, max(n) AS last FROM g
      GROUP BY {", ".join(ACCIDENT_COLS)}, island)
SELECT {", ".join(ACCIDENT_COLS)}, valid_from, d.exec_date AS valid_to FROM p LEFT JOIN d ON d.n = p.last + 1
"""


def _merge_sql(table: str, key: str, cols: list[str], flag: str) -> str:
    listed = ", ".join(cols)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in cols if c != key)
    return f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY exec_date DESC, {order}) AS rn,
                 min(exec_date) OVER (PARTITION BY {key}) AS first_seen
           FROM {table})
SELECT {listed}, first_seen, exec_date AS last_seen,
  exec_date = (SELECT max(exec_date) FROM {table}) AS {flag}
FROM r WHERE rn = 1
"""


MERGE_ACCIDENT_SNAPSHOTS_SQL = _merge_sql("accident_reports", "offense_id", ACCIDENT_COLS, "is_current")
SERVICE_HISTORY_MERGE_SQL = _merge_sql("service_requests", "case_id", SERVICE_HISTORY_COLS, "in_window")


# --- changes between two snapshots -------------------------------------------

def changes_between(table: DataFrame, key: str, cols: list[str], d1, d2, carry=()) -> DataFrame:
    """Per key whose state differs between two snapshots: 'insert', 'delete'
    or 'update' with the differing columns in table order.

    Identical repeated rows collapse; NULL equals NULL. A column differs when
    the key's distinct rows over both snapshots disagree on it, so a key with
    several distinct rows in one snapshot counts as updated. Most keys have equal
    rows on both dates; a digest per row finds the others, and only theirs are
    compared column by column. That is one aggregation with min / max / count per
    column: no row pairs are formed, and repeated rows change none of those.
    ``carry`` columns are kept with their greatest value.
    """
    d1, d2 = as_date(d1), as_date(d2)
    rows = table.where(F.col("exec_date").isin(d1, d2)).select(*cols, "exec_date")
    others = [c for c in cols if c != key]
    aggs = [
        F.max(F.col("exec_date") == F.lit(d1)).alias("_in1"),
        F.max(F.col("exec_date") == F.lit(d2)).alias("_in2"),
    ]
    first, second = row_digest(others)
    digests = rows.select(key, "exec_date", first.alias("_h1"), second.alias("_h2")).groupBy(key).agg(
        *aggs, *[(F.min(h) == F.max(h)).alias(f"_same{h}") for h in ("_h1", "_h2")])
    differing = digests.where("NOT (_in1 AND _in2 AND _same_h1 AND _same_h2)").select(F.col(key).alias("_key"))
    rows = rows.join(differing, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    for c in others:
        differs = (~F.min(c).eqNullSafe(F.max(c))) | (
            (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        )
        aggs.append(differs.alias(f"_d_{c}"))
    aggs += [F.max(c).alias(c) for c in carry]
    g = rows.groupBy(key).agg(*aggs)
    changed = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others]), lambda x: x.isNotNull()
    )
    change = (
        F.when(F.col("_in1") & F.col("_in2"), F.when(F.size(changed) > 0, F.lit("update")))
        .when(F.col("_in2"), F.lit("insert"))
        .otherwise(F.lit("delete"))
    )
    return g.select(key, *carry, change.alias("change"), changed.alias("_changed")).where(
        F.col("change").isNotNull()
    ).select(
        key, *carry, "change",
        F.when(F.col("change") == "update", F.col("_changed"))
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def snapshot_changes(spark: SparkSession, root: str, d1=C.DEFAULT_PREVIOUS_DATE, d2=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Offenses inserted, deleted or updated between two accident snapshots."""
    acc = load_table(spark, root, C.ACCIDENTS)
    ch = changes_between(acc, "offense_id", ACCIDENT_COLS, d1, d2, carry=("incident_id",))
    return ch.select("offense_id", "incident_id", "change", "changed_columns")


def _changes_sql() -> str:
    others = [c for c in ACCIDENT_COLS if c != "offense_id"]
    diffs = ",\n  ".join(
        f"(min({c}) IS DISTINCT FROM max({c})) OR (count({c}) > 0 AND count({c}) < count(*)) AS d_{c}"
        for c in others
    )
    lists = ", ".join(f"CASE WHEN d_{c} THEN ['{c}'] ELSE []::VARCHAR[] END" for c in others)
    anyd = " OR ".join(f"d_{c}" for c in others)
    return f"""
WITH r AS (SELECT DISTINCT * FROM accident_reports WHERE exec_date IN (DATE '2021-09-15', DATE '2021-09-17')),
g AS (SELECT offense_id, max(incident_id) AS incident_id,
  bool_or(exec_date = DATE '2021-09-15') AS in1, bool_or(exec_date = DATE '2021-09-17') AS in2,
  {diffs}
  FROM r GROUP BY offense_id)
SELECT offense_id, incident_id,
  CASE WHEN in1 AND in2 THEN 'update' WHEN in2 THEN 'insert' ELSE 'delete' END AS change,
  CASE WHEN in1 AND in2 THEN flatten([{lists}]) ELSE []::VARCHAR[] END AS changed_columns
FROM g WHERE NOT (in1 AND in2) OR ({anyd})
"""


SNAPSHOT_CHANGES_SQL = _changes_sql()


def case_status_transitions(spark: SparkSession, root: str, d1=C.DEFAULT_PREVIOUS_DATE, d2=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """How service cases moved between statuses from one snapshot to the next.

    Identical repeated rows collapse; a case with differing rows in either
    snapshot is left out; NULL status is a value of its own.
    """
    d1, d2 = as_date(d1), as_date(d2)
    rows = load_table(spark, root, C.SERVICE).where(F.col("exec_date").isin(d1, d2))

    def states(rows: DataFrame) -> DataFrame:
        return rows.groupBy("case_id").agg(*[a for i, d in ((1, d1), (2, d2)) for a in (
            F.count_if(F.col("exec_date") == F.lit(d)).alias(f"n{i}"),
            F.max(F.when(F.col("exec_date") == F.lit(d), F.struct("case_status"))).alias(f"s{i}"),
        )])

    # Most cases have one row per date; whole rows are compared for the others only.
    cases = states(rows.select("case_id", "case_status", "exec_date")).where("n1 > 0 AND n2 > 0")
    repeated = cases.where("n1 > 1 OR n2 > 1").select("case_id")
    compared = states(rows.join(repeated, "case_id", "left_semi").dropDuplicates())
    return cases.unionByName(compared).where("n1 = 1 AND n2 = 1").groupBy(
        F.col("s1.case_status").alias("from_status"), F.col("s2.case_status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("cases"))


CASE_STATUS_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM service_requests WHERE exec_date IN (DATE '2021-09-15', DATE '2021-09-17')),
c AS (SELECT case_id,
        count(*) FILTER (WHERE exec_date = DATE '2021-09-15') AS n1,
        count(*) FILTER (WHERE exec_date = DATE '2021-09-17') AS n2,
        max(case_status) FILTER (WHERE exec_date = DATE '2021-09-15') AS s1,
        max(case_status) FILTER (WHERE exec_date = DATE '2021-09-17') AS s2
      FROM r GROUP BY case_id)
SELECT s1 AS from_status, s2 AS to_status, count(*) AS cases FROM c WHERE n1 = 1 AND n2 = 1 GROUP BY 1, 2
"""


# --- reading and querying -----------------------------------------------------------

def read_snapshot(spark: SparkSession, root: str, dataset: str = C.ACCIDENTS, exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """The stored copy of one dataset exactly as it was on one run date
    (repeats kept, all columns); a date with no rows gives no rows."""
    table = C.DATASET_TABLES.get(dataset, dataset)
    return load_table(spark, root, table).where(F.col("exec_date") == F.lit(as_date(exec_date)))


READ_SNAPSHOT_SQL = "SELECT * FROM accident_reports WHERE exec_date = DATE '2021-09-17'"


DEFAULT_SNAPSHOT_SQL = """
SELECT n.nbhd_name, coalesce(s.requests, 0) AS requests, coalesce(a.incidents, 0) AS incidents
FROM neighborhoods n
LEFT JOIN (SELECT neighborhood, count(*) AS requests FROM service_requests GROUP BY neighborhood) s
  ON s.neighborhood = n.nbhd_name
LEFT JOIN (SELECT neighborhood_id, count(*) AS incidents FROM incidents GROUP BY neighborhood_id) a
  ON a.neighborhood_id = n.nbhd_name
"""


def register_views(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE) -> list[str]:
    """Exposes the stored tables by name as temporary views, restricted to one
    run date when given, plus derived tables: ``incidents`` (one row per
    incident, values of its smallest offense) and ``current_accidents``."""
    acc_all = load_table(spark, root, C.ACCIDENTS)
    acc = acc_all if exec_date is None else acc_all.where(F.col("exec_date") == F.lit(as_date(exec_date)))
    srv = load_table(spark, root, C.SERVICE)
    if exec_date is not None:
        srv = srv.where(F.col("exec_date") == F.lit(as_date(exec_date)))
    views = {
        C.ACCIDENTS: acc,
        C.SERVICE: srv,
        C.NEIGHBORHOODS: load_table(spark, root, C.NEIGHBORHOODS),
        "incidents": incidents(acc, [c for c in acc.columns]),
        "current_accidents": current_accidents(acc_all),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_over_snapshots(spark: SparkSession, root: str, sql: str = DEFAULT_SNAPSHOT_SQL,
                       exec_date=C.DEFAULT_EXEC_DATE) -> DataFrame:
    """Runs the user's SQL over the stored snapshots and derived tables."""
    register_views(spark, root, exec_date)
    return spark.sql(sql)


def snapshot_store_vacuum(spark: SparkSession, root: str, now: str = "2021-09-22 00:00:00",
                          retention_days: int = 7) -> DataFrame:
    """Stored versions that an operator may remove: a later load of the same
    dataset and run date has replaced them for at least ``retention_days``.

    Loads follow each other by version number, as the clock may run back; one
    that never finished replaces nothing. Nothing is deleted here.
    """
    done = load_table(spark, root, "snapshot_versions").where(F.col("committed_at").isNotNull())
    later = Window.partitionBy("dataset", "exec_date").orderBy("version")
    until = F.lit(now).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(retention_days)} DAYS")
    return done.withColumn("superseded_at", F.lead("committed_at").over(later)).where(
        F.col("superseded_at") <= until
    ).select("version", "dataset", "exec_date", "path", "size_bytes", "superseded_at")


SNAPSHOT_STORE_VACUUM_SQL = """
SELECT version, dataset, exec_date, path, size_bytes, superseded_at FROM (
  SELECT *, (SELECT arg_min(n.committed_at, n.version) FROM snapshot_versions n
             WHERE n.dataset = v.dataset AND n.exec_date = v.exec_date AND n.version > v.version
               AND n.committed_at IS NOT NULL) AS superseded_at
  FROM snapshot_versions v WHERE committed_at IS NOT NULL)
WHERE superseded_at <= TIMESTAMP '2021-09-15 00:00:00'
"""
