"""Publishing accident snapshots only if they pass the data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.operators.rows import row_digest
from civicflow.sources import store as ST
from civicflow.sources.replace import exists, replace_table
from civicflow.sources.tables import load_table, midnight

# Share of failures that each rule allows.
ALLOWED = {"repeated_row": 0.01, "unknown_area": 0.05, "future_date": 0.005, "lost_offense": 0.001}
RESULT = "exec_date date, rule string, checked bigint, failed bigint, ok boolean, published boolean"


def rule_failures(snapshot: DataFrame, names: DataFrame, exec_date, published: DataFrame | None) -> dict[str, tuple[int, int]]:
    """(checked, failed) per rule for one snapshot; see :func:`snapshot_quality_gate`."""
    columns = [c for c in snapshot.columns if c != "exec_date"]
    first, second = row_digest(columns)
    known = names.select(F.col("nbhd_name").alias("_known")).distinct()
    judged = snapshot.join(known, F.col("neighborhood_id") == F.col("_known"), "left").select(
        first.alias("_h1"), second.alias("_h2"),
        (F.col("neighborhood_id").isNotNull() & F.col("_known").isNull()).alias("unknown_area"),
        F.coalesce(F.col("first_occurrence_date") >= midnight(exec_date), F.lit(False)).alias("future_date"))
    # Equal rows agree in everything, so each is counted once with its number.
    rows = judged.groupBy("_h1", "_h2", "unknown_area", "future_date").agg(F.count("*").alias("n"))
    found = rows.agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated_row"),
        *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("unknown_area", "future_date")]).first()
    out = {rule: (found.rows or 0, found[rule] or 0) for rule in ("repeated_row", "unknown_area", "future_date")}
    if published is None:
        return out | {"lost_offense": (0, 0)}
    before, now = published.select("offense_id").distinct(), snapshot.select("offense_id").distinct()
    return out | {"lost_offense": (before.count(), before.join(now, "offense_id", "left_anti").count())}


def snapshot_quality_gate(spark: SparkSession, root: str, allowed: dict[str, float] | None = None,
                          store: str | None = None) -> DataFrame:
    """Publishes each accident snapshot that passes all rules, in order of run date;
    otherwise the last good one stays.

    Rules: ``repeated_row`` (rows beyond the first of equal ones), ``unknown_area``
    (a neighbourhood name that is not an official one), ``future_date`` (happened at
    or after the run date) and ``lost_offense`` (an offense of the last published
    snapshot that this one lacks). A rule is ``ok`` if no more than its share of what
    was ``checked`` has ``failed``. The table is published at
    ``<store>/published_accidents``, the results are written beside it and returned.
    """
    store = store or C.run_dir(spark, "quality-gate")
    limits = ALLOWED | (allowed or {})
    path = ST.table_root(store, "published_accidents")
    rows, names = load_table(spark, root, C.ACCIDENTS), load_table(spark, root, C.NEIGHBORHOODS)
    results = []
    for date in sorted(r[0] for r in rows.select("exec_date").distinct().collect()):
        snapshot = rows.where(F.col("exec_date") == F.lit(date))
        published = spark.read.parquet(path) if exists(spark, path) else None
        found = rule_failures(snapshot, names, date, published)
        ok = {rule: failed <= limits[rule] * checked for rule, (checked, failed) in found.items()}
        if all(ok.values()):
            replace_table(snapshot, path)
        results += [(date, rule, *found[rule], ok[rule], all(ok.values())) for rule in found]
    replace_table(spark.createDataFrame(results, RESULT), ST.table_root(store, "quality_results"))
    return spark.read.parquet(ST.table_root(store, "quality_results"))


SNAPSHOT_QUALITY_SQL = """
WITH r AS (SELECT exec_date, count(*) AS n FROM accident_reports GROUP BY ALL),
d AS (SELECT exec_date, count(*) AS n FROM (SELECT DISTINCT * FROM accident_reports) GROUP BY 1)
SELECT exec_date, 'repeated_row' AS rule, r.n AS checked, r.n - d.n AS failed FROM r JOIN d USING (exec_date)
UNION ALL SELECT exec_date, 'unknown_area', count(*),
  count(*) FILTER (WHERE neighborhood_id IS NOT NULL AND neighborhood_id NOT IN (SELECT nbhd_name FROM neighborhoods))
FROM accident_reports GROUP BY 1
UNION ALL SELECT exec_date, 'future_date', count(*), count(*) FILTER (WHERE first_occurrence_date >= exec_date::TIMESTAMP)
FROM accident_reports GROUP BY 1
"""
