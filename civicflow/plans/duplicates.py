"""Service requests that report the same problem, grouped so that crews get one
job and demand is not counted twice.

Two cases are linked if they have the same type, were created within a few
days of each other, and name the same address or lie close together. Days are
cut into spans as long as that reach. All cases of one type, place and span are
linked with each other, so each such set is one row from then on, with its first
and last time, however many people reported the pothole. Sets are then
compared with those of the same span and the next one only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.functions.columns import wall_clock_micros
from civicflow.operators.components import connected_components
from civicflow.operators.rows import cases
from civicflow.sources.tables import load_snapshot, staged

MICROS_PER_DAY = 86_400_000_000


def _sets(reports: DataFrame, place: list[str]) -> DataFrame:
    """Reports of one type and place within one span: their smallest id, first and last time."""
    return reports.groupBy("kind", *place, "span").agg(
        F.min("id").alias("head"), F.min("at").alias("first"), F.max("at").alias("last"))


def _same_address(reports: DataFrame, reach: int) -> tuple[DataFrame, DataFrame]:
    """Links of reports to the first one of their set, and of each set to the one before it."""
    named = reports.where(F.col("address").rlike(r"\S"))
    sets = _sets(named, ["address"])
    before = Window.partitionBy("kind", "address").orderBy("span")
    follows = sets.select("head", F.lag("head").over(before).alias("earlier"), (F.col("first") - F.lag("last").over(before)).alias("gap"))
    chained = follows.where(F.col("gap") <= reach).select(F.col("head").alias("a"), F.col("earlier").alias("b"))
    members = named.join(sets, ["kind", "address", "span"]).select(F.col("id").alias("a"), F.col("head").alias("b"))
    return members, chained


def _close_by(reports: DataFrame, reach: int, radius: float) -> tuple[DataFrame, DataFrame]:
    """Links of reports to the first one at exactly their point, and between sets at close points.

    Points are cut into cells twice as wide as the radius. A set looks into the
    cells that its circle touches, at most four, where every set lies once.
    """
    placed = reports.where("x IS NOT NULL AND y IS NOT NULL")
    sets = staged(_sets(placed, ["x", "y"]), C.run_dir(reports.sparkSession, "request-places"))

    def cell(value: Column) -> Column:
        return F.floor(value / (2 * radius))

    def touched(c: str) -> Column:
        return F.explode(F.sequence(cell(F.col(c) - radius - 1e-9), cell(F.col(c) + radius + 1e-9)))

    here = sets.select("kind", "span", cell(F.col("x")).alias("cx"), cell(F.col("y")).alias("cy"), "x", "y", "head", "first")
    seeking = sets.withColumn("cx", touched("x")).withColumn("cy", touched("y")).withColumn(
        "span", F.explode(F.array(F.col("span"), F.col("span") + 1)))
    there = seeking.select("kind", "span", "cx", "cy", F.col("x").alias("x2"), F.col("y").alias("y2"),
                           F.col("head").alias("head2"), F.col("last").alias("last2"))
    near = F.hypot(F.col("x") - F.col("x2"), F.col("y") - F.col("y2")) <= radius
    # Within one span all times are close; otherwise this set is the later one.
    links = here.join(there, ["kind", "span", "cx", "cy"]).where(near & (F.col("first") - F.col("last2") <= reach) & (F.col("head") != F.col("head2")))
    members = placed.join(sets, ["kind", "x", "y", "span"]).select(F.col("id").alias("a"), F.col("head").alias("b"))
    return members, links.select(F.col("head").alias("a"), F.col("head2").alias("b"))


def duplicate_groups(requests: DataFrame, days: int = 7, radius: float = 0.0005) -> DataFrame:
    """Groups of two or more cases that links connect: ``case_id``, ``group_id`` (the smallest id) and ``cases``.

    ``requests`` has one row per case. A missing type or time gives no link; a
    missing or blank address, or a missing coordinate, gives none of that kind.
    """
    reach = days * MICROS_PER_DAY
    at = wall_clock_micros("case_created_dttm")
    reports = requests.select(
        F.col("case_id").alias("id"), F.col("request_type").alias("kind"), F.col("incident_address").alias("address"),
        F.col("longitude").alias("x"), F.col("latitude").alias("y"), at.alias("at"), F.floor(at / reach).alias("span"))
    reports = staged(reports.where("kind IS NOT NULL AND at IS NOT NULL"), C.run_dir(requests.sparkSession, "requests"))
    links = None
    for part in (*_same_address(reports, reach), *_close_by(reports, reach, radius)):
        links = part if links is None else links.unionByName(part)
    found = connected_components(links)
    heads = found.select(F.col("component").alias("node"), "component").distinct()
    members = found.unionByName(heads).distinct()
    sizes = members.groupBy("component").agg(F.count("*").alias("cases"))
    return members.join(sizes, "component").select(
        F.col("node").alias("case_id"), F.col("component").alias("group_id"), "cases")


def group_duplicate_requests(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, days: int = 7,
                             radius: float = 0.0005) -> DataFrame:
    """Service requests of one snapshot that report the same problem, by type, place and time."""
    rows = load_snapshot(spark, root, C.SERVICE, exec_date)
    columns = ["request_type", "incident_address", "longitude", "latitude", "case_created_dttm"]
    return duplicate_groups(cases(rows, columns), days, radius)
