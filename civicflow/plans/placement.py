"""One official neighbourhood for every accident and service request, so that
all area reports agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.functions.columns import normal_name_udf
from civicflow.operators.rows import cases, incidents
from civicflow.operators.spatial import locate_points
from civicflow.sources import store as ST
from civicflow.sources.tables import load_snapshot, load_table


def shortened(name: str) -> Column:
    """A text and every text with one of its characters left out."""
    c = F.col(name)
    cuts = F.transform(F.sequence(F.lit(0), F.length(c) - 1), lambda i: F.concat(
        F.substring(c, F.lit(1), i), F.substring(c, i + 2, F.length(c))))
    return F.array_distinct(F.when(c == "", F.array(c)).otherwise(F.array_append(cuts, c)))


def one_error_apart(a: str, b: str) -> Column:
    """One character inserted, deleted or replaced, or two neighbouring ones swapped."""
    x, y = F.col(a), F.col(b)
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))),
                      lambda i: F.substring(x, i, F.lit(1)) != F.substring(y, i, F.lit(1)))
    first = F.try_element_at(places, F.lit(1))
    swapped = (F.length(x) == F.length(y)) & (F.size(places) == 2) & (F.try_element_at(places, F.lit(2)) == first + 1) & (
        F.substring(x, first, F.lit(2)) == F.reverse(F.substring(y, first, F.lit(2))))
    return (F.levenshtein(x, y) == 1) | F.coalesce(swapped, F.lit(False))


def match_names(typed: DataFrame, areas: DataFrame) -> DataFrame:
    """The area meant by each typed name: ``typed``, ``method`` and ``nbhd_id``; names without one are left out.

    Names are compared in normal form (case, spacing and accents do not matter).
    ``name``: exactly one area has that name. ``misspelt``: no area has it, and
    exactly one is a single error away. Texts one error apart agree once a
    character is left out of either or both, so only those that share such a
    shortened form are compared. ``typed`` holds distinct names.
    """
    names = areas.select("nbhd_id", normal_name_udf("nbhd_name").alias("official"))
    given = typed.where("typed IS NOT NULL").select("typed", normal_name_udf("typed").alias("normal"))

    def only(found: DataFrame, method: str) -> DataFrame:
        one = found.groupBy("typed").agg(F.count_distinct("nbhd_id").alias("n"), F.min("nbhd_id").alias("nbhd_id"))
        return one.where("n = 1").select("typed", F.lit(method).alias("method"), "nbhd_id")

    same = given.join(names, F.col("normal") == F.col("official"))
    unknown = given.join(names, F.col("normal") == F.col("official"), "left_anti")
    index = names.select("nbhd_id", "official", F.explode(shortened("official")).alias("short"))
    likely = unknown.select("typed", "normal", F.explode(shortened("normal")).alias("short")).join(index, "short")
    return only(same, "name").unionByName(only(likely.where(one_error_apart("normal", "official")), "misspelt"))


def area_of_every_event(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, store: str | None = None) -> DataFrame:
    """Every incident and case of one snapshot with its neighbourhood and how it was found.

    ``method`` is the first that finds one: ``point`` (its outline holds the
    coordinates), ``name``, ``misspelt`` (see :func:`match_names`), or ``none``.
    The assignment is written to the store and read back.
    """
    store = store or C.run_dir(spark, "event-areas")
    areas = load_table(spark, root, C.NEIGHBORHOODS)
    happened = incidents(load_snapshot(spark, root, C.ACCIDENTS, exec_date), ["geo_lon", "geo_lat", "neighborhood_id"])
    asked = cases(load_snapshot(spark, root, C.SERVICE, exec_date), ["longitude", "latitude", "neighborhood"])
    events = happened.select(F.lit("accident").alias("source"), F.col("incident_id").alias("event_id"), F.col("geo_lon").alias("x"),
                             F.col("geo_lat").alias("y"), F.col("neighborhood_id").alias("typed"))
    events = events.unionByName(asked.select(F.lit("request").alias("source"), F.col("case_id").alias("event_id"), F.col("longitude").alias("x"),
                                             F.col("latitude").alias("y"), F.col("neighborhood").alias("typed")))
    located = locate_points(events, "x", "y", areas, name="nbhd_id", out="at_point")
    matched = match_names(events.select("typed").distinct(), areas).select(
        F.col("typed").alias("name"), F.col("method").alias("by_name"), F.col("nbhd_id").alias("named"))
    found = located.join(matched, F.col("typed") == F.col("name"), "left")
    method = F.when(F.col("at_point").isNotNull(), "point").otherwise(F.coalesce("by_name", F.lit("none")))
    ST.write_snapshot(spark, found.select("source", "event_id", method.alias("method"), F.coalesce("at_point", "named").alias("nbhd_id")),
                      store, "event_areas", exec_date)
    return ST.read_snapshot_from_store(spark, store, "event_areas", exec_date).drop("exec_date")
