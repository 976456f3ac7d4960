"""Point-in-polygon assignment of event coordinates to area outlines.

Event tables are large and grow; the outline table is a city's fixed set of
areas. The outlines are indexed on a regular grid: each grid cell lists the
areas whose bounding box touches it, with their edges. Each event point is
joined on its own cell (an equi-join, for which Spark picks the strategy by
measured size) and tested with the even-odd rule against that cell's few
candidates, so the work per point is bounded and no point is duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions.geometry import bbox, contains_point, edges

# Grid cell size in the outlines' planar units (degrees for lon/lat).
DEFAULT_CELL = 0.02


def canonical_edges(geometry) -> Column:
    """Edges with endpoints ordered by y, so two areas sharing an edge compute
    the identical crossing and a point on it goes to exactly one of them."""
    return F.transform(
        edges(geometry),
        lambda e: F.when(
            e["p"]["y"] <= e["q"]["y"], F.struct(e["p"].alias("p"), e["q"].alias("q"))
        ).otherwise(F.struct(e["q"].alias("p"), e["p"].alias("q"))),
    )


def grid_index(areas: DataFrame, name: str, geometry: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """One row per grid cell touched by an area's bounding box:
    ``(_cx, _cy, _cands: array<struct<name, edges>>)``."""
    b = bbox(geometry)
    a = areas.select(
        F.col(name).alias("name"), canonical_edges(geometry).alias("edges"), b.alias("b")
    )
    s = F.lit(float(cell))
    a = a.withColumn(
        "_cx", F.explode(F.sequence(F.floor(F.col("b.min_x") / s), F.floor(F.col("b.max_x") / s)))
    ).withColumn(
        "_cy", F.explode(F.sequence(F.floor(F.col("b.min_y") / s), F.floor(F.col("b.max_y") / s)))
    )
    return a.groupBy("_cx", "_cy").agg(
        F.collect_list(F.struct("name", "edges")).alias("_cands")
    )


def locate_points(points: DataFrame, x: str, y: str, areas: DataFrame, name: str = "nbhd_name",
                  geometry: str = "geometry", out: str = "located", cell: float = DEFAULT_CELL) -> DataFrame:
    """Adds ``out``: the name of the area containing (x, y), NULL when none
    (or when a coordinate is NULL). Exactly one output row per input row."""
    index = grid_index(areas, name, geometry, cell)
    s = F.lit(float(cell))
    # Rows without a point match no cell; numbers of their own keep them from meeting in one task.
    nowhere = -F.monotonically_increasing_id() - 2**40
    p = points.withColumn("_cx", F.coalesce(F.floor(F.col(x) / s), nowhere)).withColumn(
        "_cy", F.coalesce(F.floor(F.col(y) / s), F.lit(0))
    )
    joined = p.join(index, ["_cx", "_cy"], "left")
    hit = F.filter(F.col("_cands"), lambda c: contains_point(c["edges"], F.col(x), F.col(y)))
    return joined.withColumn(out, F.try_element_at(hit, F.lit(1))["name"]).drop("_cx", "_cy", "_cands")
