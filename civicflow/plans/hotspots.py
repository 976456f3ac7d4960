"""Where do requests and accidents concentrate more than chance would have it?

Two views: a score per neighbourhood over itself and its neighbours, and a
smooth surface on a grid that ignores neighbourhood borders.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import config as C
from civicflow.functions.geometry import edges
from civicflow.operators.rows import cases, incidents
from civicflow.sources.tables import load_snapshot, load_table

# Pairs of a point and a cell that a task handles at a time; bounds its memory for any radius.
SHARES_AT_ONCE = 1_000_000
# Beyond this number of cells from the origin, doubles no longer tell a cell's centre from its edge.
LAST_CELL = 2.0**51


# --- clusters of neighbourhoods ----------------------------------------------------

def neighbor_pairs(areas: DataFrame, key: str, geometry: str = "geometry") -> DataFrame:
    """Pairs of areas (``key``, ``neighbor``, both ways round) whose outlines share an edge; a shared corner is not enough."""
    p, q = F.col("e.p"), F.col("e.q")
    borders = areas.select(key, F.explode(edges(geometry)).alias("e")).select(
        key, F.least(p, q).alias("from"), F.greatest(p, q).alias("to")).where(F.col("from") != F.col("to")).distinct()
    other = borders.withColumnRenamed(key, "neighbor")
    return borders.join(other, ["from", "to"]).where(F.col(key) != F.col("neighbor")).select(key, "neighbor").distinct()


def local_scores(areas: DataFrame, pairs: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Each area's number of ``neighbors`` and, per measure, ``<measure>_z``: the Getis-Ord statistic.

    It tells by how many standard deviations the sum over an area and its
    neighbours exceeds what areas drawn at random would have. It is NULL if all
    areas have the same count, or if an area and its neighbours are all there are.
    """
    around = pairs.unionByName(areas.select(key, F.col(key).alias("neighbor")))
    sums = around.join(areas.select(F.col(key).alias("neighbor"), *measures), "neighbor").groupBy(key).agg(
        F.count("*").alias("k"), *[F.sum(m).alias(f"{m}_near") for m in measures])
    moments = [F.count("*").alias("n")]
    for m in measures:
        value = F.col(m).cast("double")
        moments += [F.avg(value).alias(f"{m}_mean"), F.stddev_pop(value).alias(f"{m}_sd"), (F.min(m) == F.max(m)).alias(f"{m}_same")]
    scored = sums.crossJoin(F.broadcast(areas.agg(*moments)))
    n, k = F.col("n"), F.col("k")

    def score(m: str) -> Column:
        spread = F.col(f"{m}_sd") * F.sqrt((n * k - k * k) / (n - 1))
        return F.when(~F.col(f"{m}_same") & (k < n), (F.col(f"{m}_near") - F.col(f"{m}_mean") * k) / spread)

    return scored.select(key, (k - 1).cast("int").alias("neighbors"), *[score(m).alias(f"{m}_z") for m in measures])


def area_cluster_significance(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, least_z: float = 1.96) -> DataFrame:
    """Whether each neighbourhood lies in a cluster of service requests or accidents too dense for chance.

    Requests count distinct cases and accidents distinct incidents by the exact
    neighbourhood name. ``both_hot`` tells where both scores reach ``least_z``.
    """
    from civicflow.plans.areas import area_rank_comparison

    areas = load_table(spark, root, C.NEIGHBORHOODS)
    counts = area_rank_comparison(spark, root, exec_date).select("nbhd_name", "requests", "accidents")
    counted = areas.select("nbhd_id", "nbhd_name").join(counts, "nbhd_name")
    scores = local_scores(counted, neighbor_pairs(areas, "nbhd_id"), "nbhd_id", ["requests", "accidents"])
    hot = (F.col("requests_z") >= least_z) & (F.col("accidents_z") >= least_z)
    return areas.select("nbhd_id", "nbhd_name").join(scores, "nbhd_id").withColumn("both_hot", F.coalesce(hot, F.lit(False)))


# --- density surface ------------------------------------------------------------------

def spread_points(points: DataFrame, measures: list[str], cell: float, radius: float) -> DataFrame:
    """Spreads each point's ``measures`` over the grid cells (``cell_x``, ``cell_y``) with a centre within ``radius``.

    A cell's share falls with its distance d as ``(1 - d^2 / radius^2)^2``, and a
    point's shares add up to 1. Points at the same place are added up before. A
    point without finite coordinates reaches no cell.
    """
    reach = math.ceil(radius / cell)
    steps = np.arange(-reach, reach + 1)
    dx, dy = np.repeat(steps, len(steps)), np.tile(steps, len(steps))
    at_once = max(1, SHARES_AT_ONCE // len(dx))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.slice(start, at_once).columns])
                own = np.floor(rows[:2] / cell)
                on_grid = (np.abs(own) < LAST_CELL).all(axis=0)
                (x, y, *values), (own_x, own_y) = rows[:, on_grid, None], own[:, on_grid, None]
                away = ((own_x + dx + 0.5) * cell - x) ** 2 + ((own_y + dy + 0.5) * cell - y) ** 2
                left = np.maximum(1 - away / radius**2, 0)
                shares = left * left
                point, step = np.nonzero(shares)
                part = shares[point, step] / shares.sum(axis=1)[point]
                cells = {"cell_x": own_x[point, 0].astype(np.int64) + dx[step], "cell_y": own_y[point, 0].astype(np.int64) + dy[step]}
                weights = {f"m{i}": value[point, 0] * part for i, value in enumerate(values)}
                # Points close to each other share most of their cells, so few rows are left to shuffle.
                sums = pd.DataFrame(cells | weights).groupby(["cell_x", "cell_y"], sort=False, as_index=False).sum()
                yield pa.RecordBatch.from_pandas(sums, preserve_index=False)

    places = points.groupBy("x", "y").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("double").alias(f"m{i}") for i, m in enumerate(measures)])
    doubles = places.select(F.col("x").cast("double"), F.col("y").cast("double"), *places.columns[2:]).where("x IS NOT NULL AND y IS NOT NULL")
    schema = ", ".join(["cell_x bigint, cell_y bigint", *[f"m{i} double" for i in range(len(measures))]])
    return doubles.mapInArrow(spread, schema).groupBy("cell_x", "cell_y").agg(
        *[F.sum(f"m{i}").alias(m) for i, m in enumerate(measures)])


def event_density_surface(spark: SparkSession, root: str, exec_date=C.DEFAULT_EXEC_DATE, cell: float = 0.002,
                          radius: float = 0.01) -> DataFrame:
    """Smooth density of accidents and service requests on one grid, free of neighbourhood borders.

    Each incident and each case with a point spreads a weight of 1 over the cells
    around it. ``radius`` is at least ``cell``, so that every point reaches a cell.
    """
    if radius < cell:
        raise ValueError("radius must be at least as large as cell")
    happened = incidents(load_snapshot(spark, root, C.ACCIDENTS, exec_date), ["geo_lon", "geo_lat"])
    asked = cases(load_snapshot(spark, root, C.SERVICE, exec_date), ["longitude", "latitude"])
    points = happened.select(F.col("geo_lon").alias("x"), F.col("geo_lat").alias("y"), F.lit(1).alias("accidents"), F.lit(0).alias("requests"))
    points = points.unionByName(asked.select(
        F.col("longitude").alias("x"), F.col("latitude").alias("y"), F.lit(0).alias("accidents"), F.lit(1).alias("requests")))
    placed = points.where("x IS NOT NULL AND y IS NOT NULL AND NOT (x = 0 AND y = 0)")
    return spread_points(placed, ["accidents", "requests"], cell, radius)
