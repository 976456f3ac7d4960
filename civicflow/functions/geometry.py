"""Planar polygon maths as Spark higher-order-function expressions.

A geometry is ``array<array<struct<x: double, y: double>>>``: closed rings
(first point repeated last), outer rings clockwise and holes the other way,
separate parts as further rings. Everything here is a native expression
(``transform`` / ``zip_with`` / ``aggregate``), so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.columns import col_


def _edges(ring: Column) -> Column:
    """Edges of one closed ring as an array of struct(p, q)."""
    n = F.size(ring)
    return F.zip_with(
        F.slice(ring, 1, n - 1),
        F.slice(ring, 2, n - 1),
        lambda p, q: F.struct(p.alias("p"), q.alias("q")),
    )


def edges(geometry) -> Column:
    """All edges of all rings, flattened: array<struct<p, q>>."""
    return F.flatten(F.transform(col_(geometry), _edges))


def shoelace_moments(geometry) -> Column:
    """struct(a2, mx, my, x0, y0) summed over every edge of every ring.

    With ``w = p.x*q.y - q.x*p.y``: ``a2 = sum(w)`` (twice the signed area),
    ``mx = sum((p.x+q.x)*w)``, ``my = sum((p.y+q.y)*w)``. Coordinates are
    taken relative to the geometry's first vertex ``(x0, y0)``, which keeps
    precision for longitude/latitude values; every ring is closed, so the
    result does not depend on that shift.
    """
    g = col_(geometry)
    first = F.element_at(F.element_at(g, 1), 1)
    x0, y0 = first["x"], first["y"]
    zero = F.struct(
        F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")
    )

    def step(acc, e):
        px, py = e["p"]["x"] - x0, e["p"]["y"] - y0
        qx, qy = e["q"]["x"] - x0, e["q"]["y"] - y0
        w = px * qy - qx * py
        return F.struct(
            (acc["a2"] + w).alias("a2"),
            (acc["mx"] + (px + qx) * w).alias("mx"),
            (acc["my"] + (py + qy) * w).alias("my"),
        )

    m = F.aggregate(edges(g), zero, step)
    return F.struct(
        m["a2"].alias("a2"), m["mx"].alias("mx"), m["my"].alias("my"),
        x0.alias("x0"), y0.alias("y0"),
    )


def polygon_area(geometry) -> Column:
    """Area of all rings together: holes subtract, separate parts add."""
    m = shoelace_moments(geometry)
    return F.abs(m["a2"]) / 2.0


def polygon_centroid(geometry) -> Column:
    """Area-weighted centroid struct(x, y); NULL x and y when the area is 0."""
    m = shoelace_moments(geometry)
    denom = F.when(m["a2"] != 0.0, 3.0 * m["a2"])
    return F.struct(
        (m["x0"] + m["mx"] / denom).alias("x"),
        (m["y0"] + m["my"] / denom).alias("y"),
    )


def bbox(geometry) -> Column:
    """struct(min_x, min_y, max_x, max_y) over all vertices."""
    pts = F.flatten(col_(geometry))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
    )


def contains_point(edge_list, x, y) -> Column:
    """Even-odd test of point (x, y) against precomputed edges.

    A horizontal ray from the point crosses an edge when the edge straddles
    the point's y and the crossing lies to the right. An odd number of
    crossings over all rings means inside; holes and separate parts are
    handled by the same count. Points exactly on an edge may go either way.
    """
    px, py = col_(x), col_(y)

    def crosses(acc, e):
        ax, ay, bx, by = e["p"]["x"], e["p"]["y"], e["q"]["x"], e["q"]["y"]
        straddles = (ay > py) != (by > py)
        x_cross = ax + (py - ay) * (bx - ax) / (by - ay)
        return acc + F.when(straddles & (px < x_cross), 1).otherwise(0)

    return (F.aggregate(col_(edge_list), F.lit(0), crosses) % 2) == 1
