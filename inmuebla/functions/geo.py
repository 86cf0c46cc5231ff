"""Planar geometry as Spark column expressions.

Coordinates are projected with EPSG:6372 (Lambert conformal conic on GRS 80) written as
plain column arithmetic, and polygons are nested arrays
``array<array<array<struct<x,y>>>>`` (part -> ring -> vertex, shell first). Point-in-polygon,
distance to a boundary and areas are higher-order array functions, so everything runs in the
JVM next to the scan and join that feed it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from inmuebla import config


def _lcc_constants(a, inv_f, lat1, lat2, lat0, lon0, false_easting, false_northing):
    f = 1.0 / inv_f
    e = math.sqrt(f * (2.0 - f))

    def m(phi):
        return math.cos(phi) / math.sqrt(1.0 - (e * math.sin(phi)) ** 2)

    def t(phi):
        es = e * math.sin(phi)
        return math.tan(math.pi / 4.0 - phi / 2.0) / ((1.0 - es) / (1.0 + es)) ** (e / 2.0)

    p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    a_f = a * m(p1) / (n * t(p1) ** n)
    rho0 = a_f * t(p0) ** n
    return dict(e=e, n=n, aF=a_f, rho0=rho0, lon0=math.radians(lon0),
                fe=false_easting, fn=false_northing)


LCC = _lcc_constants(**config.LCC_6372)


def project_xy(lng: Column, lat: Column, k: dict = LCC) -> tuple[Column, Column]:
    """Project WGS 84 degrees to planar metres (x, y) with the Lambert conformal conic."""
    phi = F.radians(lat)
    es = F.sin(phi) * k["e"]
    t = F.tan(F.lit(math.pi / 4.0) - phi / 2.0) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), k["e"] / 2.0)
    rho = F.pow(t, k["n"]) * k["aF"]
    theta = (F.radians(lng) - k["lon0"]) * k["n"]
    x = F.sin(theta) * rho + k["fe"]
    y = F.lit(k["rho0"]) - F.cos(theta) * rho + k["fn"]
    return x, y


def project_polygons(polygons: Column) -> Column:
    """Project every vertex of a nested polygon array, keeping the nesting."""
    def vertex(v):
        x, y = project_xy(v["x"], v["y"])
        return F.struct(x.alias("x"), y.alias("y"))

    return F.transform(polygons, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))


def _ring_edges(ring: Column) -> Column:
    """Edges (x1, y1, x2, y2) of a closed ring, zero-length edges removed."""
    n = F.size(ring) - 1
    pairs = F.arrays_zip(F.slice(ring, 1, n).alias("a"), F.slice(ring, 2, n).alias("b"))
    edges = F.transform(pairs, lambda p: F.struct(
        p["a"]["x"].alias("x1"), p["a"]["y"].alias("y1"), p["b"]["x"].alias("x2"), p["b"]["y"].alias("y2")))
    return F.filter(edges, lambda e: (e["x1"] != e["x2"]) | (e["y1"] != e["y2"]))


def part_edges(polygons: Column) -> Column:
    """Per part, the edges of all its rings: array<array<struct<x1,y1,x2,y2>>>."""
    return F.transform(polygons, lambda part: F.flatten(F.transform(part, _ring_edges)))


def _crossings(edges: Column, px: Column, py: Column) -> Column:
    def step(acc, e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_cross = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return acc + F.when(straddles & (px < x_cross), 1).otherwise(0)

    return F.aggregate(edges, F.lit(0), step)


def inside(parts_edges: Column, px: Column, py: Column) -> Column:
    """True when the point lies strictly inside some part (even-odd rule, so holes are out)."""
    return F.exists(parts_edges, lambda es: _crossings(es, px, py) % 2 == 1)


def _segment_distance(e, px: Column, py: Column) -> Column:
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    t = ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / (dx * dx + dy * dy)
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    return F.hypot(px - (e["x1"] + t * dx), py - (e["y1"] + t * dy))


def boundary_distance(parts_edges: Column, px: Column, py: Column) -> Column:
    """Least distance from the point to any edge of any ring (metres)."""
    return F.aggregate(F.flatten(parts_edges), F.lit(float("inf")),
                       lambda acc, e: F.least(acc, _segment_distance(e, px, py)))


def distance_to_polygon(parts_edges: Column, px: Column, py: Column) -> Column:
    """0 inside the polygon, otherwise the distance to its boundary."""
    return F.when(inside(parts_edges, px, py), F.lit(0.0)).otherwise(boundary_distance(parts_edges, px, py))


def intersects(parts_edges: Column, px: Column, py: Column, eps: float = config.TOUCH_EPS_M) -> Column:
    """Inside, or within ``eps`` of the boundary: a point on a shared edge touches both zones."""
    return inside(parts_edges, px, py) | (boundary_distance(parts_edges, px, py) <= eps)


def _ring_area(ring: Column) -> Column:
    """Absolute shoelace area of a closed ring, relative to its first vertex for precision."""
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    n = F.size(ring) - 1
    pairs = F.arrays_zip(F.slice(ring, 1, n).alias("a"), F.slice(ring, 2, n).alias("b"))
    twice = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + (
        (p["a"]["x"] - x0) * (p["b"]["y"] - y0) - (p["b"]["x"] - x0) * (p["a"]["y"] - y0)))
    return F.abs(twice) / 2.0


def polygon_area(polygons: Column) -> Column:
    """Planar area: each part's shell minus its holes, summed over parts."""
    def part_area(part):
        areas = F.transform(part, _ring_area)
        holes = F.aggregate(F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))), F.lit(0.0),
                            lambda acc, a: acc + a)
        return areas[0] - holes

    return F.aggregate(F.transform(polygons, part_area), F.lit(0.0), lambda acc, a: acc + a)


def polygon_bounds(polygons: Column) -> tuple[Column, Column, Column, Column]:
    """(xmin, ymin, xmax, ymax) of all vertices."""
    verts = F.flatten(F.flatten(polygons))
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def _edge_in_box(e: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Signed area between an edge and the lower side of a box, counting only what lies in the box."""
    x1, y1, x2, y2 = e["x1"] - xmin, e["y1"] - ymin, e["x2"] - xmin, e["y2"] - ymin
    width, height = xmax - xmin, ymax - ymin

    def clamp(value, limit):
        return F.greatest(F.lit(0.0), F.least(limit, value))

    slope = F.when(x1 != x2, (y2 - y1) / (x2 - x1)).otherwise(0.0)
    a, b = clamp(x1, width), clamp(x2, width)
    # The part of the edge above or below the box's width, from y_a to y_b; ends inside keep their exact y.
    ya, yb = F.when(a == x1, y1).otherwise(y1 + (a - x1) * slope), F.when(b == x2, y2).otherwise(y1 + (b - x1) * slope)
    low, high = F.least(ya, yb), F.greatest(ya, yb)
    low_in, high_in = clamp(low, height), clamp(high, height)
    above = F.greatest(F.lit(0.0), high - F.greatest(low, height))
    mean = F.when(high > low, ((high_in - low_in) * (low_in + high_in) / 2 + above * height) / (high - low)).otherwise(low_in)
    return F.when(a == b, 0.0).otherwise((b - a) * mean)


def area_in_box(polygons: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Area that a polygon and an upright box have in common; the direction of rings doesn't matter."""
    def ring_area(ring):
        return F.abs(F.aggregate(_ring_edges(ring), F.lit(0.0), lambda acc, e: acc + _edge_in_box(e, xmin, ymin, xmax, ymax)))

    def part_area(part):
        return F.aggregate(F.transform(part, lambda ring, i: F.when(i == 0, 1.0).otherwise(-1.0) * ring_area(ring)), F.lit(0.0), lambda acc, a: acc + a)

    return F.aggregate(F.transform(polygons, part_area), F.lit(0.0), lambda acc, a: acc + a)
