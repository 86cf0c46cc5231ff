"""Randomised checks against brute force: the tiled spatial join and first-per-key deduplication."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmuebla.functions import geo
from inmuebla.operators import cleaning, zones

POLY = T.ArrayType(T.ArrayType(T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()),
                                                          T.StructField("y", T.DoubleType())]))))
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _inside(ring, x, y):
    n = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            n += 1
    return n % 2 == 1


def _dist(ring, x, y):
    best = math.inf
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        dx, dy = x2 - x1, y2 - y1
        t = max(0.0, min(1.0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy)))
        best = min(best, math.hypot(x - (x1 + t * dx), y - (y1 + t * dy)))
    return best


rects = st.tuples(st.integers(0, 40), st.integers(0, 40), st.integers(1, 15), st.integers(1, 15))


@SLOW
@given(boxes=st.lists(rects, min_size=1, max_size=6),
       pts=st.lists(st.tuples(st.integers(0, 240), st.integers(0, 240)), min_size=1, max_size=40),
       tile=st.sampled_from([25.0, 60.0, 400.0]))
def test_tiled_join_equals_brute_force(spark, boxes, pts, tile):
    # Zones are made-up rectangles on a 5 m lattice; points on a 1.25 m lattice, so many lie
    # exactly on edges and corners.
    rings = []
    for i, (x, y, w, h) in enumerate(boxes):
        x0, y0, x1, y1 = 5.0 * x, 5.0 * y, 5.0 * (x + w), 5.0 * (y + h)
        rings.append((str(i), [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]))
    z = spark.createDataFrame([(k, [[[{"x": a, "y": b} for a, b in r]]]) for k, r in rings],
                              T.StructType([T.StructField("zone_id", T.StringType()), T.StructField("polygons", POLY)]))
    xmin, ymin, xmax, ymax = geo.polygon_bounds(F.col("polygons"))
    z = z.select("zone_id", F.col("zone_id").alias("name"), xmin.alias("xmin"), ymin.alias("ymin"),
                 xmax.alias("xmax"), ymax.alias("ymax"), "polygons")
    points = [(i, 1.25 * a, 1.25 * b) for i, (a, b) in enumerate(pts)]
    p = spark.createDataFrame(points, "id int, x double, y double")
    got = {(r.id, r.zone_id) for r in zones.points_in_zones(p, z, tile=tile).collect()}
    want = {(i, k) for i, x, y in points for k, r in rings if _inside(r, x, y) or _dist(r, x, y) <= 1e-6}
    assert got == want


row = st.tuples(st.sampled_from(["A", "B"]), st.sampled_from([None, "1", "2", "3"]),
                st.sampled_from([None, "d1", "d2"]), st.sampled_from([None, 50.0, 60.0]))


@SLOW
@given(rows=st.lists(row, min_size=1, max_size=60), seed=st.integers(0, 10_000))
def test_first_per_key_equals_brute_force(spark, rows, seed):
    import random

    order = list(range(1, len(rows) + 1))
    random.Random(seed).shuffle(order)
    data = [(s, rs, i, d, sg) for rs, (s, i, d, sg) in zip(order, rows)]
    df = spark.createDataFrame(data, "source string, row_seq bigint, id_offer string, desc_good string, surface_grnd double")
    got = sorted(r.row_seq for r in cleaning.keep_first(df.repartition(5), ["id_offer", "desc_good"]).collect())
    best = {}
    for s, rs, i, d, sg in data:
        k = (s, i, d)
        best[k] = min(best.get(k, rs), rs)
    assert got == sorted(best.values())
