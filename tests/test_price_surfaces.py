"""Smoothed prices, intervals, amenities, described surfaces and overlaps, against plain versions."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from inmuebla.functions.text import plain_lower
from inmuebla.operators import cleaning, grids
from inmuebla.plans import cleaning as plans
from inmuebla.plans import maps, valuation
from tests.test_valuation import plain_fit

FRAME = "x0 double, y0 double, x1 double, y1 double"


def test_described_surfaces(spark):
    # Descriptions made up for the test, with the surface that each should give.
    cases = [("Casa con 1,250.5 M2 de TERRENO y patio", None, 1250.5, "description"), ("120m² \n de  terreno; 90 m2 de terreno", None, 120.0, "description"),
             ("1.200.5 m2 de terreno, o sea 300 m2 de terreno", None, 300.0, "description"), ("m2 de terreno", None, None, "listing"), (".,. m2 de terreno", None, None, "listing"),
             ("200 m2 de construcción", None, None, "listing"), ("200 m2 de terreno", 0.0, 0.0, "listing"), (None, None, None, "listing"), ("80 m2 deterreno", None, None, "listing")]
    table = spark.createDataFrame([(i, d, s) for i, (d, s, _, _) in enumerate(cases)], "i int, desc_good string, surface_grnd double")
    found = {r.i: (r.surface_grnd, r.surface_from) for r in cleaning.fill_described_surfaces(table).collect()}
    assert found == {i: c[2:] for i, c in enumerate(cases)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_with_described_surfaces(spark, data_root, scale, scratch):
    folder = f"{data_root}/{scale}"
    found = valuation.sales_with_described_surfaces(spark, folder, scratch)
    listed = found.where("surface_from = 'listing'").select("source", "row_seq")
    valid = plans.validated_sales(spark, folder)
    # An offer with a filled surface can only replace a later copy of itself.
    assert listed.join(valid, ["source", "row_seq"], "left_anti").count() == 0
    described = found.where("surface_from = 'description'")
    assert described.join(valid, ["source", "row_seq"], "left_semi").count() == 0
    assert found.count() == spark.read.parquet(f"{scratch}/validated_points/source=*/mode=Venta").count() > 0


def test_smoothed_equals_every_pair(spark):
    rng = random.Random(3)
    points = [(rng.choice([1, 2]), rng.uniform(-3000, 9000), rng.uniform(-3000, 7000), rng.uniform(1, 9), rng.uniform(1, 9)) for _ in range(120)]
    points += [(1, 500.0, 500.0, 2.0, 1.0)] * 3 + [(3, 2500.0, 500.0, 2.0, 1.0), (4, -9000.0, 0.0, 1.0, 1.0)]
    frame = spark.createDataFrame([(0.0, 0.0, 6500.0, 4000.0)], FRAME)
    table = spark.createDataFrame(points, "year int, x double, y double, price double, surface_grnd double")
    found = {(r.year, r.ix, r.iy): (r.n_offers, r.price_m2, r.offers_km2) for r in grids.smoothed(table, frame, 1000, 2000, ["year"]).collect()}
    plain = {}
    for year in (1, 2, 3, 4):
        for ix in range(7):
            for iy in range(4):
                near = [(1 - d / 4e6, p, s) for y, a, b, p, s in points if y == year and (d := (a - ix * 1000 - 500) ** 2 + (b - iy * 1000 - 500) ** 2) < 4e6]
                if near:
                    plain[year, ix, iy] = (len(near), sum(w * w * p for w, p, _ in near) / sum(w * w * s for w, _, s in near),
                                           sum(w * w for w, _, _ in near) / (math.pi * 4e6 / 3) * 1e6)
    assert set(found) == set(plain)
    assert all(found[k] == pytest.approx(plain[k]) for k in plain)


def test_smoothed_price_map(spark, small):
    assert maps.smoothed_price_map(spark, small).where("n_offers > 0 and price_m2 > 0 and offers_km2 > 0").count() == maps.smoothed_price_map(spark, small).count() > 0


def clipped_area(ring, box):
    """Area of a ring inside a box, by cutting off what lies beyond each side."""
    for axis, limit, sign in ((0, box[0], 1), (0, box[2], -1), (1, box[1], 1), (1, box[3], -1)):
        kept = []
        for a, b in zip(ring, ring[1:] + ring[:1]):
            da, db = sign * (a[axis] - limit), sign * (b[axis] - limit)
            if da >= 0:
                kept.append(a)
            if da * db < 0:
                kept.append(tuple(a[i] + (b[i] - a[i]) * da / (da - db) for i in (0, 1)))
        ring = kept
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1]))) / 2


def test_overlaps_equal_clipped_polygons(spark):
    rng, shapes = random.Random(4), {}

    def star(x, y, radius):
        turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(9))
        return [(x + radius * rng.uniform(0.6, 1) * math.cos(t), y + radius * rng.uniform(0.6, 1) * math.sin(t)) for t in turns]

    for i in range(30):
        x, y = rng.uniform(-500, 9000), rng.uniform(-500, 7000)
        shapes[str(i)] = [[star(x, y, 2500), [(x + a, y + b) for a, b in ((-9, -9), (9, -9), (9, 9), (-9, 9))]], [star(x + 9000, y, 700)]]
    shapes["one square"] = [[[(2000.0, 2000.0), (2000.0, 4000.0), (4000.0, 4000.0), (4000.0, 2000.0)]]]
    shapes["a hair"] = [[[(100.0, 100.0), (1900.0, 100.0), (1900.0, 100.0005)]]]
    rows = [(k, [[ring + ring[:1] for ring in part] for part in parts]) for k, parts in shapes.items()]
    table = spark.createDataFrame(rows, "zone_id string, polygons array<array<array<struct<x:double,y:double>>>>")
    from inmuebla.functions import geo

    bounds = dict(zip(("xmin", "ymin", "xmax", "ymax"), geo.polygon_bounds(table.polygons)))
    table = table.withColumns({"area_m2": geo.polygon_area(table.polygons), **bounds})
    frame = spark.createDataFrame([(0.0, 0.0, 8000.0, 5000.0)], FRAME)
    found = {(r.zone_id, r.ix, r.iy): r for r in grids.zone_overlaps(table, frame, 2000).collect()}
    plain = {}
    for k, parts in shapes.items():
        for ix in range(4):
            for iy in range(3):
                box = (ix * 2000, iy * 2000, ix * 2000 + 2000, iy * 2000 + 2000)
                area = sum(clipped_area(part[0], box) - sum(clipped_area(hole, box) for hole in part[1:]) for part in parts)
                if area > 1:
                    plain[k, ix, iy] = area
    assert set(found) == set(plain) and [k for k in plain if k[0] == "one square"] == [("one square", 1, 1)]
    for k, area in plain.items():
        assert found[k].overlap_m2 == pytest.approx(area, abs=1e-4) and found[k].share_of_cell == pytest.approx(area / 4e6)


def test_tract_shares_add_up(spark, small):
    shares = maps.tract_grid_overlaps(spark, small).groupBy("zone_id").sum("share_of_tract").collect()
    # The grid covers the municipal layer, and tracts tile it.
    assert shares and all(r[1] == pytest.approx(1, abs=1e-3) for r in shares)


def test_amenity_premiums(spark, medium):
    words = [*valuation.AMENITIES, "palabra que nadie usa"]
    sales = plans.validated(spark, medium).where("year = 2023 and type is not null and desc_good is not null").collect()
    rows = []
    for r in sales:
        text = plain_lower(r.desc_good)
        has = {w: float(any(not (text[m.start() - 1:m.start()].isalnum() or text[m.end():m.end() + 1].isalnum()) for m in re.finditer(plain_lower(w), text))) for w in words}
        rows.append({"m": r.mun_reel, "t": r.type, "p": math.log(r.price / r.surface_grnd), "s": math.log(r.surface_grnd), **has})
    _, effects = plain_fit(rows, ["m", "t"], "p", ["s", *words])
    found = valuation.amenity_premiums(spark, medium, words).collect()
    assert [r.amenity for r in found] == words
    for r, effect in zip(found, effects[1:]):
        assert r.n_with == sum(x[r.amenity] for x in rows)
        assert r.factor == (pytest.approx(math.exp(effect)) if r.n_with else None)


def test_amenity_words(spark):
    # Descriptions made up for the test: (text, whether it names a garden).
    cases = [("JARDÍN", 1), ("jardin, jardín", 1), ("jardín.", 1), ("jardines", 0), ("minijardín", 0), ("2jardín", 0), ("_jardín_", 1), ("", 0)]
    table = spark.createDataFrame([("m", "t", 10.0 + i, 2.0 + i % 3, d) for i, (d, _) in enumerate(cases)],
                                  "mun_reel string, type string, price double, surface_grnd double, desc_good string")
    (row,) = valuation.premiums(table, ["jardín"]).collect()
    assert row.n_with == sum(n for _, n in cases) and row.factor > 0
    assert [(r.n_with, r.factor) for r in valuation.premiums(table.limit(0), ["jardín"]).collect()] == [(0, None)]


def test_interval_matches_drawing_rows(spark):
    rng = np.random.default_rng(5)
    rows, own = [], defaultdict(list)
    for zone, shift in (("same", 1.0), ("dearer", 1.6), ("few", 1.0)):
        for year in (2015, 2023):
            for _ in range(9 if zone == "few" else 80):
                surface = float(rng.lognormal(5, 0.6))
                price = surface * float(rng.lognormal(3, 0.7)) * (shift if year == 2023 else 1)
                rows.append((zone, year, "a", len(rows), price, surface))
                own[zone, year].append((price, surface))
    schema = "zone_id string, year int, source string, row_seq long, price double, surface_grnd double"
    found = {r.zone_id: r for r in valuation.change_interval(spark.createDataFrame(rows, schema), 2015, 2023, 50).collect()}
    assert set(found) == {"same", "dearer"} and found["dearer"].change == "up"
    for zone, r in found.items():
        drawn = []
        for year in (2023, 2015):
            offers = np.array(own[zone, year])
            drawn.append(np.array([s[0] / s[1] for s in (offers[rng.integers(0, len(offers), len(offers))].sum(0) for _ in range(20_000))]))
        low, high = np.quantile(drawn[0] / drawn[1], [0.025, 0.975])
        assert abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)
    tripled = [(z, y, s, i, p * 3 if y == 2023 else p, a) for z, y, s, i, p, a in rows]
    for r in valuation.change_interval(spark.createDataFrame(tripled, schema), 2015, 2023, 50).collect():
        assert (r.ratio, r.low, r.high) == pytest.approx(tuple(3 * v for v in (found[r.zone_id].ratio, found[r.zone_id].low, found[r.zone_id].high)))


def test_price_change_confidence(spark, medium):
    change = {r.zone_id: r for r in maps.municipality_price_change(spark, medium).collect()}
    found = valuation.price_change_confidence(spark, medium).collect()
    assert {r.zone_id for r in found} == set(change)
    for r in found:
        own = change[r.zone_id]
        assert (r.name, r.n_2015, r.n_2023, r.ratio) == (own.name, own.n_2015, own.n_2023, pytest.approx(own.ratio)) and r.low < r.ratio < r.high
