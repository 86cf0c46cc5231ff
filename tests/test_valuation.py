"""Valuation operators against plain versions, on rows the tests build and on the stored tables."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from inmuebla.operators import grids, neighbors, regression
from inmuebla.plans import cleaning, maps, valuation


def plain_nearest(points, k):
    """(id) -> [(distance, id, value)] of the k nearest others of the same group."""
    groups = defaultdict(list)
    for g, x, y, i, v in points:
        groups[g].append((x, y, i, v))
    out = {}
    for rows in groups.values():
        for x, y, i, _ in rows:
            out[i] = sorted((math.sqrt((x - a) * (x - a) + (y - b) * (y - b)), j, w) for a, b, j, w in rows if j != i)[:k]
    return out


def nearest(spark, points, k):
    table = spark.createDataFrame(points, "kind string, x double, y double, i long, v double")
    return {r.i: [(n.distance, n.id.i, n.value) for n in r.nearest] for r in neighbors.with_nearest(table, ["kind"], ["i"], "v", k).collect()}


@pytest.mark.parametrize("k", [1, 4, 10])
def test_nearest_equals_brute_force(spark, k):
    rng, points = random.Random(k), []
    centres = [(rng.uniform(-3000, 90_000), rng.uniform(-3000, 90_000)) for _ in range(6)]
    for i in range(1500):
        kind = rng.choice(["a"] * 8 + ["b", None])
        if i % 3 == 0:  # a third of all offers stand at one point
            x, y = 2097152.0, 1048576.0
        elif i % 3 == 1:
            cx, cy = rng.choice(centres)
            x, y = round(rng.gauss(cx, 40), 0), round(rng.gauss(cy, 40), 0)
        else:
            x, y = rng.uniform(0, 2.2e6), rng.uniform(0, 1.1e6)
        points.append((kind, x, y, i, float(i % 17)))
    points += [("alone", 5.0, 5.0, 5000, 1.0), *[("few", float(j), 0.0, 6000 + j, 2.0) for j in range(3)]]
    assert nearest(spark, points, k) == plain_nearest(points, k)


def test_nearest_of_no_points(spark):
    assert nearest(spark, [], 10) == {}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_comparable_sales(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    sales = cleaning.validated_sales(spark, folder).where("type is not null").collect()
    plain = plain_nearest([((r.year, r.type), r.x, r.y, (r.source, r.row_seq), r.price / r.surface_grnd) for r in sales], 10)
    found = valuation.comparable_sales(spark, folder).collect()
    assert len(found) == len(sales) > 0
    for r in found:
        own = plain[r.source, r.row_seq]
        assert r.n_comparables == len(own)
        if own:
            assert r.radius_m == pytest.approx(own[-1][0], abs=1e-6)
            assert r.comparable_m2 == pytest.approx(statistics.median(n[2] for n in own))
            assert r.ratio == pytest.approx(r.offer_m2 / r.comparable_m2)
        else:
            assert (r.radius_m, r.comparable_m2, r.ratio) == (None, None, None)


def plain_fit(rows, groups, target, regressors):
    """Constants per group and effects by dense least squares."""
    names = sorted({tuple(r[g] for g in groups) for r in rows})
    design = np.zeros((len(rows), len(names) + len(regressors)))
    for i, r in enumerate(rows):
        design[i, names.index(tuple(r[g] for g in groups))] = 1
        design[i, len(names):] = [r[c] for c in regressors]
    solved = np.linalg.lstsq(design, np.array([r[target] for r in rows]), rcond=None)[0]
    return dict(zip(names, solved)), solved[len(names):]


def test_hedonic_price_change(spark, medium):
    sales = cleaning.validated_sales(spark, medium).where("type in ('Casa en Venta', 'Departamento en Venta')").collect()
    rows = [{"m": r.mun_reel, "year": r.year, "p": math.log(r.price), "s": math.log(r.surface_grnd), "f": float(r.type.startswith("D"))} for r in sales]
    constants, (surface, flat) = plain_fit(rows, ["m", "year"], "p", ["s", "f"])
    found = valuation.hedonic_price_change(spark, medium).collect()
    both = {m for m, year in constants if (m, 2015) in constants and (m, 2023) in constants}
    assert {r.mun_reel for r in found} == both and both
    for r in found:
        assert r.surface_effect == pytest.approx(surface, abs=1e-9) and r.flat_effect == pytest.approx(flat, abs=1e-9)
        assert r.ratio == pytest.approx(math.exp(constants[r.mun_reel, 2023] - constants[r.mun_reel, 2015]))
        assert r.n_2015 == sum(x["m"] == r.mun_reel and x["year"] == 2015 for x in rows)


def hedonic_rows(spark, rows):
    return spark.createDataFrame(rows, "mun_reel string, year int, price double, surface double, flat double")


def test_price_factor_moves_only_the_ratio(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.choice([2015, 2023]), rng.gauss(14, 1), rng.gauss(5, 1), float(rng.random() < 0.5)) for _ in range(200)]
    dearer = [(m, y, p + (math.log(3) if y == 2023 else 0), s, f) for m, y, p, s, f in rows]
    one, three = ({r.mun_reel: r for r in valuation.price_change(hedonic_rows(spark, x), 2015, 2023).collect()} for x in (rows, dearer))
    for name in "ab":
        assert three[name].ratio == pytest.approx(3 * one[name].ratio)
        assert three[name].surface_effect == pytest.approx(one[name].surface_effect)


@pytest.mark.parametrize("surface,flat", [(lambda i: 5.1, lambda i: i % 2), (lambda i: i * 0.37, lambda i: 0), (lambda i: 0.1 * (i % 2), lambda i: i % 2)])
def test_undetermined_effects_are_null(spark, surface, flat):
    rows = [("a", 2015 + 8 * (i % 4 > 1), 14.0 + i * 0.1, float(surface(i)), float(flat(i))) for i in range(40)]
    (r,) = valuation.price_change(hedonic_rows(spark, rows), 2015, 2023).collect()
    assert (r.n_2015, r.n_2023, r.surface_effect, r.flat_effect, r.ratio) == (20, 20, None, None, None)


def test_effect_beside_two_that_depend_on_each_other(spark):
    rows = [("g", 2.0 * i + (i % 3), float(i), float(i % 3), 2.0 * (i % 3)) for i in range(30)]
    fit = regression.group_effects(spark.createDataFrame(rows, "g string, y double, a double, b double, c double"), ["g"], "y", ["a", "b", "c"])
    assert fit.values["a"] == pytest.approx(2.0) and fit.values["b"] is None and fit.values["c"] is None


def plain_moran(cells):
    """(ix, iy) -> (z, neighbours, lag) of one year's {(ix, iy): value}."""
    mean, spread = statistics.fmean(cells.values()), statistics.pstdev(cells.values())
    z = {c: (v - mean) / spread if len(set(cells.values())) > 1 else None for c, v in cells.items()}
    out = {}
    for x, y in cells:
        near = [z[x + a, y + b] for a in (-1, 0, 1) for b in (-1, 0, 1) if (a or b) and (x + a, y + b) in cells]
        out[x, y] = z[x, y], len(near), statistics.fmean(near) if near and None not in near else None
    return out


def check_moran(rows, cells):
    for year, own in cells.items():
        plain = plain_moran(own)
        found = [r for r in rows if r.year == year]
        assert {(r.ix, r.iy) for r in found} == set(plain)
        for r in found:
            z, n, lag = plain[r.ix, r.iy]
            assert r.n_neighbors == n and r.z == (z if z is None else pytest.approx(z)) and r.lag == (lag if lag is None else pytest.approx(lag, abs=1e-9))
            assert r.local_i == (None if lag is None else pytest.approx(z * lag, abs=1e-9))
            assert r.cluster == (None if lag is None else "LH"[r.z >= 0] + "LH"[r.lag >= 0])


def test_local_moran(spark):
    rng = random.Random(2)
    cells = {1: {(rng.randint(0, 9), rng.randint(0, 9)): rng.uniform(1, 9) for _ in range(60)} | {(50, 50): 3.0},
             2: {(x, 0): 0.1 for x in range(7)}, 3: {(1, 1): 5.0}}
    table = spark.createDataFrame([(y, *c, v) for y, own in cells.items() for c, v in own.items()], "year int, ix long, iy long, v double")
    check_moran(grids.local_moran(table, "v", ["year"]).collect(), cells)


def test_price_clusters(spark, medium):
    cells = defaultdict(dict)
    for r in maps.regular_grid_maps(spark, medium).where("cell_size = 2000 and metric = 'price_m2' and nb_offers >= 3").collect():
        cells[r.year][r.ix, r.iy] = r.value
    check_moran(valuation.price_clusters(spark, medium).collect(), cells)


def test_recovered_sales(spark):
    # Two squares of 1 km carry the same letters; the names are made up for the test.
    def square(zone, name, x):
        ring = [(x, 0.0), (x + 1000, 0.0), (x + 1000, 1000.0), (x, 1000.0), (x, 0.0)]
        return zone, name, [[ring]]

    zones = spark.createDataFrame([square("1", "VILLA A MORA", 0.0), square("2", "VILLA-A-MORA", 3000.0), square("3", "...", 0.0)],
                                  "zone_id string, name string, polygons array<array<array<struct<x:double,y:double>>>>")
    offers = [("VILLA A. MORA ", 10.0), ("VILLA A. MORA ", 1400.0), ("VILLA A. MORA ", 2700.0), ("VILLA A. MORA ", 1501.0), ("VILLA A MORA", 10.0),
              ("VILLA-A-MORA", 10.0), ("OTHER", 10.0), ("--", 10.0), ("", 10.0)]
    table = spark.createDataFrame([("A", i, 2023, name, 1.0, x, 500.0) for i, (name, x) in enumerate(offers)],
                                  "source string, row_seq long, year int, municipio string, price double, x double, y double")
    found = {r.row_seq: (r.municipio, r.mun_reel) for r in valuation.recovered(table, zones).collect()}
    assert found == {0: ("VILLA A. MORA ", "VILLA A MORA"), 1: ("VILLA A. MORA ", "VILLA A MORA"), 2: ("VILLA A. MORA ", "VILLA-A-MORA")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovered_sales_are_new(spark, data_root, scale):
    found = valuation.recovered_sales(spark, f"{data_root}/{scale}")
    valid = cleaning.validated_sales(spark, f"{data_root}/{scale}")
    assert found.join(valid, ["source", "row_seq"], "left_semi").count() == 0
    assert found.where("municipio <> mun_reel").count() == found.count() > 0
