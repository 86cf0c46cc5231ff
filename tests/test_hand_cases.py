"""Hand-worked cases for thresholds, null paths and geometry. All listing rows, names and shapes
here are made up for the test."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmuebla.functions import geo
from inmuebla.operators import classify, cleaning, grids, harmonize, ranking, zones
from inmuebla.sources.tables import RAW_LISTINGS


def raw_rows(spark, rows):
    """Raw listing rows from dicts; missing columns are null."""
    names = RAW_LISTINGS.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, RAW_LISTINGS)


def test_room_counts_repair_and_parse(spark):
    df = raw_rows(spark, [
        {"row_seq": 1, "source": "A", "nb_room": "2 baños", "nb_bathroom": None},
        {"row_seq": 2, "source": "A", "nb_room": "3 privados", "nb_bathroom": "1 baño"},
        {"row_seq": 3, "source": "A", "nb_room": "2-4 recámaras", "nb_bathroom": "1.5 baños"},
        {"row_seq": 4, "source": "B", "nb_room": "3", "nb_bathroom": "2"},
    ])
    got = {r.row_seq: (r.nb_room, r.nb_bathroom) for r in harmonize.harmonize_listings(df).collect()}
    assert got == {1: (None, 2.0), 2: (None, 1.0), 3: (None, 1.5), 4: (3.0, 2.0)}


def test_modes_types_and_accents(spark):
    df = raw_rows(spark, [
        {"row_seq": 1, "source": "A", "type": "Casa en Venta", "municipio": "Tecámac"},
        {"row_seq": 2, "source": "A", "type": "Local en Renta", "municipio": "Peñón"},
        {"row_seq": 3, "source": "A", "type": "Terreno", "municipio": "ÁLVARO"},
        {"row_seq": 4, "source": "B", "type": "Casa"},
        {"row_seq": 5, "source": "C", "type": "CASA", "mode": "RENTA", "surface_good": 80.0, "desc_good": ""},
        {"row_seq": 6, "source": "C", "type": "OFICINA", "mode": "VENTA"},
        {"row_seq": 6, "source": "C", "type": "OFICINA", "mode": "VENTA"},
    ])
    got = {r.row_seq: r for r in harmonize.harmonize_listings(df).collect()}
    assert len(got) == 6
    assert (got[1].mode, got[1].municipio) == ("Venta", "Tecamac")
    assert (got[2].mode, got[2].municipio) == ("Renta", "Penon")
    assert got[3].mode is None and got[3].municipio == "ALVARO"
    assert got[4].mode == "Venta"
    assert (got[5].type, got[5].mode, got[5].surface_grnd, got[5].desc_good) == ("Casa en Venta", "Renta", 80.0, None)
    assert got[6].type == "OFICINA"


def test_legacy_projection(spark, scratch):
    rows = [("k1", "Calle 1", "Casa en venta", "2450000,00", "P", "0,00", "120,5", "3", "2,5", "19,432611", "-99,1", "Col", "TECÁMAC", "EDO", None),
            ("k2", None, "casa", "abc", "D", "80", None, None, None, "0", None, None, None, None, None),
            ("k1", None, "Departamento", None, None, None, None, None, None, None, None, None, None, None, None)]
    from inmuebla.sources.tables import LEGACY_LISTINGS
    spark.createDataFrame(rows, LEGACY_LISTINGS).coalesce(1).write.parquet(f"{scratch}/legacy_listings.parquet")
    from inmuebla.sources import tables
    out = {r.row_seq: r for r in harmonize.harmonize_legacy(tables.read_legacy_listings(spark, scratch)).collect()}
    assert sorted(out) == [1, 2, 3]
    a, b, c = out[1], out[2], out[3]
    assert (a.price, a.currency, a.surface_grnd, a.surface_good, a.lat, a.type, a.municipio) == (
        2450000.0, "$", None, 120.5, 19.432611, "Casa en Venta", "TECAMAC")
    assert (b.price, b.currency, b.type, b.lat, b.surface_grnd) == (None, "U$S", None, 0.0, 80.0)
    assert (c.currency, c.type, c.desc_good, c.mode) == (None, "Departamento en Venta", "k1", "Venta")


def _clean_input(spark, rows):
    base = {"source": "A", "mode": "Venta", "type": "Casa en Venta", "currency": "$", "price": 2e6,
            "surface_grnd": 80.0, "surface_good": 70.0, "lat": 19.4, "lng": -99.1, "municipio": "X", "colonia": "C"}
    full = []
    for i, r in enumerate(rows):
        d = dict(base, row_seq=i + 1, id_offer=str(i + 1), desc_good=f"d{i}")
        d.update(r)
        full.append(d)
    df = raw_rows(spark, full)
    return df.withColumn("nb_room", F.lit(None).cast("double")).withColumn("nb_bathroom", F.lit(None).cast("double"))


def test_surface_price_and_required_filters(spark):
    df = _clean_input(spark, [
        {"surface_grnd": 80.0, "surface_good": None},
        {"surface_grnd": 80.0, "surface_good": 1.0},
        {"surface_grnd": None, "surface_good": 80.0},
        {"price": 10000.0, "currency": "U$S"},
        {"price": 100000.0},
        {"price": 99999.0},
        {"lat": 18.9},
        {"lat": None, "lng": -99.1},
        {"surface_grnd": 1e8},
        {"mode": None},
    ])
    out = {r.row_seq: r.price for r in cleaning.clean_listings(df).collect()}
    assert sorted(out) == [1, 4, 5]
    assert out[4] == pytest.approx(191425.0)


def test_dedup_before_box_filter(spark):
    # The first copy of an id has lat 0: it wins the dedup and then fails the box, so both go.
    df = _clean_input(spark, [{"id_offer": "7", "lat": 0.0}, {"id_offer": "7"}, {"id_offer": None}, {"id_offer": None}])
    out = sorted(r.row_seq for r in cleaning.clean_listings(df).collect())
    assert out == [3]


def test_place_names(spark):
    df = _clean_input(spark, [{"colonia": "Ampliación Nápoles"}, {"colonia": "Del Valle Norte II"}, {"municipio": None}])
    out = {r.row_seq: (r.municipio, r.colonia) for r in cleaning.clean_listings(
        df, cleaning.CleaningRules(colonia_recodes=(("DEL VALLE NORTE", "DEL VALLE"),))).collect()}
    assert out == {1: ("X", "AMPL NAPOLES"), 2: ("X", "DEL VALLE")}


def test_projection_known_points(spark):
    df = spark.createDataFrame([(12.0, -102.0), (19.4326, -99.1332)], "lat double, lng double")
    x, y = geo.project_xy(F.col("lng"), F.col("lat"))
    got = df.select(x.alias("x"), y.alias("y")).collect()
    assert got[0].x == pytest.approx(2500000.0, abs=1e-6) and got[0].y == pytest.approx(0.0, abs=1e-6)
    assert got[1].x == pytest.approx(2800163.326, abs=0.01) and got[1].y == pytest.approx(829057.519, abs=0.01)


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def metric_zones(spark):
    """A 4 km square with a 2 km hole, and an enclave filling the hole (metres, unprojected)."""
    poly = T.ArrayType(T.ArrayType(T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()),
                                                              T.StructField("y", T.DoubleType())]))))
    holed = [[square(0, 0, 4000, 4000), list(reversed(square(1000, 1000, 3000, 3000)))]]
    enclave = [[square(1000, 1000, 3000, 3000)]]
    z = spark.createDataFrame([("outer", holed), ("inner", enclave)], T.StructType([
        T.StructField("zone_id", T.StringType()), T.StructField("polygons", poly)]))
    xmin, ymin, xmax, ymax = geo.polygon_bounds(F.col("polygons"))
    return z.select("zone_id", F.col("zone_id").alias("name"), geo.polygon_area(F.col("polygons")).alias("area_m2"),
                    xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax"), "polygons")


def test_area_with_hole(spark):
    got = {r.zone_id: r.area_m2 for r in metric_zones(spark).collect()}
    assert got == {"outer": pytest.approx(12_000_000.0), "inner": pytest.approx(4_000_000.0)}


def test_points_in_zones_holes_and_edges(spark):
    pts = spark.createDataFrame([(1, 500.0, 500.0), (2, 2000.0, 2000.0), (3, 4000.0, 2000.0), (4, 1000.0, 2000.0),
                                 (5, 5000.0, 5000.0)], "id int, x double, y double")
    got = sorted((r.id, r.zone_id) for r in zones.points_in_zones(pts, metric_zones(spark), tile=700.0).collect())
    assert got == [(1, "outer"), (2, "inner"), (3, "outer"), (4, "inner"), (4, "outer")]
    left = zones.points_in_zones(pts, metric_zones(spark), tile=700.0, how="left")
    assert left.where("id = 5").collect()[0].zone_id is None


def test_tolerance_check(spark):
    named = zones.zones_by_name(metric_zones(spark).where("zone_id = 'outer'"), ["name"])
    pts = spark.createDataFrame([(1, 4500.0, 2000.0, "outer"), (2, 4501.0, 2000.0, "outer"), (3, 4300.0, 4400.0, "outer"),
                                 (4, 4400.0, 4400.0, "outer"), (5, 2000.0, 2000.0, "outer"), (6, 0.0, 0.0, "none")],
                                "id int, x double, y double, m string")
    got = {r.id: r.dist_ok for r in zones.near_declared(pts, named, [("m", "name")], 500.0, "left").collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: None}


def _points(spark, coords):
    rows = [(i, "Casa en Venta", 1e6, 100.0, float(x), float(y)) for i, (x, y) in enumerate(coords)]
    return spark.createDataFrame(rows, "row_seq int, type string, price double, surface_grnd double, x double, y double")


def test_adaptive_grid_split_rule(spark):
    frame = spark.createDataFrame([(0.0, 0.0, 4000.0, 4000.0)], "x0 double, y0 double, x1 double, y1 double")
    nineteen = grids.adaptive_sums(_points(spark, [(100, 100)] * 19), frame).collect()
    assert [(r.cell_size, r.ix, r.iy, r.nb_offers) for r in nineteen] == [(2000, 0, 0, 19)]
    twenty = grids.adaptive_sums(_points(spark, [(100, 100)] * 20), frame).collect()
    assert [(r.cell_size, r.ix, r.iy, r.nb_offers) for r in twenty] == [(500, 0, 0, 20)]
    mixed = grids.adaptive_sums(_points(spark, [(100, 100)] * 20 + [(1900, 1900)]), frame).collect()
    assert sorted((r.cell_size, r.ix, r.iy, r.nb_offers) for r in mixed) == [(500, 0, 0, 20), (1000, 1, 1, 1)]


def test_market_metrics_ratio_of_means(spark):
    frame = spark.createDataFrame([(0.0, 0.0, 4000.0, 4000.0)], "x0 double, y0 double, x1 double, y1 double")
    pts = spark.createDataFrame([(1, "Casa en Venta", 1e6, 50.0, 10.0, 10.0), (2, "Terreno en Venta", 2e6, 200.0, 20.0, 20.0)],
                                "row_seq int, type string, price double, surface_grnd double, x double, y double")
    r = grids.regular_cells(pts, frame, 500).collect()[0]
    assert (r.nb_offers, r.price_m2, r.offers_km2, r.part_cas, r.part_ter) == (2, 12000.0, 8.0, 0.5, 0.5)


def test_exact_quantiles_and_summary(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 10)] + [("h", 5.0)], "g string, v double")
    q = {r.g: r for r in ranking.quantile_columns(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75,
                                                                   "d1": 0.1, "d9": 0.9}).collect()}
    assert (q["g"].q1, q["g"].med, q["g"].q3) == (2.0, 3.0, 4.0)
    assert q["g"].d1 == pytest.approx(1.4) and q["g"].d9 == pytest.approx(7.6)
    assert q["h"].med == 5.0


def test_positions_are_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 1000).alias("v"))
    pos = ranking.with_positions(df, ["v"], ["g"], pos_col="p", total_col="n")
    bad = pos.groupBy("g").agg(F.min("p").alias("lo"), F.max("p").alias("hi"), F.count("*").alias("c"),
                               F.countDistinct("p").alias("d"), F.first("n").alias("n"))
    for r in bad.collect():
        assert (r.lo, r.hi, r.d, r.n) == (1, r.c, r.c, r.c)


def test_classes_with_tied_breaks(spark):
    df = spark.createDataFrame([(float(v),) for v in (100, 250, 350, 400, 440, 600, 700)], "avg_price double")
    out = classify.with_classes(df, [], "avg_price", "avg_price").orderBy("avg_price").collect()
    assert out[0].breaks == [200.0, 400.0, 400.0, 400.0, 600.0]
    assert [r.class_id for r in out] == [1, 2, 2, 5, 5, 6, 6]


def test_class_labels(spark):
    df = spark.createDataFrame([(1, [12300.0, 15000.0, 17000.0, 20000.0, 25000.0], False),
                                (3, [12300.0, 15000.0, 17000.0, 20000.0, 25000.0], False),
                                (6, [12300.0, 15000.0, 17000.0, 20000.0, 25000.0], False),
                                (2, [12300.0, 15000.0, 17000.0, 20000.0, 25000.0], True)],
                               "k int, b array<double>, m boolean")
    got = [r[0] for r in df.select(classify.class_label(F.col("k"), F.col("b"), "price_m2", masked=F.col("m"))).collect()]
    assert got == ["1. Moins de 12300 $/m²", "3. Entre 15000 et 17000 $/m²", "6. Plus de 25000 $/m²",
                   "0. Pas assez de valeurs"]


def test_unknown_metric_raises():
    with pytest.raises(ValueError):
        classify.round_break(F.lit(1.0), "price")


def test_projection_round_trip_is_finite(spark):
    df = spark.range(0, 50).select((F.lit(18.9) + F.col("id") * 0.02).alias("lat"), F.lit(-99.0).alias("lng"))
    x, y = geo.project_xy(F.col("lng"), F.col("lat"))
    ys = [r.y for r in df.select(y.alias("y")).orderBy("y").collect()]
    assert all(math.isfinite(v) for v in ys) and ys == sorted(ys)


def test_file_positions_across_files(spark, scratch):
    spark.range(0, 300).repartition(3).write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t").select("id", "_metadata.file_path", "_metadata.row_index")
    got = ranking.with_file_positions(df, "pos", n_files=len(df.inputFiles())).collect()
    order = sorted(got, key=lambda r: (r.file_path, r.row_index))
    assert [r.pos for r in order] == list(range(1, 301))
    unknown = ranking.with_file_positions(df, "pos").collect()
    assert sorted(r.pos for r in unknown) == list(range(1, 301))


def test_positions_spread_a_repeated_value(spark):
    # One group where every row has the same value: positions stay dense and the ranged
    # partitions still share the rows.
    df = spark.range(0, 4000).select(F.lit("g").alias("g"), F.lit(1.0).alias("v"))
    pos = ranking.with_positions(df, ["v"], ["g"], pos_col="p", num_partitions=8)
    assert sorted(r.p for r in pos.collect()) == list(range(1, 4001))
    sizes = pos.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1


def test_summary_of_hand_values(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 10)] + [(None,)], "v double")
    r = ranking.summarize(df, "v").collect()[0]
    assert (r.n, r.mean, r.var, r.max, r.min, r.q1, r.median, r.q3) == (5, 4.0, 12.5, 10.0, 1.0, 2.0, 3.0, 4.0)
    assert r.d1 == pytest.approx(1.4) and r.d9 == pytest.approx(7.6) and r.iqr == 2.0 and r.idr == pytest.approx(6.2)


def test_keep_false_flags_far_points(spark):
    df = _clean_input(spark, [{"lat": 19.4, "lng": -99.1}, {"lat": 19.9, "lng": -98.5}, {"municipio": "NOWHERE"}])
    cleaned = cleaning.clean_listings(df)
    mun = spark.createDataFrame([("X", [[[{"x": float(x), "y": float(y)} for x, y in
                                          ((-99.2, 19.3), (-99.0, 19.3), (-99.0, 19.5), (-99.2, 19.5), (-99.2, 19.3))]]])],
                                "name string, polygons array<array<array<struct<x:double,y:double>>>>")
    mun = zones.prepare_municipalities(mun.withColumnRenamed("name", "nomgeo").withColumn("cvegeo", F.lit("1")))
    got = {r.row_seq: (r.test_sit, r.mun_reel) for r in cleaning.validate_municipality(cleaned, mun, keep_false=True).collect()}
    assert got == {1: (True, "X"), 2: (False, None)}
    assert [r.row_seq for r in cleaning.validate_municipality(cleaned, mun).collect()] == [1]


def test_gradient_stops_hand_values(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 3, 3, 5, 11)] + [(None,)], "v double")
    got = [(r.k, r.midpoint, r.stop) for r in classify.gradient_stops(df, "v").orderBy("k").collect()]
    assert got[0] == (1, 2.0, 0.0) and got[2] == (3, 8.0, 1.0)
    assert got[1][:2] == (2, 4.0) and got[1][2] == pytest.approx(1 / 3)


def test_zone_stats_keep_empty_zones(spark):
    from inmuebla.plans import maps

    z = metric_zones(spark)
    pts = spark.createDataFrame([(2023, "Casa en Venta", 1e6, 100.0, 500.0, 500.0)],
                                "year int, type string, price double, surface_grnd double, x double, y double")
    got = {r.zone_id: r.nb_offers for r in maps.zone_stats(pts, z, 0).collect()}
    assert got == {"outer": 1, "inner": 0}
    assert {r.zone_id for r in maps.zone_stats(pts, z, 1).collect()} == {"outer"}


def test_broadcast_check_bounds_rows_and_edges(spark):
    z = zones.with_edges(metric_zones(spark))
    plan_small = zones.broadcast_if_small(z)._jdf.queryExecution().logical().toString()
    plan_rows = zones.broadcast_if_small(z, max_rows=1)._jdf.queryExecution().logical().toString()
    plan_edges = zones.broadcast_if_small(z, max_edges=3)._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan_small.lower()
    assert "broadcast" not in plan_rows.lower() and "broadcast" not in plan_edges.lower()
