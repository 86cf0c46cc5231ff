"""Shapefiles: exact round trips, the format's own layout, and odd shapes and names."""

import glob
import random
import struct

import pytest

from inmuebla.plans import cleaning, exchange
from inmuebla.sources import shapefile, tables

SCHEMA = "zone long, a_very_long_name string, a_very_long_other string, size double, open boolean, polygons array<array<array<struct<x:double,y:double>>>>"


def square(x, y, side, clockwise=False):
    x, y = float(x), float(y)
    ring = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return ring[::-1] if clockwise else ring


def plain(polygons):
    return polygons and [[[tuple(v) for v in ring] for ring in part] for part in polygons]


def test_odd_shapes_and_names(spark, scratch):
    # A hole that another part fills, an island in it, parts that touch, and shells stored the wrong way round.
    lake = [[square(0, 0, 9), square(1, 1, 7, True)], [square(1, 1, 7), square(2, 2, 5, True)], [square(9, 0, 2.0000000001)]]
    rows = [(1, "Ñandú ", None, 0.1, True, lake), (2, "", "x", -1.5e300, None, [[square(0.1, 1 / 3, 2, True), square(1, 1, 0.5)]]), (2, "é" * 200, "  a", None, False, None),
            (-2**63, "a" * 253 + "é", "b", float("nan"), True, []), (None, None, None, 2.0, False, [[square(5, 5, 1)]])]
    path = shapefile.write_shapefile(spark.createDataFrame(rows, SCHEMA), f"{scratch}/odd")
    read = shapefile.read_shapefile(spark, path, task_records=2)
    assert read.columns == ["zone", "a_very_lon", "a_very_lo2", "size", "open", "polygons"] and read.rdd.getNumPartitions() == 3
    found = [(*r[:5], plain(r.polygons)) for r in read.collect()]
    assert found == [(1, "Ñandú", None, 0.1, True, lake), (2, None, "x", -1.5e300, None, [[square(0.1, 1 / 3, 2, True)[::-1], square(1, 1, 0.5)[::-1]]]),
                     (2, "é" * 127, "  a", None, False, None), (-2**63, "a" * 253, "b", None, True, []), (None, None, None, 2.0, False, [[square(5, 5, 1)]])]


def test_holes_that_follow_other_shells():
    record, _ = shapefile.encode_polygon([[square(0, 0, 9)], [square(20, 0, 9), square(1, 1, 2, True)], [square(40, 0, 9), square(21, 1, 2, True)]])
    assert shapefile.decode_polygon(record) == [[square(0, 0, 9), square(1, 1, 2, True)], [square(20, 0, 9), square(21, 1, 2, True)], [square(40, 0, 9)]]


def test_layout_of_files(spark, scratch):
    path = shapefile.write_shapefile(spark.createDataFrame([("é", [[square(1, 2, 3)]])], "name string, polygons array<array<array<struct<x:double,y:double>>>>"), f"{scratch}/one")
    (stem,) = (f[:-4] for f in glob.glob(f"{path}/*.shp"))
    data = {ending: open(f"{stem}.{ending}", "rb").read() for ending in ("shp", "shx", "dbf", "prj", "cpg")}
    assert struct.unpack(">i", data["shp"][:4]) == (9994,) and struct.unpack("<2i4d", data["shp"][28:68]) == (1000, 5, 1, 2, 4, 5)
    assert all(struct.unpack(">i", data[e][24:28])[0] * 2 == len(data[e]) for e in ("shp", "shx"))
    assert struct.unpack(">2i", data["shx"][100:]) == (50, (len(data["shp"]) - 108) // 2)
    # The shell runs clockwise in the file, from the same vertex.
    assert struct.unpack("<4d", data["shp"][-80:-48]) == (1, 2, 1, 5)
    assert data["dbf"].endswith(b"\r \xc3\xa9\x1a") and data["cpg"] == b"UTF-8" and data["prj"].startswith(b"GEOGCS")
    assert len(glob.glob(f"{path}/*")) == 5


def test_large_tables_make_several_files(spark, scratch, monkeypatch):
    rng = random.Random(1)
    points = [(i, rng.choice("ab"), rng.random(), rng.random()) for i in range(3000)]
    monkeypatch.setattr(shapefile, "FILE_BYTES", 20_000)
    table = spark.createDataFrame(points, "i long, kind string, x double, y double")
    path = shapefile.write_shapefile(table, f"{scratch}/points", shapefile.PROJECTED, ["kind"])
    assert len(glob.glob(f"{path}/kind=a/*.shp")) > 1 < len(glob.glob(f"{path}/kind=b/*.shp"))
    for kind in "ab":
        assert sorted(map(tuple, shapefile.read_shapefile(spark, f"{path}/kind={kind}").collect())) == [(i, x, y) for i, k, x, y in points if k == kind]


def test_empty_table(spark, scratch):
    path = shapefile.write_shapefile(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert shapefile.read_shapefile(spark, path).count() == 0


def test_unknown_column_type(spark, scratch):
    with pytest.raises(Exception, match="shapefiles hold text"):
        shapefile.write_shapefile(spark.createDataFrame([([1], 0.0, 0.0)], "list array<int>, x double, y double"), f"{scratch}/bad")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exchange_keeps_every_zone(spark, data_root, scale, scratch):
    folder = f"{data_root}/{scale}"
    found = {(r.layer, r.zone_id): r for r in exchange.shapefile_exchange(spark, folder, scratch).collect()}
    total = 0
    for table, (layer, zone_id, name, parent) in exchange.LAYERS.items():
        for r in tables.read_table(spark, folder, table).collect():
            own, total = found[layer, str(r[zone_id])], total + 1
            assert own.name == (r[name].rstrip(" ") if name else None) and own.parent_name == (r[parent].rstrip(" ") if parent else None)
            for part, stored in zip(plain(own.polygons), plain(r.polygons), strict=True):
                for at, (ring, before) in enumerate(zip(part, stored, strict=True)):
                    assert ring in (before, before[::-1]) and (shapefile._turn(ring) > 0) == (at == 0)
    assert total == len(found)
    sales = cleaning.validated_sales(spark, folder)
    points = shapefile.read_shapefile(spark, f"{scratch}/validated_points")
    assert sorted((r.row_seq, r.x, r.y) for r in points.collect()) == sorted((r.row_seq, r.x, r.y) for r in sales.collect())
