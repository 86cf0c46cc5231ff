"""Boundary layers: name normalisation, projection, areas, and the spatial joins against them.

A prepared zone row is ``layer, zone_id, name, parent_name, area_m2, xmin, ymin, xmax, ymax,
polygons`` with vertices in metres. Joins use the nested edge arrays of
:mod:`inmuebla.functions.geo`; candidate zones come from an equi-join on square tiles, so no
point is ever compared with every zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inmuebla import config
from inmuebla.functions import geo
from inmuebla.functions.text import upper_folded

ZONE_COLUMNS = ["layer", "zone_id", "name", "parent_name", "area_m2", "xmin", "ymin", "xmax", "ymax", "polygons"]

# Dimension tables are broadcast to every task only up to this many rows and, for zone tables,
# this many polygon edges in total (about 32 bytes each).
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_EDGES = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_edges: int = BROADCAST_MAX_EDGES) -> DataFrame:
    """Broadcast ``df`` only after checking its size; larger tables join by shuffle.

    One job counts the rows and, when the table carries an edge column (``edges`` or
    ``_edges``), its edges.
    """
    probe = df.limit(max_rows + 1)
    edges = next((c for c in ("edges", "_edges") if c in df.columns), None)
    if edges:
        row = probe.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.size(F.flatten(F.col(edges)))).alias("e")).first()
        small = row["n"] <= max_rows and (row["e"] or 0) <= max_edges
    else:
        small = probe.count() <= max_rows
    return F.broadcast(df) if small else df


def _prepared(df: DataFrame, layer: str, zone_id, name, parent) -> DataFrame:
    poly = geo.project_polygons(F.col("polygons"))
    base = df.select(F.lit(layer).alias("layer"), zone_id.alias("zone_id"), name.alias("name"),
                     parent.alias("parent_name"), poly.alias("polygons"))
    xmin, ymin, xmax, ymax = geo.polygon_bounds(F.col("polygons"))
    return base.select("layer", "zone_id", "name", "parent_name",
                       geo.polygon_area(F.col("polygons")).alias("area_m2"),
                       xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax"),
                       "polygons")


def prepare_municipalities(muns: DataFrame) -> DataFrame:
    return _prepared(muns, "MUN", F.col("cvegeo"), upper_folded(F.col("nomgeo")), F.lit(None).cast("string"))


def prepare_neighborhoods(cols: DataFrame) -> DataFrame:
    return _prepared(cols, "COL", F.col("col_id").cast("string"), upper_folded(F.col("sett_name")),
                     upper_folded(F.col("mun_name")))


def prepare_tracts(tracts: DataFrame) -> DataFrame:
    none = F.lit(None).cast("string")
    return _prepared(tracts, "TRACT", F.col("cvegeo"), none, none)


def prepare_zone_layers(muns: DataFrame, cols: DataFrame, tracts: DataFrame) -> DataFrame:
    """The three layers in one table, names upper-cased and folded, vertices in metres."""
    return (prepare_municipalities(muns)
            .unionByName(prepare_neighborhoods(cols))
            .unionByName(prepare_tracts(tracts)))


def with_edges(zones: DataFrame) -> DataFrame:
    return zones.withColumn("edges", geo.part_edges(F.col("polygons")))


# ---------------------------------------------------------------------------------------------
# Declared-zone checks: points join zones on a name, then test a distance.
# ---------------------------------------------------------------------------------------------

def zones_by_name(zones: DataFrame, name_cols: list[str]) -> DataFrame:
    """One row per name (or name pair) with the parts of every zone carrying it, plus bounds."""
    z = with_edges(zones)
    return (z.groupBy(*name_cols)
            .agg(F.flatten(F.collect_list("edges")).alias("edges"),
                 F.min("xmin").alias("nxmin"), F.min("ymin").alias("nymin"),
                 F.max("xmax").alias("nxmax"), F.max("ymax").alias("nymax")))


def near_declared(points: DataFrame, named: DataFrame, on: list[tuple[str, str]],
                  tolerance: float = config.TOLERANCE_M, how: str = "inner") -> DataFrame:
    """Join points to the zones of their declared name and flag those within ``tolerance`` metres.

    ``on`` pairs point columns with zone-name columns. The name table is small (one row per
    distinct name of a boundary layer) and is broadcast after a size check. Adds ``dist_ok``
    (null when the name is unknown and ``how`` keeps such points).
    """
    z = named
    for p, n in on:
        z = z.withColumnRenamed(n, f"_z_{n}")
    z = broadcast_if_small(z)
    cond = None
    for p, n in on:
        c = points[p] == z[f"_z_{n}"]
        cond = c if cond is None else cond & c
    joined = points.join(z, cond, how)
    x, y = F.col("x"), F.col("y")
    in_box = ((x >= F.col("nxmin") - tolerance) & (x <= F.col("nxmax") + tolerance)
              & (y >= F.col("nymin") - tolerance) & (y <= F.col("nymax") + tolerance))
    ok = F.when(F.col("edges").isNull(), None).when(~in_box, False).otherwise(
        geo.distance_to_polygon(F.col("edges"), x, y) <= tolerance)
    return joined.withColumn("dist_ok", ok).drop("edges", "nxmin", "nymin", "nxmax", "nymax",
                                                 *[f"_z_{n}" for _, n in on])


# ---------------------------------------------------------------------------------------------
# Containment: points join zones through tiles.
# ---------------------------------------------------------------------------------------------

def tile_size(zones: DataFrame, tile: float | None = None) -> Column:
    """The tile side in metres for joining points to ``zones``, as a column.

    By default a tile is about as wide as a typical zone (the median bounding-box side, at
    least 100 m): a scalar subquery over the zone table, evaluated once inside the plan, so no
    value travels through the driver and no join is needed to attach it.
    """
    if tile is not None:
        return F.lit(float(tile))
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    return zones.agg(F.greatest(F.coalesce(F.percentile_approx(side, 0.5, 1000), F.lit(1000.0)),
                                F.lit(100.0)).alias("_tile")).scalar()


def zone_tiles(zones: DataFrame, t: Column, eps: float = config.TOUCH_EPS_M) -> DataFrame:
    """One row per (zone, tile of side ``t``) for the tiles its bounding box (grown by ``eps``) overlaps."""
    z = with_edges(zones)
    tx0 = F.floor((F.col("xmin") - eps) / t)
    tx1 = F.floor((F.col("xmax") + eps) / t)
    ty0 = F.floor((F.col("ymin") - eps) / t)
    ty1 = F.floor((F.col("ymax") + eps) / t)
    return (z.withColumn("tx", F.explode(F.sequence(tx0, tx1)))
            .withColumn("ty", F.explode(F.sequence(ty0, ty1))))


def points_in_zones(points: DataFrame, zones: DataFrame, tile: float | None = None,
                    eps: float = config.TOUCH_EPS_M, how: str = "inner") -> DataFrame:
    """Every (point, zone) pair where the zone contains the point or lies within ``eps`` of it.

    Points carry ``x``, ``y`` in metres. Each point falls in exactly one tile, so a pair is
    found once; the tile table is broadcast when its size allows, otherwise both sides shuffle
    on the tile key (adaptive execution splits a hot tile). With ``how='left'`` a point in no
    zone keeps one row with null ``zone_id`` and ``zone_name``; the geometric test sits in the
    join condition, so this is still a single equi-join.
    """
    size = tile_size(zones, tile)
    tiles = broadcast_if_small(
        zone_tiles(zones, size, eps).select(F.col("tx").alias("_tx"), F.col("ty").alias("_ty"),
                                            F.col("zone_id").alias("_zone_id"), F.col("name").alias("_zone_name"),
                                            F.col("xmin").alias("_xmin"), F.col("ymin").alias("_ymin"),
                                            F.col("xmax").alias("_xmax"), F.col("ymax").alias("_ymax"),
                                            F.col("edges").alias("_edges")))
    pts = (points.withColumn("_ptx", F.floor(F.col("x") / size))
           .withColumn("_pty", F.floor(F.col("y") / size)))
    x, y = pts["x"], pts["y"]
    hit = ((x >= F.col("_xmin") - eps) & (x <= F.col("_xmax") + eps)
           & (y >= F.col("_ymin") - eps) & (y <= F.col("_ymax") + eps)
           & geo.intersects(F.col("_edges"), x, y, eps))
    cond = (pts["_ptx"] == tiles["_tx"]) & (pts["_pty"] == tiles["_ty"]) & hit
    return (pts.join(tiles, cond, how)
            .drop("_ptx", "_pty", "_tx", "_ty", "_xmin", "_ymin", "_xmax", "_ymax", "_edges")
            .withColumnRenamed("_zone_id", "zone_id").withColumnRenamed("_zone_name", "zone_name"))
