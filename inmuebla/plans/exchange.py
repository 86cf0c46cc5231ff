"""Exchange with GIS tools: boundary layers and validated sale points as shapefiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inmuebla.plans import cleaning as plans
from inmuebla.session import run_folder, write_through
from inmuebla.sources import shapefile, tables

#: Per boundary table: its layer, and the columns with a zone's id, name and surrounding place.
LAYERS = {"municipalities": ("MUN", "cvegeo", "nomgeo", None), "neighborhoods": ("COL", "col_id", "sett_name", "mun_name"), "tracts": ("TRACT", "cvegeo", None, None)}


def _text(name: str | None) -> Column:
    return F.col(name).cast("string") if name else F.lit(None).cast("string")


def shapefile_exchange(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write all boundary layers and validated sales under ``out`` (a new run folder by default), and read the layers back.

    Layers keep their columns and degrees; points are in projected metres, with a folder per source
    and mode. Returns one row per zone read.
    """
    out = out or run_folder(spark, "shapefiles")
    sales = write_through(plans.validated_sales(spark, data_dir).withColumn("mode", F.lit("Venta")), "sale-points")
    shapefile.write_shapefile(sales, f"{out}/validated_points", shapefile.PROJECTED, ("source", "mode"))
    zones = None
    for table, (layer, zone_id, name, parent) in LAYERS.items():
        path = shapefile.write_shapefile(tables.read_table(spark, data_dir, table), f"{out}/{table}")
        read = shapefile.read_shapefile(spark, path).select(
            F.lit(layer).alias("layer"), _text(zone_id).alias("zone_id"), _text(name).alias("name"), _text(parent).alias("parent_name"), "polygons")
        zones = read if zones is None else zones.unionByName(read)
    return zones
