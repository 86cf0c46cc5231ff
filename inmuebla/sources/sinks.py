"""Writers for job outputs: partitioned Parquet, CSV in the collectors' dialect, GeoJSON lines.

All writes overwrite their target; partitioned writes use dynamic partition overwrite, so
rewriting one source or mode leaves the others in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Overwrite a Parquet table (only the written partitions when ``partition_by`` is given)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Overwrite a CSV table with a header, quoted multi-line text and ``NA`` for nulls."""
    w = (df.write.mode("overwrite").option("header", True).option("nullValue", "NA")
         .option("escape", '"').option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.csv(path)
    return path


def point_geometry(lng: Column, lat: Column) -> Column:
    return F.struct(F.lit("Point").alias("type"), F.array(lng, lat).alias("coordinates"))


def multipolygon_geometry(polygons: Column) -> Column:
    coords = F.transform(polygons, lambda part: F.transform(
        part, lambda ring: F.transform(ring, lambda v: F.array(v["x"], v["y"]))))
    return F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates"))


def geojson_lines(df: DataFrame, geometry: Column, properties: Sequence[str]) -> DataFrame:
    """One GeoJSON Feature per row, as a JSON text column ``value``."""
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                       F.struct(*properties).alias("properties"))
    return df.select(F.to_json(feature).alias("value"))


def write_geojson_lines(df: DataFrame, path: str, geometry: Column, properties: Sequence[str]) -> str:
    """Overwrite a folder of newline-delimited GeoJSON features, readable by GIS tools."""
    geojson_lines(df, geometry, properties).write.mode("overwrite").text(path)
    return path
