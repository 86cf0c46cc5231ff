"""Declared schemas and readers for the stored tables.

Every read names its schema, so a collector that adds or drops a column fails loudly instead
of shifting data, and Parquet scans prune to the columns each job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmuebla.functions.text import slug
from inmuebla.operators.ranking import with_positions
from inmuebla.session import table_path, write_through

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))

RAW_LISTINGS = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("id_offer", T.StringType()),
    T.StructField("adress", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("surface_grnd", T.DoubleType()),
    T.StructField("surface_good", T.DoubleType()),
    T.StructField("nb_room", T.StringType()),
    T.StructField("nb_bathroom", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("colonia", T.StringType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("desc_good", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("mode", T.StringType()),
])

LEGACY_COLUMNS = ["alfaclave", "calle", "tipoinmueb", "preciov", "monedav", "m2cons", "m2terr",
                  "recamaras", "banos", "lat", "lng", "colonia", "municipio", "estado", "lien"]
LEGACY_LISTINGS = T.StructType([T.StructField(c, T.StringType()) for c in LEGACY_COLUMNS])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

MUNICIPALITIES = T.StructType([
    T.StructField("cvegeo", T.StringType()),
    T.StructField("cve_ent", T.StringType()),
    T.StructField("cve_mun", T.StringType()),
    T.StructField("nomgeo", T.StringType()),
    T.StructField("polygons", POLYGONS),
])

NEIGHBORHOODS = T.StructType([
    T.StructField("col_id", T.LongType()),
    T.StructField("sett_name", T.StringType()),
    T.StructField("mun_name", T.StringType()),
    T.StructField("polygons", POLYGONS),
])

TRACTS = T.StructType([
    T.StructField("cvegeo", T.StringType()),
    T.StructField("polygons", POLYGONS),
])

GAZETTEER = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("estado", T.StringType()),
])

SCHEMAS = {
    "raw_listings": RAW_LISTINGS,
    "legacy_listings": LEGACY_LISTINGS,
    "listing_pages": LISTING_PAGES,
    "municipalities": MUNICIPALITIES,
    "neighborhoods": NEIGHBORHOODS,
    "tracts": TRACTS,
    "gazetteer": GAZETTEER,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def read_legacy_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2015 extract as text, with its stored position: (file, row index within the file)."""
    return (spark.read.schema(LEGACY_LISTINGS).parquet(table_path(data_dir, "legacy_listings"))
            .select("*", "_metadata.file_path", "_metadata.row_index"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


# ---------------------------------------------------------------------------------------------
# Text formats: collector CSV files, the 2015 extract, display-name gazetteers, GeoJSON zones
# ---------------------------------------------------------------------------------------------

# Timestamps keep their microseconds in CSV files.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_listings_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_LISTINGS) -> DataFrame:
    """Collector output as CSV: a header, quoted multi-line text, ``NA`` for nulls.

    The first column is the row number (``row_seq``); the rest follow ``schema``.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", "NA").option("timestampFormat", CSV_TIMESTAMP).csv(path))


def read_legacy_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 2015 extract as ``;``-separated text, every column a string, with its stored position.

    With ``multiLine`` each file is read whole by one task, so the generated id counts rows in
    file order; less the file's first id, it is the row index within the file. The rows are
    written once with their ids, since a task may read several files.
    """
    df = (spark.read.schema(LEGACY_LISTINGS).option("header", True).option("sep", ";").option("multiLine", True)
          .csv(path))
    rows = write_through(df.select("*", F.col("_metadata.file_path").alias("file_path"),
                                   F.monotonically_increasing_id().alias("_id")), "legacy_text")
    first = rows.groupBy("file_path").agg(F.min("_id").alias("_first"))
    return rows.join(first, "file_path").select(*df.columns, "file_path", (F.col("_id") - F.col("_first")).alias("row_index"))


def read_gazetteer_names(spark: SparkSession, path: str) -> DataFrame:
    """A display-name gazetteer (no header: municipality, state) as URL slugs with row numbers."""
    raw = (spark.read.schema("municipio string, estado string").option("header", False).option("multiLine", True)
           .csv(path).select("*", F.monotonically_increasing_id().alias("_id")))
    numbered = with_positions(raw, ["_id"], pos_col="row_seq")
    return numbered.select(F.col("row_seq").cast("bigint"), slug(F.col("municipio")).alias("municipio"),
                           slug(F.col("estado")).alias("estado"))


_GEOMETRY = T.StructType([T.StructField("type", T.StringType()),
                          T.StructField("coordinates", T.StringType())])


def read_zones_geojson(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """Zones from newline-delimited GeoJSON features: ``properties`` columns plus ``polygons``.

    Polygons become one-part multipolygons; coordinates become ``struct<x, y>`` vertices.
    """
    feature = T.StructType([T.StructField("geometry", _GEOMETRY), T.StructField("properties", properties)])
    parsed = spark.read.text(path).select(F.from_json("value", feature).alias("f"))
    coords = F.col("f.geometry.coordinates")
    multi = F.from_json(coords, T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))))
    single = F.from_json(coords, T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
    parts = F.when(F.col("f.geometry.type") == "Polygon", F.array(single)).otherwise(multi)
    polygons = F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))))
    return parsed.select("f.properties.*", polygons.cast(POLYGONS).alias("polygons"))
