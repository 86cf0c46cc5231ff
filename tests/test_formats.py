"""Readers and writers of the text formats, by exact round trips of the stored tables."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmuebla.operators import harmonize
from inmuebla.sources import sinks, tables


def test_listing_csv_round_trip(spark, small, scratch):
    raw = tables.read_raw_listings(spark, small)
    sinks.write_csv(raw, f"{scratch}/raw_csv")
    back = tables.read_listings_csv(spark, f"{scratch}/raw_csv")
    assert sorted(back.collect()) == sorted(raw.collect())


def test_legacy_csv_positions_and_values(spark, small, scratch):
    legacy = tables.read_legacy_listings(spark, small)
    text = legacy.drop("file_path", "row_index").coalesce(1)
    (text.write.option("header", True).option("sep", ";").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/legacy_csv"))
    from_csv = harmonize.harmonize_legacy(tables.read_legacy_csv(spark, f"{scratch}/legacy_csv"))
    from_parquet = harmonize.harmonize_legacy(legacy)
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())


def test_gazetteer_names(spark, scratch):
    # Display names made up for the test, one with a trailing space.
    rows = ["Villa Retalzón,Estado del Valle", "Gustavo A Madero ,Ciudad Capital", "San  Yoix,Estado del Valle"]
    with open(f"{scratch}/names.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(rows) + "\n")
    got = [(r.row_seq, r.municipio, r.estado) for r in tables.read_gazetteer_names(spark, f"{scratch}/names.csv")
           .orderBy("row_seq").collect()]
    assert got == [(1, "villa-retalzon", "estado-del-valle"), (2, "gustavo-a-madero", "ciudad-capital"),
                   (3, "san-yoix", "estado-del-valle")]


def test_zone_geojson_round_trip(spark, small, scratch):
    mun = tables.read_table(spark, small, "municipalities")
    sinks.write_geojson_lines(mun, f"{scratch}/mun", sinks.multipolygon_geometry(F.col("polygons")),
                              ["cvegeo", "nomgeo"])
    props = T.StructType([T.StructField("cvegeo", T.StringType()), T.StructField("nomgeo", T.StringType())])
    back = tables.read_zones_geojson(spark, f"{scratch}/mun", props)
    assert sorted(back.collect()) == sorted(mun.select("cvegeo", "nomgeo", "polygons").collect())
