"""The scheduled rebuild: every stage from stored pages and extracts to maps and exports.

Stages hand over through written tables in one run folder, so each stage reads a short plan
from storage instead of recomputing its inputs. Sale offers are cleaned once; the validated points
feed every grid, zone map and export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmuebla.operators import cleaning, extract as X, grids, harmonize
from inmuebla.plans import cleaning as plans
from inmuebla.plans import crawl, maps, reports
from inmuebla.session import run_folder
from inmuebla.sources import sinks, tables


def end_to_end_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rebuild all outputs under ``out`` (a new run folder by default).

    Returns one row per written output with its path and row count.
    """
    out = out or run_folder(spark, "refresh")
    written: list[tuple[str, str]] = []

    def save(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = sinks.write_parquet(df, f"{out}/{name}", partition_by)
        written.append((name, path))
        return spark.read.parquet(path)

    save("search_urls_a", crawl.search_urls_layout_a(spark, data_dir))
    save("search_urls_b", crawl.search_urls_layout_b(spark, data_dir))
    save("offer_links", crawl.discover_offer_links(spark, data_dir), ("source",))
    save("pending_offer_urls", crawl.resume_offer_collection(spark, data_dir))
    save("extracted_offers", crawl.all_offers(spark, data_dir), ("source",))
    sites = save("harmonized_listings", plans.harmonized_sites(spark, data_dir), ("source",))
    legacy = save("harmonized_legacy", plans.harmonized_legacy(spark, data_dir))
    zones = save("zones", plans.zone_layers(spark, data_dir), ("layer",))
    listings = sites.unionByName(legacy.select(*sites.columns))
    mun = zones.where(F.col("layer") == "MUN")

    steps = save("cleaning_steps", cleaning.cleaning_steps(listings, mun, cleaning.SALES))
    save("rejected_offers", steps.where(F.col("step").isNotNull()).select("source", "row_seq", "step", "reason"))
    save("attrition_report", plans.attrition_from_steps(steps))
    save("validation_report", plans.validation_from_steps(steps))
    sales = save("validated_sales", steps.where(F.col("step").isNull()).select(*plans.SALE_COLUMNS)
                 .withColumn("mode", F.lit("Venta")), ("source", "mode"))
    offers = cleaning.digest_descriptions(listings.select(*plans.CLEANING_INPUT))
    rentals = cleaning.clean_validate(offers, mun, cleaning.RENTALS).select(
        "source", "row_seq", "year", "type", "price", "surface_grnd", "x", "y", "municipio", "mun_reel")
    save("validated_rentals", rentals.withColumn("mode", F.lit("Renta")), ("source", "mode"))
    points_csv = sinks.write_csv(sales.select("source", "mode", "row_seq", "id_offer", "type", "price", "surface_grnd",
                                              "municipio", "colonia", F.col("x").alias("X"), F.col("y").alias("Y")),
                                 f"{out}/validated_points_csv", ("source", "mode"))
    written.append(("validated_points_csv", points_csv))
    cleaned = steps.where(F.col("step").isNull() | (F.col("step") > 10))
    save("validated_neighborhood_points",
         reports.near_declared_neighborhoods(cleaned, zones.where(F.col("layer") == "COL"))
         .withColumn("mode", F.lit("Venta")), ("source", "mode"))

    frame = grids.grid_frame(mun)
    regular = maps.regular_cells(sales, frame, (2000, 1000))
    save("regular_grid_maps", maps._classed_long(regular, ["year", "cell_size", "ix", "iy"], ["year", "cell_size"])
         .drop("breaks"), ("year", "cell_size", "metric"))
    adaptive = grids.adaptive_cells(sales, frame, ["year"])
    save("adaptive_grid_maps", maps._classed_long(adaptive, ["year", "cell_size", "ix", "iy"], ["year"])
         .drop("breaks"), ("year", "metric"))
    save("adaptive_grid_maps_by_type", maps.adaptive_grid_by_type(sales, frame), ("year", "type", "metric"))
    save("house_price_m2_grid", maps.house_grid(sales, frame))
    for layer, nb_min in (("MUN", 50), ("TRACT", 5), ("COL", 5)):
        stats = maps.zone_stats(sales, zones.where(F.col("layer") == layer), nb_min)
        save(f"zone_maps_{layer.lower()}", maps.classify.with_classes(stats, ["year"], "price_m2", "price_m2")
             .drop("breaks"))

    points = sinks.write_geojson_lines(sales, f"{out}/points_geojson", sinks.point_geometry(F.col("lng"), F.col("lat")),
                                       ["source", "row_seq", "year", "type"])
    written.append(("points_geojson", points))
    shapes = tables.read_table(spark, data_dir, "municipalities").select(F.col("cvegeo").alias("zone_id"), "polygons")
    mun_map = spark.read.parquet(f"{out}/zone_maps_mun").join(shapes, "zone_id")
    choro = sinks.write_geojson_lines(mun_map, f"{out}/municipality_map_geojson",
                                      sinks.multipolygon_geometry(F.col("polygons")),
                                      ["year", "zone_id", "name", "nb_offers", "price_m2", "class_id"])
    written.append(("municipality_map_geojson", choro))

    def rows(name: str, path: str) -> int:
        if name.endswith("geojson"):
            return spark.read.text(path).count()
        if name.endswith("csv"):
            return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()
        return spark.read.parquet(path).count()

    counts = [(name, path, rows(name, path)) for name, path in written]
    return spark.createDataFrame(counts, "output string, path string, rows bigint")


def collected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offers of all stored pages as raw listing rows; ``row_seq`` is the page's number."""
    pages = crawl.pages(spark, data_dir)
    no_mode = F.lit(None).cast("string").alias("mode")
    sites = [X.latest_offers(pages, s).select("*", no_mode) for s in ("A", "B")]
    sites.append(X.latest_offers(pages, "C").drop("estado").join(crawl.search_of_offers(spark, data_dir), "url", "left"))
    rows = None
    for source, offers in zip("ABC", sites):
        site = offers.withColumns({"source": F.lit(source), "row_seq": F.col("page_id")}).select(
            *[F.col(f.name).cast(f.dataType) for f in tables.RAW_LISTINGS])
        rows = site if rows is None else rows.unionByName(site)
    return rows


def validated_sales_from_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Carry offers from stored pages to validated sale points, with every stage written under ``out``."""
    out = out or run_folder(spark, "collected_sales")

    def stage(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        return spark.read.parquet(sinks.write_parquet(df, f"{out}/{name}", partition_by))

    raw = stage("raw_listings", collected_listings(spark, data_dir))
    listings = stage("harmonized_listings", harmonize.harmonize_listings(raw))
    sales = cleaning.clean_validate(listings, plans.municipality_layer(spark, data_dir), cleaning.SALES)
    points = sales.select("source", "row_seq", "url", "type", "price", "surface_grnd", "x", "y", "mun_reel",
                          F.lit("Venta").alias("mode"))
    return stage("validated_points", points, ("source", "mode")).select(
        "source", "row_seq", "url", "type", "price", "surface_grnd", "x", "y", "mun_reel")
