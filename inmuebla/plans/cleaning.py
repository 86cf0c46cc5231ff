"""Jobs that harmonise, clean and validate listings, each a function of (spark, data folder).

They read the stored tables by name from ``data_dir`` and return a lazy DataFrame; callers
decide whether to write, count or feed it into a later job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmuebla.operators import cleaning, harmonize, zones
from inmuebla.session import cut_lineage
from inmuebla.sources import tables

SALE_COLUMNS = ["source", "row_seq", "year", "id_offer", "type", "price", "surface_grnd", "surface_good",
                "nb_room", "nb_bathroom", "lat", "lng", "x", "y", "colonia", "municipio", "mun_reel"]


def harmonized_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites A, B and C in the harmonised schema, one row per row_seq."""
    return harmonize.harmonize_listings(tables.read_raw_listings(spark, data_dir))


def harmonized_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2015 extract in the harmonised schema."""
    return harmonize.harmonize_legacy(tables.read_legacy_listings(spark, data_dir))


def all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """2023 sites and the 2015 extract together; (source, row_seq) is unique."""
    return harmonized_sites(spark, data_dir).unionByName(harmonized_legacy(spark, data_dir))


def municipality_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.prepare_municipalities(tables.read_table(spark, data_dir, "municipalities"))


def neighborhood_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.prepare_neighborhoods(tables.read_table(spark, data_dir, "neighborhoods"))


def tract_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.prepare_tracts(tables.read_table(spark, data_dir, "tracts"))


def zone_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three boundary layers, normalised and projected (one row per zone)."""
    return (municipality_layer(spark, data_dir).unionByName(neighborhood_layer(spark, data_dir))
            .unionByName(tract_layer(spark, data_dir)))


# Columns the cleaning and every job built on it read; the rest are pruned at the scan.
CLEANING_INPUT = ["source", "row_seq", "id_offer", "type", "price", "currency", "surface_grnd", "surface_good",
                  "nb_room", "nb_bathroom", "lat", "lng", "colonia", "municipio", "desc_good", "mode"]


def cleaning_input(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Both harmonised sources, pruned to the cleaning's columns.

    Repeated deliveries are not dropped here: they are identical rows with the same site id,
    so the first-per-id deduplication of the cleaning collapses them, and the row filters of
    the first steps sit directly on the scans.
    """
    sites = harmonize.harmonize_listings(tables.read_raw_listings(spark, data_dir), drop_repeats=False)
    cols = [*CLEANING_INPUT, *extra]
    return sites.select(*cols).unionByName(harmonized_legacy(spark, data_dir).select(*cols))


def cleaned(spark: SparkSession, data_dir: str, rules: cleaning.CleaningRules = cleaning.SALES) -> DataFrame:
    """Steps 1 to 10 of the cleaning over every source (before the location check)."""
    return cleaning.clean_listings(cleaning_input(spark, data_dir), rules)


def validated(spark: SparkSession, data_dir: str, rules: cleaning.CleaningRules = cleaning.SALES,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Steps 1 to 11: offers within the tolerance of their declared municipality.

    ``extra`` names further listing columns to carry (such as ``fetched_at``).
    """
    return cleaning.clean_validate(cleaning_input(spark, data_dir, extra), municipality_layer(spark, data_dir), rules)


def validated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated sale offers of every source and year with projected coordinates."""
    return validated(spark, data_dir, cleaning.SALES).select(*SALE_COLUMNS)


def validated_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated rental offers (monthly rents) with projected coordinates."""
    return validated(spark, data_dir, cleaning.RENTALS).select(
        "source", "row_seq", "year", "type", "price", "surface_grnd", "x", "y", "municipio", "mun_reel")


def cleaning_steps(spark: SparkSession, data_dir: str,
                   rules: cleaning.CleaningRules = cleaning.SALES) -> DataFrame:
    """Every harmonised row with the first step that removed it (null for survivors)."""
    listings = cut_lineage(all_listings(spark, data_dir).select(*CLEANING_INPUT))
    return cleaning.cleaning_steps(listings, municipality_layer(spark, data_dir), rules)


def rejected_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: removed sale offers with the first removing step and, for step 11, why."""
    return (cleaning_steps(spark, data_dir).where(F.col("step").isNotNull())
            .select("source", "row_seq", F.col("step").cast("int"), "reason"))


def attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows after the mode filter, after step 10 and after step 11, with percentages."""
    return attrition_from_steps(cleaning_steps(spark, data_dir))


def attrition_from_steps(s: DataFrame) -> DataFrame:
    """The attrition counts of a table of cleaning steps (see :func:`cleaning_steps`)."""
    agg = s.groupBy("source").agg(
        F.count_if(F.coalesce(F.col("step"), F.lit(99)) > 1).alias("n_mode"),
        F.count_if(F.coalesce(F.col("step"), F.lit(99)) > 10).alias("n_clean"),
        F.count_if(F.col("step").isNull()).alias("n_final"))
    return agg.select(
        "source", "n_mode", "n_clean", (F.col("n_mode") - F.col("n_clean")).alias("removed"),
        F.when(F.col("n_mode") > 0, (F.col("n_mode") - F.col("n_clean")) * 100.0 / F.col("n_mode")).alias("pct_removed"),
        "n_final",
        F.when(F.col("n_mode") > 0, (F.col("n_mode") - F.col("n_final")) * 100.0 / F.col("n_mode")).alias("pct_removed_total"))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: cleaned offers well located, too far from their declared municipality, or unknown."""
    return validation_from_steps(cleaning_steps(spark, data_dir))


def validation_from_steps(steps: DataFrame) -> DataFrame:
    """The location-check counts of a table of cleaning steps (see :func:`cleaning_steps`)."""
    s = steps.where(F.coalesce(F.col("step"), F.lit(99)) > 10)
    agg = s.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if(F.col("step").isNull()).alias("well_located"),
        F.count_if(F.col("reason") == "too_far").alias("too_far"),
        F.count_if(F.col("reason") == "unknown_municipality").alias("unmatched"))
    return agg.select("source", "n_input", "well_located", "too_far", "unmatched",
                      F.when(F.col("n_input") > 0,
                             (F.col("too_far") + F.col("unmatched")) * 100.0 / F.col("n_input")).alias("pct_rejected"))
