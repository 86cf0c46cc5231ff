"""Valuation jobs: what an offer is worth beside its neighbours, and prices compared at equal quality."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inmuebla import config
from inmuebla.functions import geo
from inmuebla.functions.text import plain_lower, without_accents
from inmuebla.operators import cleaning, grids, neighbors, regression, resampling, zones
from inmuebla.plans import cleaning as plans
from inmuebla.plans import maps
from inmuebla.session import cut_lineage, run_folder, write_through
from inmuebla.sources import sinks

#: Amenities whose effect on prices is measured by default.
AMENITIES = ("alberca", "elevador", "jardín", "terraza", "vigilancia", "estacionamiento", "cisterna")


def comparable_sales(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each sale offer's price per m² beside the median of the ``k`` nearest offers of its year and type."""
    sales = (plans.validated_sales(spark, data_dir).where(F.col("type").isNotNull())
             .select("source", "row_seq", "year", "type", "x", "y", (F.col("price") / F.col("surface_grnd")).alias("offer_m2")))
    found = neighbors.with_nearest(sales, ["year", "type"], ["source", "row_seq"], "offer_m2", k)
    found = found.withColumn("_m2", F.array_sort("nearest.value")).withColumn("_n", F.size("nearest"))
    middle = (F.get("_m2", F.floor((F.col("_n") - 1) / 2).cast("int")) + F.get("_m2", F.floor(F.col("_n") / 2).cast("int"))) / 2
    return found.withColumn("comparable_m2", middle).select(
        "source", "row_seq", "year", "type", F.col("_n").cast("long").alias("n_comparables"), F.get("nearest.distance", F.col("_n") - 1).alias("radius_m"),
        "offer_m2", "comparable_m2", (F.col("offer_m2") / F.col("comparable_m2")).alias("ratio"))


def hedonic_price_change(spark: SparkSession, data_dir: str, before: int = 2015, after: int = 2023) -> DataFrame:
    """Price change per municipality at equal surface and type, from one fit over houses and flats of all years."""
    sales = plans.validated_sales(spark, data_dir).where(F.col("type").isin(config.TYPE_HOUSE, config.TYPE_FLAT))
    rows = write_through(sales.select("mun_reel", "year", F.log("price").alias("price"), F.log("surface_grnd").alias("surface"),
                                      (F.col("type") == config.TYPE_FLAT).cast("double").alias("flat")), "hedonic-rows")
    return price_change(rows, before, after)


def price_change(rows: DataFrame, before: int, after: int) -> DataFrame:
    """The fit behind :func:`hedonic_price_change`, for rows of ``mun_reel``, ``year`` and the logs ``price`` and ``surface``."""
    fit = regression.group_effects(rows, ["mun_reel", "year"], "price", ["surface", "flat"])
    level = fit.means.withColumn("_level", fit.constant("price"))
    year = {n: F.col("year") == n for n in (before, after)}
    both = level.groupBy("mun_reel").agg(*[F.max(F.when(year[n], F.col("n"))).alias(f"n_{n}") for n in year],
                                         *[F.max(F.when(year[n], F.col("_level"))).alias(f"_{n}") for n in year])
    effects = [F.lit(fit.values[c]).cast("double") for c in ("surface", "flat")]
    known = F.when(F.lit(None not in fit.values.values()), F.lit(True))
    return both.where(F.col(f"n_{before}").isNotNull() & F.col(f"n_{after}").isNotNull()).select(
        "mun_reel", f"n_{before}", f"n_{after}", F.when(known, effects[0]).alias("surface_effect"), F.when(known, effects[1]).alias("flat_effect"),
        F.exp(F.col(f"_{after}") - F.col(f"_{before}")).alias("ratio"))


def price_clusters(spark: SparkSession, data_dir: str, size: int = config.GRID_SIZE, nb_min: int = 3) -> DataFrame:
    """Local Moran's I of the price per m² on a regular grid, per year: dear and cheap areas, and cells that stand out."""
    cells = maps.regular_cells(plans.validated_sales(spark, data_dir), maps.grid_frame(spark, data_dir), [size])
    return grids.local_moran(cut_lineage(cells.where(F.col("nb_offers") >= nb_min)), "price_m2", ["year"]).select(
        F.col("year").cast("int"), F.col("ix").cast("bigint"), F.col("iy").cast("bigint"), "price_m2", "z", "n_neighbors", "lag", "local_i", "cluster")


def recovered_sales(spark: SparkSession, data_dir: str, rules: cleaning.CleaningRules = cleaning.SALES) -> DataFrame:
    """Sale offers near the municipality that they name in another punctuation or spacing than the official one."""
    return recovered(plans.cleaned(spark, data_dir, rules), plans.municipality_layer(spark, data_dir), rules.tolerance)


def recovered(cleaned: DataFrame, muns: DataFrame, tolerance: float = config.TOLERANCE_M) -> DataFrame:
    """Cleaned offers of an unknown ``municipio`` that lie within ``tolerance`` of a zone with the same letters and digits.

    The nearest such zone counts, then the least ``zone_id``. Zones are a small table, sent to every
    task after a size check, so listings are not shuffled to find theirs.
    """
    def solid(name):
        return F.regexp_replace(name, r"[^\p{L}\p{N}]", "")

    official = zones.broadcast_if_small(muns.select(F.col("name").alias("municipio")).distinct())
    named = zones.broadcast_if_small(zones.with_edges(muns).select("zone_id", F.col("name").alias("mun_reel"), "edges", solid(F.col("name")).alias("_solid"))
                                     .where("_solid <> ''"))
    unknown = cleaned.join(official, "municipio", "left_anti").withColumn("_solid", solid(F.col("municipio")))
    near = (unknown.join(named, "_solid").withColumn("_d", geo.distance_to_polygon(F.col("edges"), F.col("x"), F.col("y")))
            .where(F.col("_d") <= tolerance))
    best = F.min(F.struct("_d", "zone_id", "mun_reel")).alias("_zone")
    return (near.groupBy("source", "row_seq", "year", "municipio", "price", "x", "y").agg(best)
            .select("source", "row_seq", "year", "municipio", F.col("_zone.mun_reel").alias("mun_reel"), "price", "x", "y"))


def sales_with_described_surfaces(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validated sales, also of offers that state their land surface only in the description.

    The whole stock is cleaned again, since filled surfaces take part in finding copies. The points
    are written under ``out`` (a new run folder by default), per source and mode.
    """
    listings = cleaning.fill_described_surfaces(plans.cleaning_input(spark, data_dir))
    sales = cleaning.clean_validate(listings, plans.municipality_layer(spark, data_dir), cleaning.SALES)
    columns = ["source", "row_seq", "year", "type", "price", "surface_grnd", "surface_from", "x", "y", "mun_reel"]
    path = sinks.write_parquet(sales.select(*columns, F.lit("Venta").alias("mode")), f"{out or run_folder(spark, 'described_surfaces')}/validated_points", ("source", "mode"))
    return spark.read.parquet(path).select(*columns)


def amenity_premiums(spark: SparkSession, data_dir: str, words: Sequence[str] = AMENITIES, year: int = 2023) -> DataFrame:
    """What each amenity that descriptions name adds to the asking price of otherwise equal offers."""
    sales = plans.validated(spark, data_dir).where((F.col("year") == year) & F.col("type").isNotNull() & F.col("desc_good").isNotNull())
    return premiums(sales, words)


def premiums(sales: DataFrame, words: Sequence[str]) -> DataFrame:
    """The fit behind :func:`amenity_premiums`: one row per word with ``n_with`` and the price ``factor``.

    A word counts once per offer, in any case and with or without accents, if no letter or digit
    touches it. ``factor`` is null where the offers don't determine it.
    """
    text = without_accents(F.col("desc_good"))
    named = {f"word_{i}": text.rlike(rf"(?<![\p{{L}}\p{{Nd}}]){re.escape(plain_lower(word))}(?![\p{{L}}\p{{Nd}}])").cast("double") for i, word in enumerate(words)}
    rows = write_through(sales.select("mun_reel", "type", F.log(F.col("price") / F.col("surface_grnd")).alias("price_m2"), F.log("surface_grnd").alias("surface"),
                                      *[has.alias(name) for name, has in named.items()]), "amenity-rows")
    fit = regression.group_effects(rows, ["mun_reel", "type"], "price_m2", ["surface", *named])
    counts = rows.agg(*[F.count_if(F.col(name) > 0).alias(name) for name in named])
    each = F.array(*[F.struct(F.lit(word).alias("amenity"), F.col(name).alias("n_with"), F.exp(F.lit(fit.values[name]).cast("double")).alias("factor"))
                     for name, word in zip(named, words)])
    return counts.select(F.inline(each))


def price_change_confidence(spark: SparkSession, data_dir: str, before: int = 2015, after: int = 2023, nb_min: int = config.MUN_NB_MIN) -> DataFrame:
    """Price change per municipality where offers lie, with the 95% bootstrap interval of the ratio."""
    layer = plans.municipality_layer(spark, data_dir)
    sales = plans.validated_sales(spark, data_dir).where(F.col("year").isin(before, after))
    located = write_through(zones.points_in_zones(sales, layer).select("zone_id", "year", "source", "row_seq", "price", "surface_grnd"), "located-sales")
    names = zones.broadcast_if_small(layer.select("zone_id", "name"))
    return change_interval(located, before, after, nb_min).join(names, "zone_id").select(
        "zone_id", "name", f"n_{before}", f"n_{after}", "ratio", "low", "high", "change")


def change_interval(located: DataFrame, before: int, after: int, nb_min: int) -> DataFrame:
    """The intervals of :func:`price_change_confidence`, for stored offers with the ``zone_id`` they lie in."""
    def ratio(rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Price per m² after over before, from one row of sums per year."""
        m2 = [F.max(F.when(F.col("year") == y, F.try_divide("price", "surface_grnd"))) for y in (after, before)]
        return rows.groupBy(*by).agg(F.try_divide(*m2).alias("ratio"), *[F.max(F.when(F.col("year") == y, F.col("n"))).alias(f"n_{y}") for y in (before, after)])

    sums = located.groupBy("zone_id", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"), F.sum("surface_grnd").alias("surface_grnd"))
    found = ratio(sums.where(F.col("n") >= nb_min), ["zone_id"]).where(F.col(f"n_{before}").isNotNull() & F.col(f"n_{after}").isNotNull())
    drawn = resampling.resampled_sums(located, ["zone_id", "year"], ["source", "row_seq"], ["price", "surface_grnd"]).withColumn("n", F.lit(1))
    limits = ratio(drawn, ["zone_id", "resample"]).groupBy("zone_id").agg(F.percentile("ratio", F.array(F.lit(0.025), F.lit(0.975))).alias("_limits"))
    change = F.when(F.col("low") > 1, "up").when(F.col("high") < 1, "down").otherwise("unclear")
    return (found.join(limits, "zone_id").withColumns({"low": F.col("_limits")[0], "high": F.col("_limits")[1]}).withColumn("change", change)
            .select("zone_id", f"n_{before}", f"n_{after}", "ratio", "low", "high", "change"))
