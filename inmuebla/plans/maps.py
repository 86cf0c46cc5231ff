"""Map jobs: grid and zone statistics of validated sales, classed into quantile classes.

Every job starts from the validated sales of :mod:`inmuebla.plans.cleaning`. Listings are
reduced to additive sums per cell or zone in one partially aggregated shuffle; classes,
breaks, pivots and rankings then run on those cell or zone tables, whose size is bounded by
the study area rather than by the number of listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inmuebla import config
from inmuebla.operators import classify, grids, zones
from inmuebla.plans import cleaning as plans
from inmuebla.session import cut_lineage
from inmuebla.sources import tables

METRIC_COLUMNS = classify.METRICS


def grid_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of the municipal layer in metres: the anchor of every grid."""
    return grids.grid_frame(plans.municipality_layer(spark, data_dir))


def _long_metrics(cells: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One row per (cell, metric) with ``value``; ``nb_offers`` stays as a column too."""
    wide = cells.select(*ids, F.col("nb_offers").alias("_n"),
                        *[F.col(m).cast("double").alias(m) for m in METRIC_COLUMNS])
    return (wide.unpivot([*ids, "_n"], METRIC_COLUMNS, "metric", "value")
            .withColumnRenamed("_n", "nb_offers"))


def _classed_long(cells: DataFrame, ids: Sequence[str], group: Sequence[str]) -> DataFrame:
    long = _long_metrics(cells, ids)
    return classify.with_classes(long, [*group, "metric"], "value", F.col("metric"))


def regular_cells(sales: DataFrame, frame: DataFrame, sizes: Sequence[int], by: Sequence[str] = ("year",)) -> DataFrame:
    """Market metrics per occupied cell for several nested grid sizes in one pass.

    Sizes must be the largest divided by powers of two. Sums are taken once at the finest
    size over the largest grid's extent, then rolled up; each size keeps only the cells inside
    its own extent (``ix < nx`` for that size).
    """
    sizes = sorted({int(s) for s in sizes}, reverse=True)
    top, fine = sizes[0], sizes[-1]
    # The finest-cell sums (bounded by the area) are computed once from the listings; every
    # size rolls up from them, so the listing plan is planned and run a single time.
    fine_sums = cut_lineage(grids.partial_sums(grids.with_cells(sales, frame, fine, cover=top), [*by, "ix", "iy"]))
    f = frame.select("x0", "y0", "x1", "y1")
    out = None
    for s in sizes:
        d = grids.split_levels(s, fine)
        nx = F.ceil((F.col("x1") - F.col("x0")) / s)
        ny = F.ceil((F.col("y1") - F.col("y0")) / s)
        rolled = (fine_sums.select(*by, F.shiftright("ix", d).alias("ix"), F.shiftright("iy", d).alias("iy"),
                                   *grids.PARTIAL_SUMS)
                  .crossJoin(F.broadcast(f.select(nx.alias("_nx"), ny.alias("_ny"))))
                  .where((F.col("ix") < F.col("_nx")) & (F.col("iy") < F.col("_ny")))
                  .groupBy(*by, "ix", "iy").agg(*[F.sum(c).alias(c) for c in grids.PARTIAL_SUMS]))
        cells = grids.market_metrics(rolled, F.lit(float(s) * s)).withColumn("cell_size", F.lit(s))
        out = cells if out is None else out.unionByName(cells)
    return out


def house_price_m2_grid(spark: SparkSession, data_dir: str, size: int = config.GRID_SIZE,
                        nb_min: int = 3, year: int = 2023, house_type: str = config.TYPE_HOUSE) -> DataFrame:
    """Entry map: price per m² of houses for sale on a regular grid, in labelled quantile classes.

    Cells with fewer than ``nb_min`` offers are masked (class 0) but still count in the breaks.
    """
    return house_grid(plans.validated_sales(spark, data_dir), grid_frame(spark, data_dir), size, nb_min, year, house_type)


def house_grid(sales: DataFrame, frame: DataFrame, size: int = config.GRID_SIZE, nb_min: int = 3, year: int = 2023,
               house_type: str = config.TYPE_HOUSE) -> DataFrame:
    """The rows of :func:`house_price_m2_grid` for the given sales."""
    houses = sales.where((F.col("year") == year) & (F.col("type") == house_type))
    cells = cut_lineage(grids.regular_cells(houses, frame, size))
    classed = classify.with_classes(cells, [], "price_m2", "price_m2").withColumn(
        "class_label", classify.class_label(F.col("class_id"), F.col("breaks"), "price_m2"))
    masked = classify.mask_low_support(classed, nb_min, label_col="class_label")
    return masked.select(
        F.col("ix").cast("bigint"), F.col("iy").cast("bigint"), F.col("nb_offers").cast("bigint"),
        "avg_price", "avg_surf", "price_m2", "class_id", "class_label")


def regular_grid_maps(spark: SparkSession, data_dir: str, sizes: Sequence[int] = (2000, 1000)) -> DataFrame:
    """All eight metrics on regular grids of each size and year, classed per (year, size, metric)."""
    return classed_grid(plans.validated_sales(spark, data_dir), grid_frame(spark, data_dir), sizes)


def classed_grid(sales: DataFrame, frame: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """The rows of :func:`regular_grid_maps` for the given sales."""
    cells = regular_cells(sales, frame, sizes)
    classed = _classed_long(cells, ["year", "cell_size", "ix", "iy"], ["year", "cell_size"])
    return classed.select(F.col("year").cast("int"), F.col("cell_size").cast("int"), F.col("ix").cast("bigint"),
                          F.col("iy").cast("bigint"), F.col("nb_offers").cast("bigint"), "metric", "value",
                          F.col("class_id").cast("int"))


def adaptive_grid_leaves(spark: SparkSession, data_dir: str, size_max: int = config.GRID_SIZE,
                         size_min: int = config.GRID_SIZE_MIN, split_at: int = config.SPLIT_AT) -> DataFrame:
    """Leaves of the adaptive quadtree grid per year, with their point counts."""
    sums = grids.adaptive_sums(plans.validated_sales(spark, data_dir), grid_frame(spark, data_dir), ["year"],
                               size_max, size_min, split_at)
    return sums.select(F.col("year").cast("int"), F.col("cell_size").cast("int"), F.col("ix").cast("bigint"),
                       F.col("iy").cast("bigint"), F.col("nb_offers").cast("bigint").alias("nb_points"))


def adaptive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market metrics per adaptive-grid leaf and year, computed once into the checkpoint folder."""
    return cut_lineage(grids.adaptive_cells(plans.validated_sales(spark, data_dir), grid_frame(spark, data_dir), ["year"]))


def adaptive_grid_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight metrics on the adaptive grid, classed per (year, metric) over leaves of all sizes."""
    classed = _classed_long(adaptive_cells(spark, data_dir), ["year", "cell_size", "ix", "iy"], ["year"])
    return classed.select(F.col("year").cast("int"), F.col("cell_size").cast("int"), F.col("ix").cast("bigint"),
                          F.col("iy").cast("bigint"), F.col("nb_offers").cast("bigint"), "metric", "value",
                          F.col("class_id").cast("int"))


def _classed_by_type(rows: DataFrame, ids: Sequence[str], scale_year: int) -> DataFrame:
    """Price per m² and offer density of ``rows`` in long form, every year classed on ``scale_year``'s breaks."""
    long = (rows.select("year", "type", *ids, F.col("nb_offers").alias("_n"), "price_m2", F.col("offers_km2").cast("double"))
            .unpivot(["year", "type", *ids, "_n"], ["price_m2", "offers_km2"], "metric", "value").withColumnRenamed("_n", "nb_offers"))
    return classify.with_classes(long, ["type", "metric"], "value", F.col("metric"),
                                 breaks_from=long.where(F.col("year") == scale_year))


def _houses_and_flats(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("type").isin(config.TYPE_HOUSE, config.TYPE_FLAT))


def adaptive_grid_maps_by_type(spark: SparkSession, data_dir: str, nb_min: int = 3, scale_year: int = 2023) -> DataFrame:
    """Houses and flats on adaptive grids of their own, with all years on one scale per type.

    Leaves with fewer than ``nb_min`` offers are masked (class 0) but still count in the breaks.
    """
    return adaptive_grid_by_type(plans.validated_sales(spark, data_dir), grid_frame(spark, data_dir), nb_min, scale_year)


def adaptive_grid_by_type(sales: DataFrame, frame: DataFrame, nb_min: int = 3, scale_year: int = 2023) -> DataFrame:
    """The rows of :func:`adaptive_grid_maps_by_type` for the given sales."""
    leaves = cut_lineage(grids.adaptive_cells(_houses_and_flats(sales), frame, ["year", "type"]))
    classed = _classed_by_type(leaves, ["cell_size", "ix", "iy"], scale_year)
    labels = [classify.class_label(F.col("class_id"), F.col("breaks"), m) for m in ("price_m2", "offers_km2")]
    labelled = classed.withColumn("class_label", F.when(F.col("metric") == "price_m2", labels[0]).otherwise(labels[1]))
    masked = classify.mask_low_support(labelled, nb_min, label_col="class_label")
    return masked.select(F.col("year").cast("int"), "type", F.col("cell_size").cast("int"), F.col("ix").cast("bigint"),
                         F.col("iy").cast("bigint"), "metric", F.col("nb_offers").cast("bigint"), "value", "class_id", "class_label")


def tract_maps_by_type(spark: SparkSession, data_dir: str, nb_min: int = config.TRACT_NB_MIN, scale_year: int = 2023) -> DataFrame:
    """Houses and flats per census tract, with all years on one scale per type."""
    stats = cut_lineage(zone_stats(_houses_and_flats(plans.validated_sales(spark, data_dir)), plans.tract_layer(spark, data_dir), nb_min, ("year", "type")))
    return _classed_by_type(stats, ["zone_id"], scale_year).select(
        F.col("year").cast("int"), "type", "zone_id", "metric", F.col("nb_offers").cast("bigint"), "value", "class_id")


def make_grid(spark: SparkSession, data_dir: str, size: int = config.GRID_SIZE) -> DataFrame:
    """Every square of the regular grid over the municipal layer, numbered with corners."""
    return grids.make_grid(grid_frame(spark, data_dir), size).select(
        F.col("grid_id").cast("bigint"), F.col("ix").cast("bigint"), F.col("iy").cast("bigint"),
        "xmin", "ymin", "xmax", "ymax")


def child_cells(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Occupied 1 km cells inside 2 km cells holding twenty offers or more."""
    sales = plans.validated_sales(spark, data_dir).where(F.col("year") == year)
    out = grids.child_cells(sales, grid_frame(spark, data_dir))
    return out.select(*[F.col(c).cast("bigint") for c in ["ix", "iy", "parent_ix", "parent_iy", "nb_points"]])


# ---------------------------------------------------------------------------------------------
# Zone maps
# ---------------------------------------------------------------------------------------------

ZONE_MAP_COLUMNS = ["year", "zone_id", "name", "nb_offers", "avg_price", "avg_surf", "area_m2", "price_m2",
                    "offers_km2", "class_id"]


def zone_stats(points: DataFrame, layer: DataFrame, nb_min: int, by: Sequence[str] = ("year",)) -> DataFrame:
    """Market metrics per zone where points actually lie (boundaries count for every touching zone).

    Zones with fewer than ``nb_min`` offers drop; with ``nb_min`` of 0 every zone of the layer
    appears for every ``by`` group, empty ones with a count of 0.
    """
    hits = zones.points_in_zones(points, layer)
    sums = grids.partial_sums(hits, [*by, "zone_id"])
    attrs = zones.broadcast_if_small(layer.select("zone_id", "name", "area_m2"))
    if nb_min <= 0:
        groups = points.select(*by).distinct() if by else None
        frame = attrs.crossJoin(F.broadcast(groups)) if groups is not None else attrs
        joined = frame.join(sums, [*by, "zone_id"], "left").fillna(0, subset=["nb_offers", "n_ter", "n_dep", "n_cas"])
    else:
        joined = sums.join(attrs, "zone_id", "inner")
    return grids.market_metrics(joined, F.col("area_m2")).where(F.col("nb_offers") >= nb_min)


def zone_map(spark: SparkSession, data_dir: str, layer: DataFrame, nb_min: int) -> DataFrame:
    stats = cut_lineage(zone_stats(plans.validated_sales(spark, data_dir), layer, nb_min))
    classed = classify.with_classes(stats, ["year"], "price_m2", "price_m2")
    return classed.select(F.col("year").cast("int"), "zone_id", "name", F.col("nb_offers").cast("bigint"),
                          "avg_price", "avg_surf", "area_m2", "price_m2", "offers_km2", F.col("class_id").cast("int"))


def municipality_maps(spark: SparkSession, data_dir: str, nb_min: int = config.MUN_NB_MIN) -> DataFrame:
    """Offers per municipality polygon they lie in, with prices, density and price classes."""
    return zone_map(spark, data_dir, plans.municipality_layer(spark, data_dir), nb_min)


def tract_maps(spark: SparkSession, data_dir: str, nb_min: int = config.TRACT_NB_MIN) -> DataFrame:
    """Offers per census tract they lie in, with prices, density and price classes."""
    return zone_map(spark, data_dir, plans.tract_layer(spark, data_dir), nb_min)


def neighborhood_maps(spark: SparkSession, data_dir: str, nb_min: int = config.COL_NB_MIN) -> DataFrame:
    """Offers per neighbourhood polygon they lie in, with prices, density and price classes."""
    return zone_map(spark, data_dir, plans.neighborhood_layer(spark, data_dir), nb_min)


def choropleth_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classed municipality map with each zone's stored boundary (degrees), for GIS export."""
    m = municipality_maps(spark, data_dir)
    shapes = tables.read_table(spark, data_dir, "municipalities").select(F.col("cvegeo").alias("zone_id"), "polygons")
    return (m.join(zones.broadcast_if_small(shapes), "zone_id", "inner")
            .select("year", "zone_id", "name", "nb_offers", "price_m2", "class_id", "polygons"))


def municipality_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per m² in 2015 and 2023 per municipality polygon kept in both years, and their ratio."""
    m = municipality_maps(spark, data_dir)
    a = m.where(F.col("year") == 2015).select("zone_id", "name", F.col("nb_offers").alias("n_2015"),
                                              F.col("price_m2").alias("price_m2_2015"))
    b = m.where(F.col("year") == 2023).select("zone_id", F.col("nb_offers").alias("n_2023"),
                                              F.col("price_m2").alias("price_m2_2023"))
    return a.join(b, "zone_id", "inner").select(
        "zone_id", "name", "n_2015", "n_2023", "price_m2_2015", "price_m2_2023",
        F.try_divide(F.col("price_m2_2023"), F.col("price_m2_2015")).alias("ratio"))


def tract_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per m² in 2015 and 2023 per census tract kept in both years, and their ratio."""
    m = tract_maps(spark, data_dir)
    a = m.where(F.col("year") == 2015).select("zone_id", F.col("nb_offers").alias("n_2015"),
                                              F.col("price_m2").alias("price_m2_2015"))
    b = m.where(F.col("year") == 2023).select("zone_id", F.col("nb_offers").alias("n_2023"),
                                              F.col("price_m2").alias("price_m2_2023"))
    return a.join(b, "zone_id", "inner").select(
        "zone_id", "n_2015", "n_2023", "price_m2_2015", "price_m2_2023",
        F.try_divide(F.col("price_m2_2023"), F.col("price_m2_2015")).alias("ratio"))


# ---------------------------------------------------------------------------------------------
# Breaks, histograms, legends, comparisons
# ---------------------------------------------------------------------------------------------

def quantile_breaks(spark: SparkSession, data_dir: str, size: int = config.GRID_SIZE,
                    n: int = config.NB_CLASSES) -> DataFrame:
    """Quantiles at 0, 1/n, …, 1 of each grid metric per year, raw and rounded for labels."""
    cells = regular_cells(plans.validated_sales(spark, data_dir), grid_frame(spark, data_dir), [size])
    long = _long_metrics(cells, ["year", "ix", "iy"])
    b = classify.exact_breaks(long, ["year", "metric"], "value", n, ends=True)
    return b.select("year", "metric", F.posexplode("breaks").alias("k", "break_value")).select(
        F.col("year").cast("int"), "metric", F.col("k").cast("int"), "break_value",
        classify.round_break(F.col("break_value"), F.col("metric")).alias("break_rounded"))


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per class for each year, grid size and metric."""
    return (regular_grid_maps(spark, data_dir).groupBy("year", "cell_size", "metric", "class_id")
            .agg(F.count(F.lit(1)).alias("n_cells")))


def class_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classes present on the entry map, in order, with their number and the masked flag."""
    classes = house_price_m2_grid(spark, data_dir).select("class_id", "class_label").distinct()
    # One row per class: a global window over at most n + 1 rows.
    return classes.select(
        "class_id", "class_label",
        F.dense_rank().over(Window.orderBy("class_id")).cast("int").alias("legend_order"),
        F.size(F.collect_set("class_id").over(Window.partitionBy(F.lit(1)))).cast("int").alias("n_classes"),
        (F.col("class_id") == 0).alias("masked"))


def gradient_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour-ramp stops of the entry map's price per m² (see :func:`classify.gradient_stops`)."""
    return classify.gradient_stops(house_price_m2_grid(spark, data_dir), "price_m2")


def _grid_2000_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return regular_cells(plans.validated_sales(spark, data_dir), grid_frame(spark, data_dir), [config.GRID_SIZE])


def cross_year_grid_comparison(spark: SparkSession, data_dir: str, scale_year: int = 2023) -> DataFrame:
    """2 km cells of every year classed by price per m² on the breaks of ``scale_year``."""
    cells = _grid_2000_price(spark, data_dir).select("year", "ix", "iy", "nb_offers", "price_m2")
    ref = cells.where(F.col("year") == scale_year)
    classed = classify.with_classes(cells, [], "price_m2", "price_m2", breaks_from=ref)
    return classed.select(F.col("year").cast("int"), F.col("ix").cast("bigint"), F.col("iy").cast("bigint"),
                          F.col("nb_offers").cast("bigint"), "price_m2", F.col("class_id").cast("int"))


def cross_year_offer_counts(spark: SparkSession, data_dir: str, scale_year: int = 2023) -> DataFrame:
    """Offers per 2 km cell and year, classed and labelled on the counts of ``scale_year``."""
    cells = cut_lineage(_grid_2000_price(spark, data_dir).select("year", "ix", "iy", "nb_offers"))
    breaks = classify.exact_breaks(cells.where(F.col("year") == scale_year), [], "nb_offers", ends=True).select(
        F.transform("breaks", lambda x: classify.round_break(x, "nb_offers")).alias("_all"))
    inner = F.slice("_all", 2, config.NB_CLASSES - 1)
    classed = cells.crossJoin(F.broadcast(breaks)).withColumn("class_id", classify.class_of(F.col("nb_offers"), inner))
    label = classify.class_label(F.col("class_id"), inner, "nb_offers", low=F.col("_all")[0])
    return classed.select(F.col("year").cast("int"), F.col("ix").cast("bigint"), F.col("iy").cast("bigint"),
                          F.col("nb_offers").cast("bigint"), "class_id", label.alias("class_label"))


def class_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells present in both years counted by their (2015 class, 2023 class) pair."""
    c = cross_year_grid_comparison(spark, data_dir)
    a = c.where(F.col("year") == 2015).select("ix", "iy", F.col("class_id").alias("class_2015"))
    b = c.where(F.col("year") == 2023).select("ix", "iy", F.col("class_id").alias("class_2023"))
    return (a.join(b, ["ix", "iy"], "inner").groupBy("class_2015", "class_2023")
            .agg(F.count(F.lit(1)).alias("n_cells")))


def grid_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per m² of 2 km cells with offers in both years, and the 2023 / 2015 ratio."""
    cells = _grid_2000_price(spark, data_dir)
    a = cells.where(F.col("year") == 2015).select("ix", "iy", F.col("nb_offers").alias("n_2015"),
                                                 F.col("price_m2").alias("price_m2_2015"))
    b = cells.where(F.col("year") == 2023).select("ix", "iy", F.col("nb_offers").alias("n_2023"),
                                                 F.col("price_m2").alias("price_m2_2023"))
    return a.join(b, ["ix", "iy"], "inner").select(
        F.col("ix").cast("bigint"), F.col("iy").cast("bigint"), F.col("n_2015").cast("bigint"),
        F.col("n_2023").cast("bigint"), "price_m2_2015", "price_m2_2023",
        F.try_divide(F.col("price_m2_2023"), F.col("price_m2_2015")).alias("ratio"))


def smoothed_price_map(spark: SparkSession, data_dir: str, size: int = 1000, reach: float = 2000) -> DataFrame:
    """Price per m² and offer density as a continuous surface, per year and square with an offer within ``reach`` metres."""
    sales = plans.validated_sales(spark, data_dir)
    return grids.smoothed(sales, grid_frame(spark, data_dir), size, reach, ["year"]).select(
        F.col("year").cast("int"), F.col("ix").cast("bigint"), F.col("iy").cast("bigint"), "n_offers", "price_m2", "offers_km2")


def tract_grid_overlaps(spark: SparkSession, data_dir: str, size: int = config.GRID_SIZE) -> DataFrame:
    """The area that each census tract and grid square share, to carry figures from one to the other."""
    return grids.zone_overlaps(plans.tract_layer(spark, data_dir), grid_frame(spark, data_dir), size).select(
        "zone_id", F.col("ix").cast("bigint"), F.col("iy").cast("bigint"), "overlap_m2", F.col("share_of_zone").alias("share_of_tract"), "share_of_cell")


def top_dense_cells(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` adaptive-grid leaves with the highest offer density per year (a top-k report)."""
    leaves = adaptive_cells(spark, data_dir)
    w = Window.partitionBy("year").orderBy(F.col("offers_km2").desc(), "cell_size", "ix", "iy")
    ranked = leaves.select("year", "cell_size", "ix", "iy", "offers_km2", "nb_offers",
                           F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.select(F.col("year").cast("int"), F.col("rank").cast("int"), F.col("cell_size").cast("int"),
                         F.col("ix").cast("bigint"), F.col("iy").cast("bigint"), "offers_km2",
                         F.col("nb_offers").cast("bigint"))


def approx_grid_classes(spark: SparkSession, data_dir: str, size: int = 1000, accuracy: int = 10_000) -> DataFrame:
    """1 km cells classed by price per m² on approximate, unrounded quantile breaks per year."""
    cells = regular_cells(plans.validated_sales(spark, data_dir), grid_frame(spark, data_dir), [size])
    b = classify.approx_breaks(cells, ["year"], "price_m2", accuracy=accuracy)
    classed = cells.join(F.broadcast(b), "year", "left").withColumn(
        "class_id", classify.class_of(F.col("price_m2"), F.col("breaks")))
    return classed.select(F.col("year").cast("int"), F.col("ix").cast("bigint"), F.col("iy").cast("bigint"),
                          F.col("nb_offers").cast("bigint"), "price_m2", F.col("class_id").cast("int"))
