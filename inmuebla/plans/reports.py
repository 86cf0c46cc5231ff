"""Reports over harmonised and validated listings: location checks, market tables, quality.

Each job is a function of ``(spark, data_dir)`` returning a lazy DataFrame. Exact quantiles
over offers (which a single municipality or source may dominate) use the range-partitioned
positions of :mod:`inmuebla.operators.ranking`, never a per-group collect; approximate ones
use Spark's bounded-memory sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inmuebla import config
from inmuebla.functions.text import upper_folded
from inmuebla.functions.dates import utc_day
from inmuebla.operators import cleaning, ranking, zones
from inmuebla.operators.components import connected_components
from inmuebla.plans import cleaning as plans
from inmuebla.sources import tables

SUMMARY_LEVELS = ranking.SUMMARY_LEVELS


def offer_m2(df: DataFrame) -> DataFrame:
    """Add ``v``: the offer's own price per square metre."""
    return df.withColumn("v", F.try_divide(F.col("price"), F.col("surface_grnd")))


# ---------------------------------------------------------------------------------------------
# Location checks and reverse geocoding
# ---------------------------------------------------------------------------------------------

def clean_validate_neighborhoods(spark: SparkSession, data_dir: str,
                                 rules: cleaning.CleaningRules = cleaning.SALES) -> DataFrame:
    """Cleaned sales within the tolerance of a polygon of their declared (municipality, neighbourhood).

    Same-name polygons are checked together (one row per offer, kept if any is near).
    ``col_reel`` names every neighbourhood polygon that actually contains or touches the point.
    """
    return near_declared_neighborhoods(plans.cleaned(spark, data_dir, rules), plans.neighborhood_layer(spark, data_dir), rules)


def near_declared_neighborhoods(cleaned: DataFrame, col_layer: DataFrame,
                                rules: cleaning.CleaningRules = cleaning.SALES) -> DataFrame:
    """The rows of :func:`clean_validate_neighborhoods` for the given cleaned offers."""
    named = zones.zones_by_name(col_layer, ["parent_name", "name"])
    checked = zones.near_declared(cleaned, named, [("municipio", "parent_name"), ("colonia", "name")],
                                  rules.tolerance, "inner").where(F.col("dist_ok"))
    points = checked.select("source", "row_seq", "year", "municipio", "colonia", "price", "surface_grnd", "x", "y")
    located = _located(points, col_layer)
    return located.select("source", "row_seq", "year", "municipio", "colonia", "price", "surface_grnd", "x", "y",
                          F.sort_array(F.transform("_hits", lambda h: h["name"])).alias("col_reel"))


def _located(points: DataFrame, layer: DataFrame) -> DataFrame:
    """Points with ``_hits``: the sorted (zone id, name) pairs of every zone containing them.

    One left tile join; the per-point list holds only the few zones touching that point.
    """
    hits = zones.points_in_zones(points, layer, how="left")
    zid = F.col("zone_id")
    pair = F.struct(F.when(zid.isNotNull(), zid.cast("bigint")).alias("id"), F.col("zone_name").alias("name"))
    keys = [c for c in points.columns]
    return (hits.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.when(zid.isNotNull(), pair))).alias("_hits")))


def locate_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validated sale with the ids and names of the neighbourhood polygons containing it."""
    sales = plans.validated_sales(spark, data_dir).select("source", "row_seq", "x", "y")
    located = _located(sales, plans.neighborhood_layer(spark, data_dir))
    return located.select("source", "row_seq", F.transform("_hits", lambda h: h["id"]).alias("col_ids"),
                          F.transform("_hits", lambda h: h["name"]).alias("col_names"))


def points_in_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """(offer, municipality polygon) pairs where the polygon contains or touches the offer."""
    sales = plans.validated_sales(spark, data_dir).select("source", "row_seq", "x", "y")
    return zones.points_in_zones(sales, plans.municipality_layer(spark, data_dir)).select("source", "row_seq", "zone_id")


def declared_vs_located_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned offers counted by (year, declared municipality, municipality the point lies in)."""
    cleaned = plans.cleaned(spark, data_dir).select("source", "row_seq", "year", "municipio", "x", "y")
    hits = zones.points_in_zones(cleaned, plans.municipality_layer(spark, data_dir), how="left")
    return (hits.groupBy(F.col("year").cast("int").alias("year"), F.col("municipio").alias("declared"),
                         F.coalesce(F.col("zone_name"), F.lit("NONE")).alias("located"))
            .agg(F.count(F.lit(1)).alias("n")))


def neighborhood_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, municipality): how often the declared neighbourhood contains the offer."""
    sales = plans.validated_sales(spark, data_dir).select("source", "row_seq", "year", "mun_reel", "colonia", "x", "y")
    located = _located(sales, plans.neighborhood_layer(spark, data_dir))
    match = F.exists("_hits", lambda h: upper_folded(h["name"]) == F.col("colonia"))
    agg = located.groupBy("year", "mun_reel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("colonia").isNull()).alias("n_no_colonia"),
        F.count_if(F.coalesce(match, F.lit(False))).alias("n_match"))
    denom = F.col("n") - F.col("n_no_colonia")
    return agg.select(F.col("year").cast("int"), "mun_reel", "n", "n_no_colonia", "n_match",
                      F.when(denom > 0, F.col("n_match") / denom).alias("share_match"))


def names_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's neighbourhood names as stored, sorted by code point, repeats kept.

    The per-municipality list is bounded by the boundary layer (a fixed dimension table).
    """
    cols = tables.read_table(spark, data_dir, "neighborhoods")
    return (cols.groupBy("mun_name").agg(F.sort_array(F.collect_list("sett_name")).alias("names"))
            .select("mun_name", "names", F.size("names").cast("int").alias("n_names"),
                    F.size(F.array_distinct("names")).cast("int").alias("n_distinct")))


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated sales numbered 1…n in (source, row_seq) order, without a single-task window."""
    sales = plans.validated_sales(spark, data_dir).select("source", "row_seq")
    return ranking.with_positions(sales, ["source", "row_seq"], pos_col="row_id").select(
        "source", "row_seq", F.col("row_id").cast("bigint"))


def default_transect(spark: SparkSession, data_dir: str) -> DataFrame:
    """A north–south strip: municipalities whose extent crosses the layer's central meridian."""
    mun = plans.municipality_layer(spark, data_dir)
    mid = mun.agg(((F.min("xmin") + F.max("xmax")) / 2.0).alias("_mid"))
    return (mun.crossJoin(F.broadcast(mid)).where((F.col("xmin") <= F.col("_mid")) & (F.col("xmax") >= F.col("_mid")))
            .select("name"))


def transect_listings(spark: SparkSession, data_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Validated sales in a strip of municipalities.

    ``names`` are matched after upper-casing and folding accents; an empty list gives no rows.
    With ``names=None`` the strip is :func:`default_transect`.
    """
    sales = plans.validated_sales(spark, data_dir)
    if names is None:
        wanted = default_transect(spark, data_dir)
    else:
        wanted = spark.createDataFrame([(n,) for n in names], "name string").select(
            upper_folded(F.col("name")).alias("name"))
    return (sales.join(F.broadcast(wanted), sales["municipio"] == wanted["name"], "left_semi")
            .select("source", "row_seq", "municipio", "price", "surface_grnd", "x", "y"))


def point_layer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated sale points with type and year, in degrees and metres, for a dot map."""
    return plans.validated_sales(spark, data_dir).select("source", "row_seq", "year", "type", "lng", "lat", "x", "y")


# ---------------------------------------------------------------------------------------------
# Market tables
# ---------------------------------------------------------------------------------------------

def summarize_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve statistics of per-offer price per m² per (year, source), with exact quantiles."""
    v = offer_m2(plans.validated_sales(spark, data_dir))
    return ranking.summarize(v, "v", ["year", "source"]).withColumn("year", F.col("year").cast("int"))


def _summary(v: DataFrame, keys: list[str], quantiles: DataFrame) -> DataFrame:
    moments = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
        F.var_samp("v").alias("var"), F.max("v").alias("max"), F.min("v").alias("min"))
    out = moments.join(quantiles, keys, "left")
    return out.select(F.col("year").cast("int"), "source", "n", "mean", "sd", "var", "max", "min",
                      "q1", "median", "q3", "d1", "d9", (F.col("q3") - F.col("q1")).alias("iqr"),
                      (F.col("d9") - F.col("d1")).alias("idr"))


def approx_metric_summary(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """As :func:`summarize_metric`, with approximate quantiles in bounded memory per group."""
    v = offer_m2(plans.validated_sales(spark, data_dir)).where(F.col("v").isNotNull())
    names = list(SUMMARY_LEVELS)
    q = v.groupBy("year", "source").agg(
        F.percentile_approx("v", [SUMMARY_LEVELS[n] for n in names], accuracy).alias("_q"))
    q = q.select("year", "source", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    return _summary(v, ["year", "source"], q)


def price_m2_by_municipality_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per m² per (year, municipality, type): ratio of means and median of offer values."""
    v = offer_m2(plans.validated_sales(spark, data_dir))
    keys = ["year", "mun_reel", "type"]
    agg = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"),
                               F.avg("surface_grnd").alias("avg_surf"))
    med = ranking.quantile_columns(v, keys, "v", {"median_offer_m2": 0.5})
    out = agg.join(med, [agg[k].eqNullSafe(med[k]) for k in keys], "left").select(
        *[agg[k] for k in keys], "n", "avg_price", "avg_surf", "median_offer_m2")
    return out.select(F.col("year").cast("int"), "mun_reel", "type", "n", "avg_price", "avg_surf",
                      F.try_divide(F.col("avg_price"), F.col("avg_surf")).alias("price_m2"), "median_offer_m2")


def monthly_price_m2_by_municipality(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """A monthly price index per validated municipality: offers, ratio-of-means price per m² and
    the median of the offers' own price per m², by calendar month of the fetch (UTC)."""
    v = offer_m2(plans.validated(spark, data_dir, extra=("fetched_at",))).where(F.col("year") == year).withColumn(
        "month", F.trunc(utc_day("fetched_at"), "month"))
    keys = ["mun_reel", "month"]
    agg = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_price"),
                               F.avg("surface_grnd").alias("avg_surf"))
    med = ranking.quantile_columns(v, keys, "v", {"median_offer_m2": 0.5})
    return agg.join(med, keys, "left").select(
        "mun_reel", "month", "n", F.try_divide(F.col("avg_price"), F.col("avg_surf")).alias("price_m2"),
        "median_offer_m2")


def type_mix_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of land, flats and houses among validated sales per (year, municipality)."""
    t = F.col("type")
    agg = plans.validated_sales(spark, data_dir).groupBy("year", "mun_reel").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(t == config.TYPE_LAND).alias("_t"),
        F.count_if(t == config.TYPE_FLAT).alias("_d"), F.count_if(t == config.TYPE_HOUSE).alias("_c"))
    return agg.select(F.col("year").cast("int"), "mun_reel", "n", (F.col("_t") / F.col("n")).alias("part_ter"),
                      (F.col("_d") / F.col("n")).alias("part_dep"), (F.col("_c") / F.col("n")).alias("part_cas"))


def gross_rental_yield_by_municipality(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Median rent and sale price per m² per municipality, and the gross annual yield."""
    rent = offer_m2(plans.validated_rentals(spark, data_dir)).where(F.col("year") == year).select(
        F.lit("rent").alias("kind"), "mun_reel", "v")
    sale = offer_m2(plans.validated_sales(spark, data_dir)).where(F.col("year") == year).select(
        F.lit("sale").alias("kind"), "mun_reel", "v")
    both = rent.unionByName(sale)
    counts = both.groupBy("mun_reel").agg(F.count_if(F.col("kind") == "rent").alias("n_rent"),
                                          F.count_if(F.col("kind") == "sale").alias("n_sale"))
    med = ranking.quantile_columns(both, ["kind", "mun_reel"], "v", {"m": 0.5})
    wide = med.groupBy("mun_reel").agg(F.max(F.when(F.col("kind") == "rent", F.col("m"))).alias("rent_m2"),
                                       F.max(F.when(F.col("kind") == "sale", F.col("m"))).alias("sale_m2"))
    return (counts.where((F.col("n_rent") > 0) & (F.col("n_sale") > 0)).join(wide, "mun_reel", "inner")
            .select("mun_reel", "n_rent", "n_sale", "rent_m2", "sale_m2",
                    F.try_divide(F.col("rent_m2") * 12.0, F.col("sale_m2")).alias("gross_yield")))


def source_coverage_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated sales per (year, municipality, source) and the source's share of the municipality."""
    agg = plans.validated_sales(spark, data_dir).groupBy("year", "mun_reel", "source").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("year", "mun_reel"))
    return agg.select(F.col("year").cast("int"), "mun_reel", "source", "n", (F.col("n") / total).alias("share"))


def price_outliers_by_municipality(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Validated sales whose price per m² lies outside their municipality's first and ninth deciles."""
    v = offer_m2(plans.validated_sales(spark, data_dir)).where(F.col("v").isNotNull())
    keys = ["year", "mun_reel"]
    sizes = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    big = v.join(F.broadcast(sizes.select(*keys)), keys, "left_semi")
    deciles = ranking.quantile_columns(big, keys, "v", {"d1": 0.1, "d9": 0.9})
    flagged = big.join(F.broadcast(deciles), keys, "inner")
    side = F.when(F.col("v") < F.col("d1"), "low").when(F.col("v") > F.col("d9"), "high")
    return (flagged.withColumn("side", side).where(F.col("side").isNotNull())
            .select("source", "row_seq", F.col("year").cast("int"), "mun_reel", "v", "d1", "d9", "side"))


# ---------------------------------------------------------------------------------------------
# Raw listing reports
# ---------------------------------------------------------------------------------------------

def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate asking-price deciles per (source, declared municipality), in bounded memory."""
    h = plans.harmonized_sites(spark, data_dir).where(F.col("price").isNotNull())
    q = h.groupBy("source", "municipio").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return q.select("source", "municipio", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"))


def approx_distinct_offers_by_municipality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and distinct offer ids (HyperLogLog++ estimate) per (source, declared municipality)."""
    raw = tables.read_raw_listings(spark, data_dir).select("row_seq", "source", "municipio", "id_offer")
    raw = raw.dropDuplicates(["source", "row_seq"])
    return raw.groupBy("source", "municipio").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("id_offer", rsd).cast("bigint").alias("n_offers"))


def relisted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site ids seen in two or more rows, with first and last sighting and price changes."""
    h = plans.harmonized_sites(spark, data_dir).where(F.col("id_offer").isNotNull())
    agg = h.groupBy("source", "id_offer").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.count_distinct("price").alias("n_prices"))
    return agg.where(F.col("n_rows") >= 2).withColumn("price_changed", F.col("n_prices") > 1)


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content keys (description, municipality, surface) advertised on two or more sites."""
    h = plans.harmonized_sites(spark, data_dir).where(
        F.col("desc_good").isNotNull() & F.col("municipio").isNotNull() & F.col("surface_grnd").isNotNull())
    agg = h.groupBy("desc_good", "municipio", "surface_grnd").agg(
        F.sort_array(F.collect_set("source")).alias("sources"), F.count(F.lit(1)).alias("n_rows"))
    return agg.where(F.size("sources") >= 2)


def duplicate_offer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows linked (transitively) by a shared site id or shared content, as connected components."""
    h = plans.harmonized_sites(spark, data_dir)
    by_id = h.where(F.col("id_offer").isNotNull()).select(
        "row_seq", F.struct(F.lit(1).alias("k"), F.col("source").alias("a"), F.col("id_offer").alias("b"),
                            F.lit(None).cast("double").alias("c"), F.lit(None).cast("string").alias("d")).alias("key"))
    content = (F.col("desc_good").isNotNull() & F.col("municipio").isNotNull() & F.col("surface_grnd").isNotNull()
               & F.col("colonia").isNotNull())
    by_content = h.where(content).select(
        "row_seq", F.struct(F.lit(2).alias("k"), F.col("desc_good").alias("a"), F.col("municipio").alias("b"),
                            F.col("surface_grnd").alias("c"), F.col("colonia").alias("d")).alias("key"))
    groups = connected_components(by_id.unionByName(by_content), "row_seq", "key")
    size = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(size, "group_id").where(F.col("group_size") >= 2)
            .select("row_seq", "group_id", "group_size"))


_STRINGS = ["id_offer", "adress", "type", "currency", "nb_room", "nb_bathroom", "colonia", "municipio", "estado",
            "desc_good", "url", "mode"]
_PROFILED = ["fetched_at", "id_offer", "adress", "type", "price", "currency", "surface_grnd", "surface_good",
             "nb_room", "nb_bathroom", "lat", "lng", "colonia", "municipio", "estado", "desc_good", "url", "mode"]


def listing_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (source, column): rows, nulls, blanks, sentinels and unreadable counts, in one pass."""
    raw = tables.read_raw_listings(spark, data_dir).dropDuplicates(["source", "row_seq"])
    zero = F.lit(0).cast("bigint")

    def sentinel(c: str):
        col = F.col(c)
        if c == "price":
            return col < 100
        if c in ("surface_grnd", "surface_good"):
            return (col == 0) | (col == 1) | (col >= 1e8)
        if c in ("lat", "lng"):
            return col == 0
        return None

    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in _PROFILED:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(col.rlike(r"^\s*$")).alias(f"{c}__blank") if c in _STRINGS else zero.alias(f"{c}__blank"))
        s = sentinel(c)
        aggs.append(F.count_if(s).alias(f"{c}__sentinel") if s is not None else zero.alias(f"{c}__sentinel"))
        aggs.append(F.count_if(col.isNotNull() & ~col.rlike("[0-9]")).alias(f"{c}__unreadable")
                    if c in ("nb_room", "nb_bathroom") else zero.alias(f"{c}__unreadable"))
    wide = raw.groupBy("source").agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").cast("bigint").alias("n_null"),
                 F.col(f"{c}__blank").cast("bigint").alias("n_blank"),
                 F.col(f"{c}__sentinel").cast("bigint").alias("n_sentinel"),
                 F.col(f"{c}__unreadable").cast("bigint").alias("n_unreadable")) for c in _PROFILED]))
    return wide.select("source", "n_rows", stack.alias("p")).select(
        "source", "p.column_name", "n_rows", "p.n_null", "p.n_blank", "p.n_sentinel", "p.n_unreadable")
