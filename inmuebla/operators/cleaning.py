"""Cleaning and location checking of harmonised listings.

The chain, applied per source and in this order (the order changes the result):

1. keep the wanted mode (``'V'`` sales or ``'R'`` rents, matched inside ``mode``);
2. some surface present, and every present surface above 1 m²;
3. a latitude or a longitude, a price and a land surface present;
4. convert dollar prices to pesos (``U$S`` and ``USD`` each multiply once);
5. price at or above the floor of the mode;
6. keep the least ``row_seq`` per site offer id (null ids form one group);
7. keep the least ``row_seq`` per (description, municipality, surface, neighbourhood);
8. inside the study box (strict bounds);
9. upper-case municipality and neighbourhood, shorten 'AMPLIACIÓN', fold neighbourhood
   accents, drop a null municipality;
10. land surface below the sentinel;
11. declared municipality known to the boundary layer, and the point within the tolerance
    of it.

Deduplication keeps "the first" row by ``row_seq`` with one aggregate of the least
``(row_seq, row)`` per key, partially aggregated before the shuffle, so a hot key such as the
null id costs one row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inmuebla import config
from inmuebla.functions import geo
from inmuebla.functions.text import fold_accents
from inmuebla.operators.zones import near_declared, zones_by_name

CONTENT_KEY = ["desc_good", "municipio", "surface_grnd", "colonia"]


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of one cleaning run."""

    mode: str = "V"
    price_floor: float = config.SALE_PRICE_FLOOR
    usd_rate: float = config.USD_RATE
    min_surface: float = config.MIN_SURFACE
    max_surface: float = config.MAX_SURFACE
    bbox_lat: tuple[float, float] = config.BBOX_LAT
    bbox_lng: tuple[float, float] = config.BBOX_LNG
    tolerance: float = config.TOLERANCE_M
    colonia_recodes: tuple[tuple[str, str], ...] = ()


SALES = CleaningRules()
RENTALS = CleaningRules(mode="R", price_floor=config.RENT_PRICE_FLOOR)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def mode_ok(r: CleaningRules) -> Column:
    return _true(F.col("mode").contains(r.mode))


def surface_ok(r: CleaningRules) -> Column:
    # least() skips nulls, so this reads: some surface present and every present one > min.
    return _true(F.least(F.col("surface_grnd"), F.col("surface_good")) > r.min_surface)


def required_ok() -> Column:
    return ((F.col("lat").isNotNull() | F.col("lng").isNotNull())
            & F.col("price").isNotNull() & F.col("surface_grnd").isNotNull())


def converted_price(r: CleaningRules) -> Column:
    cur = F.col("currency")
    p = F.col("price")
    p = F.when(_true(cur.contains("U$S")), p * r.usd_rate).otherwise(p)
    return F.when(_true(cur.contains("USD")), p * r.usd_rate).otherwise(p)


def price_ok(r: CleaningRules) -> Column:
    return _true(F.col("price") >= r.price_floor)


def bbox_ok(r: CleaningRules) -> Column:
    lat, lng = F.col("lat"), F.col("lng")
    return _true((lat > r.bbox_lat[0]) & (lat < r.bbox_lat[1]) & (lng > r.bbox_lng[0]) & (lng < r.bbox_lng[1]))


def normalize_place_names(df: DataFrame, recodes: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Upper-case municipality and neighbourhood; 'AMPLIACIÓN …' becomes 'AMPL …'; fold accents.

    ``recodes`` optionally replaces a whole neighbourhood name starting with a given text.
    Rows keep a null municipality here; the caller drops them.
    """
    col = F.upper(F.col("colonia"))
    col = F.when(col.contains("AMPLIACIÓN"), F.concat(F.lit("AMPL "), F.substring(col, 12, 1 << 30))).otherwise(col)
    col = fold_accents(col)
    for prefix, name in recodes:
        col = F.when(col.startswith(prefix), F.lit(name)).otherwise(col)
    return df.withColumns({"municipio": F.upper(F.col("municipio")), "colonia": col})


def max_surface_ok(r: CleaningRules) -> Column:
    return _true(F.col("surface_grnd") < r.max_surface)


def keep_first(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the row with the least ``row_seq`` per (source, *key); null keys compare equal.

    One aggregation of ``min(struct(row_seq, ...))``: the struct orders by ``row_seq`` first
    (unique within a source), so the minimum is the whole first row. Partial aggregation
    before the shuffle reduces a hot key (such as the null id) to one row per map task, and
    no self-join re-reads the input.
    """
    others = ["row_seq"] + [c for c in df.columns if c not in ("source", "row_seq", *key)]
    first = F.min(F.struct(*others)).alias("_first")
    return (df.groupBy("source", *key).agg(first)
            .select("source", *key, *[F.col(f"_first.{c}").alias(c) for c in others])
            .select(*df.columns))


def digest_descriptions(df: DataFrame) -> DataFrame:
    """Replace each description by its 32-byte digest.

    Deduplication only asks whether descriptions are equal, so shuffles need not carry the texts.
    """
    return df.withColumn("desc_good", F.unhex(F.sha2("desc_good", 256)))


def with_projection(df: DataFrame) -> DataFrame:
    x, y = geo.project_xy(F.col("lng"), F.col("lat"))
    return df.withColumns({"x": x, "y": y})


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.when(F.col("source") == "legacy", 2015).otherwise(2023).cast("int"))


#: A number directly before "m² de terreno", in any case and spacing.
LAND_SURFACE = r"(?iU)([0-9.,]+)\s*m[²2]\s+de\s+terreno"


def fill_described_surfaces(listings: DataFrame) -> DataFrame:
    """Fill a null ``surface_grnd`` from the first land surface that the description names.

    Adds ``surface_from``: ``description`` where it was filled, else ``listing``. Commas group
    digits; what is no number without them is passed over.
    """
    named = F.transform(F.regexp_extract_all("desc_good", F.lit(LAND_SURFACE), F.lit(1)), lambda run: F.replace(run, F.lit(","), F.lit("")).try_cast("double"))
    filled = F.coalesce("surface_grnd", F.get(F.filter(named, lambda number: number.isNotNull()), F.lit(0)))
    source = F.when(F.col("surface_grnd").isNull() & filled.isNotNull(), "description").otherwise("listing")
    return listings.withColumns({"surface_grnd": filled, "surface_from": source})


def clean_listings(listings: DataFrame, r: CleaningRules = SALES) -> DataFrame:
    """Steps 1 to 10: the cleaned offers, before any location check, with x, y and year."""
    passed = (listings
              .where(mode_ok(r) & surface_ok(r) & required_ok())
              .withColumn("price", converted_price(r))
              .where(price_ok(r)))
    passed = keep_first(passed, ["id_offer"])
    passed = keep_first(passed, CONTENT_KEY)
    passed = (passed.where(bbox_ok(r))
              .transform(lambda d: normalize_place_names(d, r.colonia_recodes))
              .where(F.col("municipio").isNotNull() & max_surface_ok(r)))
    return passed.transform(with_projection).transform(with_year)


def municipality_names(mun_zones: DataFrame) -> DataFrame:
    """Per municipality name of the MUN layer: its polygons' edges and bounds."""
    return zones_by_name(mun_zones, ["name"])


def locate_declared_municipality(cleaned: DataFrame, mun_zones: DataFrame, r: CleaningRules = SALES,
                                 how: str = "inner") -> DataFrame:
    """Step 11 flags: ``known`` (the name exists in the layer) and ``dist_ok`` (within tolerance)."""
    checked = near_declared(cleaned, municipality_names(mun_zones), [("municipio", "name")], r.tolerance, how)
    return checked.withColumn("known", F.col("dist_ok").isNotNull())


def validate_municipality(cleaned: DataFrame, mun_zones: DataFrame, r: CleaningRules = SALES,
                          keep_false: bool = False) -> DataFrame:
    """Step 11: keep points near their declared municipality; ``mun_reel`` is the matched name.

    With ``keep_false`` the points too far from it stay too, flagged by ``test_sit = false``
    (and ``mun_reel`` null). Points declaring a name the layer lacks drop either way.
    """
    checked = locate_declared_municipality(cleaned, mun_zones, r)
    if keep_false:
        return (checked.withColumn("test_sit", F.col("dist_ok"))
                .withColumn("mun_reel", F.when(F.col("dist_ok"), F.col("municipio")))
                .drop("dist_ok", "known"))
    return checked.where(F.col("dist_ok")).withColumn("mun_reel", F.col("municipio")).drop("dist_ok", "known")


def clean_validate(listings: DataFrame, mun_zones: DataFrame, r: CleaningRules = SALES) -> DataFrame:
    """Steps 1 to 11 over harmonised listings of every source."""
    return validate_municipality(clean_listings(listings, r), mun_zones, r)


def cleaning_steps(listings: DataFrame, mun_zones: DataFrame, r: CleaningRules = SALES) -> DataFrame:
    """Every input row with ``step``: the first step that removes it (null for survivors).

    ``reason`` explains step 11 ('unknown_municipality' or 'too_far'). Survivors carry the
    cleaned columns. ``listings`` is read several times, so it should come from storage. The
    two deduplications move keys only, and just the rows that reach them are joined with their
    results, on the unique ``(source, row_seq)``.
    """
    first = (F.when(~mode_ok(r), 1).when(~surface_ok(r), 2).when(~required_ok(), 3))
    base = listings.withColumn("_s", first)
    base = base.withColumn("price", F.when(F.col("_s").isNull(), converted_price(r)).otherwise(F.col("price")))
    base = base.withColumn("_s", F.when(F.col("_s").isNull() & ~price_ok(r), 5).otherwise(F.col("_s")))
    p5 = base.where(F.col("_s").isNull())
    k6 = keep_first(digest_descriptions(p5.select("source", "row_seq", "id_offer", *CONTENT_KEY)), ["id_offer"])
    k7 = keep_first(k6, CONTENT_KEY)
    kept6 = k6.select("source", "row_seq", F.lit(True).alias("_k6"))
    kept7 = k7.select("source", "row_seq", F.lit(True).alias("_k7"))
    staged = (p5.join(kept6, ["source", "row_seq"], "left").join(kept7, ["source", "row_seq"], "left")
              .unionByName(base.where(F.col("_s").isNotNull()), allowMissingColumns=True))
    staged = staged.withColumn("_s", F.coalesce(
        F.col("_s"), F.when(F.col("_k6").isNull(), 6), F.when(F.col("_k7").isNull(), 7),
        F.when(~bbox_ok(r), 8)))
    staged = staged.transform(lambda d: normalize_place_names(d, r.colonia_recodes))
    staged = staged.withColumn("_s", F.coalesce(
        F.col("_s"), F.when(F.col("municipio").isNull(), 9), F.when(~max_surface_ok(r), 10)))
    staged = staged.drop("_k6", "_k7").transform(with_projection).transform(with_year)
    survivors = staged.where(F.col("_s").isNull())
    checked = locate_declared_municipality(survivors, mun_zones, r, how="left")
    checked = checked.select(
        *[c for c in checked.columns if c not in ("_s", "dist_ok", "known")],
        F.when(~F.col("known"), 11).when(~F.col("dist_ok"), 11).alias("step"),
        F.when(~F.col("known"), "unknown_municipality").when(~F.col("dist_ok"), "too_far").alias("reason"),
        F.when(F.col("known") & F.col("dist_ok"), F.col("municipio")).alias("mun_reel"))
    removed = (staged.where(F.col("_s").isNotNull())
               .withColumn("step", F.col("_s")).withColumn("reason", F.lit(None).cast("string")).drop("_s"))
    return checked.unionByName(removed, allowMissingColumns=True)
