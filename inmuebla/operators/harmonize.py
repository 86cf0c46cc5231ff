"""Harmonisation: bring the three sites' raw listings and the 2015 extract into one schema.

Each step is a lazy ``DataFrame -> DataFrame`` function, chained with ``df.transform``. All of
them are row-local column expressions, so the whole chain runs in one pass after the scan.
The only shuffle is the removal of exact repeated deliveries (one row per ``row_seq``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inmuebla import config
from inmuebla.functions.text import decimal_comma, digits_and_dot, fold_accents
from inmuebla.operators.ranking import with_file_positions

# Column order of a harmonised listing table.
LISTING_COLUMNS = ["source", "row_seq", "fetched_at", "id_offer", "adress", "type", "price", "currency",
                   "surface_grnd", "surface_good", "nb_room", "nb_bathroom", "lat", "lng", "colonia",
                   "municipio", "estado", "desc_good", "url", "mode"]


def _is(source: str) -> Column:
    return F.col("source") == source


def derive_mode(df: DataFrame) -> DataFrame:
    """Sale or rent: A from the type's last word, B always sale, C recoded from its mode."""
    t, m = F.col("type"), F.col("mode")
    mode_a = F.when(t.endswith("Venta"), "Venta").when(t.endswith("Renta"), "Renta")
    mode_c = F.when(m.endswith("VENTA"), "Venta").when(m.endswith("RENTA"), "Renta").otherwise(m)
    return df.withColumn("mode", F.when(_is("A"), mode_a).when(_is("B"), F.lit("Venta"))
                         .when(_is("C"), mode_c).otherwise(m))


def canonical_types(df: DataFrame) -> DataFrame:
    """C types ending DEPARTAMENTO, CASA or TERRENO become the A labels (rentals too)."""
    t = F.col("type")
    c_type = (F.when(t.endswith("DEPARTAMENTO"), config.TYPE_FLAT)
              .when(t.endswith("CASA"), config.TYPE_HOUSE)
              .when(t.endswith("TERRENO"), config.TYPE_LAND).otherwise(t))
    return df.withColumn("type", F.when(_is("C"), c_type).otherwise(t))


def repair_room_counts(df: DataFrame) -> DataFrame:
    """Layout A room texts: a bathroom count in the room field moves over; ranges and 'privados' null.

    Both columns are rewritten in one projection so each rule reads the collector's values.
    """
    room, bath = F.col("nb_room"), F.col("nb_bathroom")
    is_bath = room.endswith("baño") | room.endswith("baños")
    is_private = room.endswith("privado") | room.endswith("privados")
    new_room = F.when(is_bath | is_private, None).otherwise(room)
    new_bath = F.when(is_bath, room).otherwise(bath)
    new_room = F.when(new_room.contains("-"), None).otherwise(new_room)
    new_bath = F.when(new_bath.contains("-"), None).otherwise(new_bath)
    a = _is("A")
    return df.withColumns({
        "nb_room": F.when(a, new_room).otherwise(room),
        "nb_bathroom": F.when(a, new_bath).otherwise(bath),
    })


def parse_counts(df: DataFrame) -> DataFrame:
    """Keep digits and '.', then read a number: '1.5 baños' is 1.5 and text without digits null."""
    return df.withColumns({"nb_room": digits_and_dot(F.col("nb_room")),
                           "nb_bathroom": digits_and_dot(F.col("nb_bathroom"))})


def layout_c_fixes(df: DataFrame) -> DataFrame:
    """C has no land surface: use the built one; an empty description means none."""
    c = _is("C")
    return df.withColumns({
        "surface_grnd": F.when(c, F.col("surface_good")).otherwise(F.col("surface_grnd")),
        "desc_good": F.when(c & (F.col("desc_good") == ""), None).otherwise(F.col("desc_good")),
    })


def fold_municipality(df: DataFrame) -> DataFrame:
    return df.withColumn("municipio", fold_accents(F.col("municipio")))


def alias_municipalities(df: DataFrame, aliases: Mapping[str, str] | None) -> DataFrame:
    """Replace whole municipality names (e.g. short forms used by one source)."""
    if not aliases:
        return df
    return df.replace(dict(aliases), subset=["municipio"])


def harmonize_listings(raw: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Raw collector rows of sites A, B and C as one clean listing table.

    Exact repeated deliveries (same ``row_seq``, hence the same source) appear once. With
    ``drop_repeats=False`` they are kept, for callers whose own deduplication collapses
    identical rows anyway (this saves a shuffle and lets row filters reach the scan).
    """
    if drop_repeats:
        raw = raw.dropDuplicates(["source", "row_seq"])
    return (raw
            .transform(derive_mode)
            .transform(canonical_types)
            .transform(repair_room_counts)
            .transform(parse_counts)
            .transform(layout_c_fixes)
            .transform(fold_municipality)
            .select(*LISTING_COLUMNS))


def _zero_null(c: Column) -> Column:
    """The extract writes 0 for an unknown surface."""
    return F.when(c != 0, c)


def harmonize_legacy(legacy: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """The 2015 text extract projected onto the listing schema.

    ``legacy`` carries ``file_path`` and ``row_index`` (its stored order); ``row_seq`` is the
    1-based position in that order, numbered from per-file offsets without shuffling the rows.
    """
    numbered = with_file_positions(legacy, pos_col="row_seq", n_files=len(legacy.inputFiles()))
    tipo = F.col("tipoinmueb")
    out = numbered.select(
        F.lit("legacy").alias("source"),
        F.col("row_seq").cast("bigint"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.col("alfaclave").alias("id_offer"),
        F.col("calle").alias("adress"),
        F.when(tipo.startswith("Casa"), config.TYPE_HOUSE)
         .when(tipo.startswith("Departamento"), config.TYPE_FLAT).alias("type"),
        decimal_comma(F.col("preciov")).alias("price"),
        F.when(F.col("monedav") == "P", "$").when(F.col("monedav").isNotNull(), "U$S").alias("currency"),
        _zero_null(decimal_comma(F.col("m2cons"))).alias("surface_grnd"),
        _zero_null(decimal_comma(F.col("m2terr"))).alias("surface_good"),
        decimal_comma(F.col("recamaras")).alias("nb_room"),
        decimal_comma(F.col("banos")).alias("nb_bathroom"),
        decimal_comma(F.col("lat")).alias("lat"),
        decimal_comma(F.col("lng")).alias("lng"),
        F.col("colonia"),
        fold_accents(F.col("municipio")).alias("municipio"),
        F.col("estado"),
        F.col("alfaclave").alias("desc_good"),
        F.lit(None).cast("string").alias("url"),
        F.lit("Venta").alias("mode"),
    )
    return alias_municipalities(out, aliases)
