"""Turn stored pages into columns: one Python pass finds elements, Spark parses the values.

:func:`extract_fields` is the only place Python touches page data: a ``mapInPandas`` over
Arrow batches parses each page once and evaluates the layout's :class:`~inmuebla.functions.
html.Field` list. Everything after that (numbers, currencies, coordinates, address parts,
URLs) is column expressions, so it stays inside whole-stage code generation. Column pruning
happens before the pass: only the page key, the columns to keep and ``html`` cross into Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmuebla.functions.html import Field, Sel, extract, parse
from inmuebla.functions.text import path_segment, url_origin

# ---------------------------------------------------------------------------------------------
# Field specs of the three site layouts
# ---------------------------------------------------------------------------------------------

RESULT_LINKS = {
    "A": [Field("links", Sel(tag="a", cls="ui-search-result__content ui-search-link"), attr="href", many=True)],
    "B": [Field("links", Sel(cls="sc-i1odl-0 cYmZqs"), attr="data-to-posting", many=True)],
    "C": [Field("links", Sel(tag="a", within=Sel(cls="estate-card")), attr="href", many=True, skip_null=True)],
}

RESULT_COUNTS = {
    "A": [],
    "B": [Field("count_text", Sel(cls="sc-1oqs0ed-0 guPmPw"))],
    "C": [Field("count_text", Sel(tag="strong", within=Sel(cls="risultati")))],
}

PAGER = [
    Field("pager_text", Sel(cls="andes-pagination")),
    Field("pager_links", Sel(tag="li", within=Sel(cls="andes-pagination")), sub=Sel(tag="a"), attr="href", many=True),
]

FACETS = [
    Field("facet_titles", Sel(cls="ui-search-filter-dl"), sub=Sel(cls="ui-search-filter-dt-title"), many=True),
    Field("facet_items", Sel(cls="ui-search-filter-dl"), items=Sel(cls="ui-search-filter-name"), many=True),
]

OFFER_FIELDS = {
    "A": [
        Field("seller", Sel(cls="ui-pdp-seller__header__subtitle")),
        Field("subtitle", Sel(cls="ui-pdp-subtitle")),
        Field("fraction", Sel(cls="andes-money-amount__fraction")),
        Field("symbol", Sel(cls="andes-money-amount__currency-symbol")),
        Field("address", Sel(cls="ui-pdp-media__title")),
        Field("map_src", Sel(tag="img", cls="ui-vip-location__map"), attr="src"),
        Field("table", Sel(cls="andes-table"), attr="class"),
        Field("table_values", Sel(cls="andes-table__column--value", within=Sel(cls="andes-table")), many=True),
        Field("labels", Sel(tag="span", cls="ui-pdp-label"), many=True),
        Field("description", Sel(cls="ui-pdp-description__content")),
    ],
    "B": [
        Field("heading", Sel(cls="title-type-sup-property")),
        Field("price_text", Sel(cls="price-items")),
        Field("address", Sel(cls="title-location")),
        Field("crumbs", Sel(tag="li", within=Sel(cls="breadcrumb")), sub=Sel(tag="a"), attr="title", many=True),
        Field("feat_class", Sel(cls="icon-feature"), sub=Sel(tag="i"), attr="class", many=True),
        Field("feat_text", Sel(cls="icon-feature"), many=True),
        Field("map_src", Sel(id="static-map"), attr="src"),
        Field("description", Sel(id="longDescription")),
    ],
    "C": [
        Field("heading", Sel(tag="h1")),
        Field("price_text", Sel(id="escaparate_detalles_precio")),
        Field("details", Sel(tag="li", within=Sel(cls="detalles")), many=True),
        Field("description", Sel(cls="descripcion")),
    ],
}


def _field_type(f: Field) -> T.DataType:
    if f.items is not None:
        return T.ArrayType(T.ArrayType(T.StringType()))
    return T.ArrayType(T.StringType()) if f.many else T.StringType()


def extract_fields(pages: DataFrame, specs: Mapping[str, Sequence[Field]], keep: Sequence[str],
                   layout_col: str = "source") -> DataFrame:
    """Evaluate each page's layout spec once; returns ``keep`` columns plus one column per field.

    ``specs`` maps a layout (the value of ``layout_col``) to its fields; a field name shared by
    layouts must have one type. Fields of other layouts are null. Pages without html get nulls.
    """
    names: dict[str, T.DataType] = {}
    for fields in specs.values():
        for f in fields:
            names.setdefault(f.name, _field_type(f))
    keep = list(dict.fromkeys([*keep, layout_col]))
    in_schema = pages.select(*keep, "html").schema
    out_schema = T.StructType([in_schema[c] for c in keep] + [T.StructField(n, t) for n, t in names.items()])
    plan = {k: list(v) for k, v in specs.items()}
    field_names = list(names)

    def run(batches):
        for pdf in batches:
            values = {n: [] for n in field_names}
            for layout, html in zip(pdf[layout_col], pdf["html"]):
                fields = plan.get(layout, [])
                got = extract(parse(html), fields) if (html is not None and fields) else {}
                for n in field_names:
                    values[n].append(got.get(n))
            out = pdf[keep].copy()
            for n in field_names:
                out[n] = pd.Series(values[n], dtype=object, index=pdf.index)
            yield out

    return pages.select(*keep, "html").mapInPandas(run, out_schema)


# ---------------------------------------------------------------------------------------------
# Value parsers (column expressions)
# ---------------------------------------------------------------------------------------------

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"


def blank_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def number_in(c: Column, pattern: str = f"({NUMBER})") -> Column:
    """The first match of ``pattern`` (a group around a signed decimal) as a double."""
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit("")).try_cast("double")


def kept_chars_number(c: Column, chars: str) -> Column:
    """Keep only the characters of the class ``chars`` and read a double (null if none)."""
    return F.nullif(F.regexp_replace(c, f"[^{chars}]", ""), F.lit("")).try_cast("double")


def truncate(c: Column) -> Column:
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def canonical_link(link: Column, page_url: Column) -> Column:
    """A root-relative link gets the page's scheme and host; everything from '#' is dropped."""
    absolute = F.when(link.startswith("/"), F.concat(url_origin(page_url), link)).otherwise(link)
    return F.when(absolute.contains("#"), F.substring_index(absolute, "#", 1)).otherwise(absolute)


def latest_per(df: DataFrame, key: str, order: Sequence[str] = ("fetched_at", "page_id")) -> DataFrame:
    """One row per ``key``: the latest by ``order``. A url has a handful of fetches, so the
    window's partitions are small whatever the table size."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def offer_pages(pages: DataFrame, source: str | None = None) -> DataFrame:
    """Successful offer pages (status 200 with html), optionally of one site."""
    ok = pages.where((F.col("kind") == "offer") & (F.col("status") == 200) & F.col("html").isNotNull())
    return ok if source is None else ok.where(F.col("source") == source)


def parse_layout_a(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Layout-A field texts to the collector's columns."""
    parts = F.split(F.col("address"), ", ")
    n = F.size(parts)

    def part(k: int) -> Column:
        return F.when(n >= 3, blank_null(F.try_element_at(parts, F.lit(-k))))

    center = F.nullif(F.regexp_extract(F.col("map_src"), r"[?&]center=([^&]*)", 1), F.lit(""))
    pair = F.split(center, "%2C")
    return raw.select(
        "url", "page_id", *extra,
        F.nullif(F.regexp_replace(F.col("seller"), r"[^0-9.\-]", ""), F.lit("")).alias("id_offer"),
        F.col("address").alias("adress"),
        F.col("subtitle").alias("type"),
        truncate(kept_chars_number(F.regexp_replace(F.col("fraction"), ",", ""), "0-9.-")).alias("price"),
        F.col("symbol").alias("currency"),
        F.replace(F.try_element_at(F.col("table_values"), F.lit(1)), F.lit(" m²"), F.lit("")).try_cast("double").alias("surface_grnd"),
        F.replace(F.try_element_at(F.col("table_values"), F.lit(2)), F.lit(" m²"), F.lit("")).try_cast("double").alias("surface_good"),
        F.try_element_at(F.col("labels"), F.lit(1)).alias("nb_room"),
        F.try_element_at(F.col("labels"), F.lit(2)).alias("nb_bathroom"),
        number_in(F.try_element_at(pair, F.lit(1)), f"^\\s*({NUMBER})").alias("lat"),
        number_in(F.try_element_at(pair, F.lit(2)), f"^\\s*({NUMBER})").alias("lng"),
        part(3).alias("colonia"), part(2).alias("municipio"), part(1).alias("estado"),
        F.col("description").alias("desc_good"),
        center.isNotNull().alias("has_map"),
        F.col("table").isNotNull().alias("has_surface"))


def _last_feature(key: str, value: Column) -> Column:
    """Value of the last feature item whose icon class is ``key``."""
    pairs = F.arrays_zip(F.col("feat_class").alias("k"), F.col("feat_text").alias("v"))
    hits = F.filter(pairs, lambda p: p["k"] == key)
    return F.try_element_at(F.transform(hits, lambda p: p["v"]), F.lit(-1))


def parse_layout_b(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Layout-B field texts to the collector's columns, pivoting icon features."""
    heading = F.col("heading")
    leading_number = f"^\\s*({NUMBER})"
    leading_int = r"^\s*(-?[0-9]+)"
    markers = F.col("map_src")
    return raw.select(
        "url", "page_id", *extra,
        F.nullif(F.regexp_extract(F.col("url"), r"-([0-9]+)\.html", 1), F.lit("")).alias("id_offer"),
        F.col("address").alias("adress"),
        F.when(heading.contains(" · "), F.substring_index(heading, " · ", 1)).alias("type"),
        truncate(kept_chars_number(F.col("price_text"), "0-9.")).alias("price"),
        F.nullif(F.regexp_replace(F.col("price_text"), "[^A-Z]", ""), F.lit("")).alias("currency"),
        number_in(_last_feature("icon-stotal", F.col("feat_text")), leading_number).alias("surface_grnd"),
        number_in(_last_feature("icon-scubierta", F.col("feat_text")), leading_number).alias("surface_good"),
        F.nullif(F.regexp_extract(_last_feature("icon-dormitorio", F.col("feat_text")), leading_int, 1), F.lit("")).alias("nb_room"),
        F.nullif(F.regexp_extract(_last_feature("icon-bano", F.col("feat_text")), leading_int, 1), F.lit("")).alias("nb_bathroom"),
        number_in(markers, f"markers=({NUMBER}),").alias("lat"),
        number_in(markers, f"markers={NUMBER},({NUMBER})").alias("lng"),
        F.try_element_at(F.col("crumbs"), F.lit(6)).alias("colonia"),
        F.try_element_at(F.col("crumbs"), F.lit(5)).alias("municipio"),
        F.try_element_at(F.col("crumbs"), F.lit(4)).alias("estado"),
        F.col("description").alias("desc_good"),
        F.coalesce(markers.rlike("markers=-?[0-9]"), F.lit(False)).alias("has_map"),
        F.exists(F.coalesce(F.col("feat_class"), F.array().cast("array<string>")),
                 lambda k: k.isin("icon-stotal", "icon-scubierta")).alias("has_surface"))


# The last line that starts with exactly five tabs then 'center: ' holds the map position.
C_CENTER_LINE = r"(?m)^\t{5}center: (.*)$"


def _detail(key: str) -> Column:
    """Value of the last 'Key: value' item of the details list with this key."""
    items = F.transform(F.coalesce(F.col("details"), F.array().cast("array<string>")),
                        lambda s: F.struct(F.split(s, ": ", 2)[0].alias("k"),
                                           F.try_element_at(F.split(s, ": ", 2), F.lit(2)).alias("v")))
    hits = F.filter(items, lambda p: p["k"] == key)
    return F.try_element_at(F.transform(hits, lambda p: p["v"]), F.lit(-1))


def c_center_line(html: Column) -> Column:
    return F.try_element_at(F.regexp_extract_all(html, F.lit(C_CENTER_LINE), 1), F.lit(-1))


def parse_layout_c(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Layout-C field texts to the collector's columns (mode and state come from the searches)."""
    heading = F.col("heading")
    line = F.col("center_line")
    last_seg = F.substring_index(F.regexp_replace(F.col("url"), r"[?#].*$", ""), "/", -1)
    return raw.select(
        "url", "page_id", *extra,
        # Only percent codes are decoded: a plus sign is part of the id.
        F.try_url_decode(F.replace(last_seg, F.lit("+"), F.lit("%2B"))).alias("id_offer"),
        F.lit(None).cast("string").alias("adress"),
        F.when(heading.contains(" - Col."), F.substring_index(heading, " - Col.", 1)).alias("type"),
        truncate(kept_chars_number(F.col("price_text"), "0-9.")).alias("price"),
        F.nullif(F.regexp_replace(F.col("price_text"), "[^A-Z.]", ""), F.lit("")).alias("currency"),
        F.lit(None).cast("double").alias("surface_grnd"),
        number_in(_detail("Superficie")).alias("surface_good"),
        _detail("Recámaras").alias("nb_room"),
        _detail("Baños").alias("nb_bathroom"),
        number_in(line, f"lat:\\s*({NUMBER})").alias("lat"),
        number_in(line, f"lng:\\s*({NUMBER})").alias("lng"),
        _detail("Colonia").alias("colonia"),
        _detail("Delegación / Municipio").alias("municipio"),
        F.lit(None).cast("string").alias("estado"),
        F.col("description").alias("desc_good"),
        line.isNotNull().alias("has_map"),
        F.exists(F.coalesce(F.col("details"), F.array().cast("array<string>")),
                 lambda s: F.split(s, ": ", 2)[0] == "Superficie").alias("has_surface"))


PARSERS = {"A": parse_layout_a, "B": parse_layout_b, "C": parse_layout_c}
OFFER_COLUMNS = ["url", "page_id", "id_offer", "adress", "type", "price", "currency", "surface_grnd", "surface_good",
                 "nb_room", "nb_bathroom", "lat", "lng", "colonia", "municipio", "estado", "desc_good"]


def parse_offers(pages: DataFrame, source: str, extra: Sequence[str] = ()) -> DataFrame:
    """Offer pages of one layout to collector rows, plus ``has_map`` and ``has_surface`` flags.

    ``extra`` page columns (such as ``fetched_at``) are carried through unchanged.
    """
    keep = ["url", "page_id", *extra]
    if source == "C":
        pages = pages.withColumn("center_line", c_center_line(F.col("html")))
        keep.append("center_line")
    return PARSERS[source](extract_fields(pages, {source: OFFER_FIELDS[source]}, keep), list(extra))


def latest_offers(pages: DataFrame, source: str) -> DataFrame:
    """The latest successful offer page of each url, as collector rows of one layout.

    Pages are parsed before the latest is chosen, so no html is ever shuffled.
    """
    return latest_per(parse_offers(offer_pages(pages, source), source, ["fetched_at"]), "url")


def result_links(pages: DataFrame) -> DataFrame:
    """One row per offer link on each results page, in document order, canonicalised."""
    raw = extract_fields(pages, RESULT_LINKS, ["page_id", "url"])
    return raw.select("page_id", F.col("url").alias("results_url"), "source",
                      F.posexplode("links").alias("_pos", "_link")).select(
        "page_id", "results_url", "source", (F.col("_pos") + 1).cast("int").alias("position"),
        canonical_link(F.col("_link"), F.col("results_url")).alias("offer_url"))


def search_part(url: Column | str, part: int) -> Column:
    """The mode (1) or state (2) of a layout-C search url, in capitals; null unless it has both."""
    return F.upper(F.nullif(F.regexp_extract(url, r"/buscar/([^/?#]+)/([^/?#]+)", part), F.lit("")))


def count_digits(c: Column) -> Column:
    """The first number of a text, with '.' and ',' thousands separators dropped."""
    token = F.nullif(F.regexp_extract(c, r"([0-9][0-9.,]*)", 1), F.lit(""))
    return F.regexp_replace(token, "[.,]", "").try_cast("bigint")


def place_of(source: Column, url: Column) -> Column:
    """The searched place of a results url: A's fourth path segment, B's name after
    '-en-venta-en-', C's last path segment before the query."""
    b = F.regexp_extract(url, r"-en-venta-en-(.*?)(?:-pagina-[0-9]+)?\.html", 1)
    c = F.substring_index(F.regexp_replace(url, r"[?#].*$", ""), "/", -1)
    return (F.when(source == "A", path_segment(url, 4)).when(source == "B", F.nullif(b, F.lit("")))
            .when(source == "C", F.nullif(c, F.lit(""))))
