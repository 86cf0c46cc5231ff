"""Crawl jobs over stored pages and the gazetteer: search URLs, links, page chains, extraction.

Nothing here makes a request: the collectors' crawl loops become table jobs over
``listing_pages``. Each page is parsed at most once per job, by the ``mapInPandas`` pass of
:mod:`inmuebla.operators.extract`; joins between links and pages are equi-joins on the url.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inmuebla import config
from inmuebla.functions.html import Field, Sel
from inmuebla.functions.text import path_segment, slug
from inmuebla.operators import chains, extract as X
from inmuebla.sources import tables


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_pages(spark, data_dir)


def results_pages(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Stored search-results pages that loaded (status 200 with html)."""
    p = pages(spark, data_dir).where((F.col("kind") == "results") & (F.col("status") == 200) & F.col("html").isNotNull())
    return p if source is None else p.where(F.col("source") == source)


# ---------------------------------------------------------------------------------------------
# Search URLs and requests
# ---------------------------------------------------------------------------------------------

def _recode(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    return df.replace(dict(mapping), subset=["estado", "municipio"]) if mapping else df


def search_urls_layout_a(spark: SparkSession, data_dir: str, base: str = config.LAYOUT_A_BASE, mode: str = "venta",
                         types: Sequence[str] = tuple(config.WANTED_TYPES),
                         recode: Mapping[str, str] | None = None) -> DataFrame:
    """Per gazetteer place: one all-types search url and one per wanted type."""
    gaz = _recode(tables.read_table(spark, data_dir, "gazetteer"), recode)
    kinds = spark.createDataFrame([(None,)] + [(t,) for t in types], "type string")
    place = F.concat(F.lit(f"{mode}/"), F.col("estado"), F.lit("/"), F.col("municipio"), F.lit("/"))
    url = F.when(F.col("type").isNull(), F.concat(F.lit(base), place)).otherwise(
        F.concat(F.lit(base), F.col("type"), F.lit("/"), place))
    return (gaz.crossJoin(F.broadcast(kinds)).select(url.alias("url"), "type", "estado", "municipio")
            .dropDuplicates(["url"]))


def search_urls_layout_b(spark: SparkSession, data_dir: str, base: str = config.LAYOUT_B_BASE,
                         types: Sequence[str] = tuple(config.WANTED_TYPES),
                         recode: Mapping[str, str] | None = None) -> DataFrame:
    """Per gazetteer place: one search url combining the wanted types."""
    gaz = _recode(tables.read_table(spark, data_dir, "gazetteer"), recode)
    url = F.concat(F.lit(base + "-o-".join(types) + "-en-venta-en-"), F.col("municipio"), F.lit(".html"))
    return gaz.select(url.alias("url"), "estado", "municipio").dropDuplicates(["url"])


def search_requests_layout_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """One form request per (mode, state) searched on layout C, sized to hold all its results.

    Modes and states come from the stored layout-C search urls (``/buscar/{mode}/{state}/…``),
    failed fetches included. The form asks for every municipality of the state at once, so the
    page size is the sum of the latest advertised counts of the pair's searches, or the site's
    first-page size when none is stored. ``form`` holds every field of the site's search form.
    """
    def pair(n: int) -> Column:
        return F.upper(F.regexp_extract("url", r"/buscar/([^/?#]+)/([^/?#]+)", n))

    searched = (pages(spark, data_dir).where((F.col("kind") == "results") & (F.col("source") == "C"))
                .select(pair(1).alias("mode"), pair(2).alias("estado")).where("mode != ''").distinct())
    counts = (result_counts(spark, data_dir, "C").where(F.col("result_count").isNotNull())
              .groupBy(F.substring_index("url", "?", 1).alias("url"))
              .agg(F.max(F.struct("fetched_at", "page_id", "result_count")).alias("_latest"))
              .groupBy(pair(1).alias("mode"), pair(2).alias("estado"))
              .agg(F.sum("_latest.result_count").cast("bigint").alias("_sum")))
    sized = searched.join(counts, ["mode", "estado"], "left").withColumn(
        "page_size", F.coalesce("_sum", F.lit(config.LAYOUT_C_FIRST_PAGE_SIZE).cast("bigint")))
    filled = {"busca_motivo": F.col("mode"), "busca_estado": F.col("estado"),
              "resultados_por_pagina": F.col("page_size").cast("string")}
    form = F.create_map(*[x for k, v in config.LAYOUT_C_FORM for x in (F.lit(k), filled.get(k, F.lit(v)))])
    return sized.select("mode", "estado", "page_size", form.alias("form"))


# ---------------------------------------------------------------------------------------------
# Links, pagers, chains, counts
# ---------------------------------------------------------------------------------------------

def discover_offer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer link of every loaded results page, in page order, as absolute urls."""
    return X.result_links(results_pages(spark, data_dir))


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each layout-A results page with the link of its pager's next item."""
    raw = X.extract_fields(results_pages(spark, data_dir, "A"), {"A": X.PAGER}, ["page_id", "url"])
    item = F.when(F.col("pager_text").startswith("Anterior"), F.lit(4)).otherwise(F.lit(3))
    return raw.select("page_id", "url",
                      F.when(F.col("pager_text").isNotNull(),
                             F.try_element_at(F.col("pager_links"), item)).alias("next_url"))


def page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered page chains: from each first results page, follow next links through stored pages.

    Every stored results url that no page links to as its next one starts a chain, also one whose
    fetches all failed. A chain stops at a url it already holds or one that is not stored.
    """
    nxt = X.latest_per(next_page_links(spark, data_dir).join(
        pages(spark, data_dir).select("page_id", "fetched_at"), "page_id"), "url").select("url", "next_url")
    stored = pages(spark, data_dir).where((F.col("source") == "A") & (F.col("kind") == "results")).select("url").distinct()
    found = chains.ordered_chains(stored.join(nxt, "url", "left"), "url", "next_url")
    return found.select(F.col("start").alias("seed_url"), F.col("place").cast("int").alias("page_no"), "url")


def result_counts(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Advertised result count of every loaded results page (B and C; null for A), or of one site's."""
    raw = X.extract_fields(results_pages(spark, data_dir, source), X.RESULT_COUNTS, ["page_id", "url", "fetched_at"])
    return raw.select("page_id", "url", "source", "fetched_at", X.count_digits(F.col("count_text")).alias("result_count"))


def result_page_counts(spark: SparkSession, data_dir: str, page_size: int = config.LAYOUT_B_PAGE_SIZE) -> DataFrame:
    """Each layout-B search's result count expanded into the results-page urls to fetch."""
    first = results_pages(spark, data_dir, "B").where(~F.col("url").contains("-pagina-"))
    raw = X.latest_per(X.extract_fields(first, {"B": X.RESULT_COUNTS["B"]}, ["page_id", "url", "fetched_at"]), "url")
    counted = raw.select(F.col("url").alias("search_url"),
                         X.count_digits(F.col("count_text")).alias("result_count")).where(F.col("result_count").isNotNull())
    n_pages = (F.col("result_count") / F.lit(page_size)).cast("bigint") + 1
    pages_ = counted.withColumn("page_no", F.explode(F.sequence(F.lit(1).cast("bigint"), n_pages)))
    page_url = F.when(F.col("page_no") == 1, F.col("search_url")).otherwise(
        F.regexp_replace("search_url", r"\.html$", F.concat(F.lit("-pagina-"), F.col("page_no").cast("string"), F.lit(".html"))))
    return pages_.select("search_url", "result_count", F.col("page_no").cast("int"), page_url.alias("page_url"))


def facet_types_by_place(spark: SparkSession, data_dir: str,
                         wanted: Sequence[str] = tuple(config.WANTED_TYPES)) -> DataFrame:
    """The wanted property types each searched place offers, from its results pages' type facet."""
    raw = X.extract_fields(results_pages(spark, data_dir, "A"), {"A": X.FACETS}, ["url"])
    titles = F.coalesce(F.col("facet_titles"), F.array().cast("array<string>"))
    idx = F.array_compact(F.transform(titles, lambda t, i: F.when(t.contains("Inmueble"), i + 1)))
    chosen = F.coalesce(F.try_element_at(idx, F.lit(-1)), F.lit(1))
    items = F.try_element_at(F.col("facet_items"), chosen)
    offered = raw.select(path_segment(F.col("url"), 4).alias("place"), F.explode_outer(items).alias("item"))
    want = spark.createDataFrame([(w,) for w in wanted], "w string").select(slug(F.col("w")).alias("type"))
    return (offered.where(F.col("place").isNotNull() & F.col("item").isNotNull())
            .select("place", slug(F.col("item")).alias("type"))
            .join(F.broadcast(want), "type", "left_semi").select("place", "type").distinct())


def uncovered_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer places with no stored layout-A search page, whatever its status."""
    covered = (pages(spark, data_dir).where((F.col("source") == "A") & (F.col("kind") == "results"))
               .select(path_segment(F.col("url"), 4).alias("municipio")).where(F.col("municipio").isNotNull()).distinct())
    gaz = tables.read_table(spark, data_dir, "gazetteer")
    return gaz.join(covered, "municipio", "left_anti").select("row_seq", "municipio", "estado")


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (site, place): results pages, advertised results, links found and offers stored.

    A place counts as soon as a results page of it was fetched, whether or not the page loaded.
    """
    fetched_pages = pages(spark, data_dir).where(F.col("kind") == "results").select("page_id", "url", "source")
    counts = fetched_pages.join(result_counts(spark, data_dir).select("page_id", "result_count"), "page_id", "left")
    counts = counts.withColumn("place", X.place_of(F.col("source"), F.col("url")))
    per_place = counts.groupBy("source", "place").agg(
        F.count_distinct("url").alias("n_pages"), F.max("result_count").alias("advertised"))
    links = (discover_offer_links(spark, data_dir).select("page_id", "offer_url")
             .join(counts.select("page_id", "source", "place"), "page_id")
             .select("source", "place", "offer_url").distinct())
    fetched = (pages(spark, data_dir).where((F.col("kind") == "offer") & (F.col("status") == 200) & F.col("html").isNotNull())
               .select(F.col("url").alias("offer_url")).distinct().withColumn("_ok", F.lit(1)))
    link_stats = (links.join(fetched, "offer_url", "left").groupBy(F.col("source").alias("_source"), F.col("place").alias("_place"))
                  .agg(F.count(F.lit(1)).alias("n_links"), F.count("_ok").alias("n_fetched")))
    same = (F.col("source") == F.col("_source")) & F.col("place").eqNullSafe(F.col("_place"))
    return (per_place.join(link_stats, same, "left")
            .select("source", "place", "n_pages", F.col("advertised").cast("bigint"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("n_fetched", F.lit(0)).cast("bigint").alias("n_fetched")))


# ---------------------------------------------------------------------------------------------
# Offer extraction and capture checks
# ---------------------------------------------------------------------------------------------

def extract_layout_a_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded layout-A offer page per url as a raw listing row."""
    return X.latest_offers(pages(spark, data_dir), "A").select(*X.OFFER_COLUMNS)


def extract_layout_b_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded layout-B offer page per url as a raw listing row."""
    return X.latest_offers(pages(spark, data_dir), "B").select(*X.OFFER_COLUMNS)


def search_of_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each layout-C offer url, the mode and state of a search that linked it."""
    links = X.result_links(results_pages(spark, data_dir, "C"))
    found = links.select(F.col("offer_url").alias("url"), X.search_part("results_url", 1).alias("mode"),
                         X.search_part("results_url", 2).alias("estado")).where(F.col("mode").isNotNull())
    return found.groupBy("url").agg(F.min(F.struct("mode", "estado")).alias("_s")).select(
        "url", F.col("_s.mode").alias("mode"), F.col("_s.estado").alias("estado"))


def extract_layout_c_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded layout-C offer page per url, with mode and state from its search."""
    offers = X.latest_offers(pages(spark, data_dir), "C").drop("estado")
    return offers.join(search_of_offers(spark, data_dir), "url", "left").select(*X.OFFER_COLUMNS, "mode")


def all_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three layouts' extracted offers with a ``source`` column (mode null for A and B)."""
    a = extract_layout_a_offers(spark, data_dir).withColumn("source", F.lit("A")).withColumn("mode", F.lit(None).cast("string"))
    b = extract_layout_b_offers(spark, data_dir).withColumn("source", F.lit("B")).withColumn("mode", F.lit(None).cast("string"))
    c = extract_layout_c_offers(spark, data_dir).withColumn("source", F.lit("C"))
    return a.unionByName(b).unionByName(c)


def _capture_flags(loaded: DataFrame) -> DataFrame:
    """``has_map`` and ``has_surface`` of loaded offer pages of every layout."""
    out = None
    for src in ("A", "B", "C"):
        flags = X.parse_offers(loaded.where(F.col("source") == src), src).select("page_id", "has_map", "has_surface")
        out = flags if out is None else out.unionByName(flags)
    return out


def incomplete_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer urls whose latest capture has no page, no map, or neither surface."""
    offers = pages(spark, data_dir).where(F.col("kind") == "offer")
    fetches = offers.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"))
    latest = X.latest_per(offers.select("page_id", "url", "source", "fetched_at"), "url")
    flags = _capture_flags(X.offer_pages(offers))
    out = (latest.join(flags, "page_id", "left").join(fetches, "url")
           .select("url", "source",
                   F.col("has_map").isNull().alias("no_page"),
                   F.coalesce(~F.col("has_map"), F.lit(True)).alias("no_map"),
                   F.coalesce(~F.col("has_surface"), F.lit(True)).alias("no_surface"), "fetches"))
    return out.where(F.col("no_page") | F.col("no_map") | F.col("no_surface"))


def resume_offer_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked offer urls that still need fetching: never fetched, failed, or incomplete."""
    links = discover_offer_links(spark, data_dir).groupBy("offer_url").agg(F.min("source").alias("source"))
    offers = pages(spark, data_dir).where(F.col("kind") == "offer")
    seen = offers.select(F.col("url").alias("offer_url")).distinct().withColumn("_seen", F.lit(True))
    loaded = X.offer_pages(offers)
    latest = X.latest_per(loaded.select("page_id", "url", "source", "fetched_at"), "url")
    flags = _capture_flags(loaded).join(latest.select("page_id", F.col("url").alias("offer_url"), "source"), "page_id")
    done_flags = flags.select("offer_url", (F.col("has_map") & ((F.col("source") != "A") | F.col("has_surface"))).alias("_complete"))
    status = links.join(seen, "offer_url", "left").join(done_flags, "offer_url", "left")
    reason = (F.when(F.col("_seen").isNull(), "never_fetched").when(F.col("_complete").isNull(), "failed")
              .when(~F.col("_complete"), "incomplete"))
    return status.select("offer_url", "source", reason.alias("reason")).where(F.col("reason").isNotNull())


# A generic field list for :func:`extract_page_fields`: title, main heading and every link.
GENERIC_FIELDS = [
    Field("title", Sel(tag="title")),
    Field("heading", Sel(tag="h1")),
    Field("links", Sel(tag="a"), attr="href", many=True, skip_null=True),
    Field("images", Sel(tag="img"), attr="src", many=True, skip_null=True),
]


def extract_page_fields(spark: SparkSession, data_dir: str, fields: Sequence[Field] = tuple(GENERIC_FIELDS)) -> DataFrame:
    """Any stored page to columns from a configurable field list (text or attribute, first or all)."""
    p = pages(spark, data_dir).where(F.col("html").isNotNull())
    spec = {s: list(fields) for s in ("A", "B", "C")}
    return X.extract_fields(p, spec, ["page_id", "url", "kind"])
