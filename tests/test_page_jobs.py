"""Jobs over stored pages and names, with expected values. All pages and offers are made up."""

from pyspark.sql import functions as F

from inmuebla import config
from inmuebla.operators import cleaning, harmonize
from inmuebla.plans import crawl, maps
from inmuebla.sources import tables
from tests.test_crawl_jobs import stored

SEARCH = config.LAYOUT_A_BASE + "casas/venta/estado/"


def pager(*links, back=False):
    items = "".join(f'<li><a href="{link}">x</a></li>' for link in links)
    return f'<ul class="andes-pagination">{"Anterior" if back else ""}{items}</ul>'


def test_next_link_is_the_third_item_or_the_fourth_after_a_way_back(spark, scratch):
    folder = stored(spark, scratch, [
        (SEARCH + "uno", "A", "results", 200, pager("p1", "p2", "p3", "p4")),
        (SEARCH + "dos", "A", "results", 200, pager("p0", "p1", "p2", "p3", back=True)),
        (SEARCH + "tres", "A", "results", 200, pager("p1", "p2")),
        (SEARCH + "cuatro", "A", "results", 200, "<p>no pager</p>"),
    ])
    assert {r.url[len(SEARCH):]: r.next_url for r in crawl.next_page_links(spark, folder).collect()} == {
        "uno": "p3", "dos": "p3", "tres": None, "cuatro": None}


def test_chains_over_failed_and_repeated_pages(spark, scratch):
    def page(to):
        return pager("-", "-", to)

    folder = stored(spark, scratch, [
        ("a", "A", "results", 200, page("gone")), ("a", "A", "results", 200, page("b")),  # the later fetch counts
        ("b", "A", "results", 200, page("c")), ("c", "A", "results", 0, None),  # a failed page ends its chain
        ("alone", "A", "results", 404, None),  # and starts one that holds only itself
        ("x", "A", "results", 200, page("y")), ("y", "A", "results", 200, page("x")),
        ("other", "B", "results", 200, page("a")),
    ])
    assert sorted((r.seed_url, r.page_no, r.url) for r in crawl.page_chains(spark, folder).collect()) == [
        ("a", 1, "a"), ("a", 2, "b"), ("a", 3, "c"), ("alone", 1, "alone")]


def test_wanted_types_of_a_place(spark, scratch):
    def facet(title, *names):
        return f'<div class="ui-search-filter-dl"><h3 class="ui-search-filter-dt-title">{title}</h3>' + "".join(
            f'<span class="ui-search-filter-name">{n}</span>' for n in names) + "</div>"

    page = facet("Precio", "Terrenos") + facet("Inmueble", "Casas", "Departamentos", "Bodegas")
    folder = stored(spark, scratch, [(SEARCH + "lugar", "A", "results", 200, page), (SEARCH + "vacio", "A", "results", 200, "<p></p>")])
    assert sorted(map(tuple, crawl.facet_types_by_place(spark, folder).collect())) == [("lugar", "casas"), ("lugar", "departamentos")]
    assert crawl.facet_types_by_place(spark, folder, ["bodegas"]).count() == 1


def test_captures_without_a_map_or_surface(spark, scratch):
    seen, table = '<img class="ui-vip-location__map" src="m?center=19.4%2C-99.1">', '<table class="andes-table"><tr><td></td></tr></table>'
    folder = stored(spark, scratch, [
        ("full", "A", "offer", 200, seen + table), ("bare", "A", "offer", 200, "<p></p>"), ("unmapped", "A", "offer", 200, table),
        ("mended", "A", "offer", 200, seen), ("mended", "A", "offer", 200, seen + table),
        ("lost", "A", "offer", 200, seen + table), ("lost", "A", "offer", 0, None)])
    got = {r.url: (r.no_page, r.no_map, r.no_surface, r.fetches) for r in crawl.incomplete_captures(spark, folder).collect()}
    assert got == {"bare": (False, True, True, 1), "unmapped": (False, True, False, 1), "lost": (True, True, True, 2)}


def test_layout_c_ids_keep_their_plus_sign(spark, scratch):
    folder = stored(spark, scratch, [("https://www.gamma-casas.example/o/TC+1%20b?x=1", "C", "offer", 200, "<h1>Casa - Col. Uno</h1>")])
    assert [r.id_offer for r in crawl.extract_layout_c_offers(spark, folder).collect()] == ["TC+1 b"]


def test_recoded_places_in_search_urls(spark, small):
    place = tables.read_table(spark, small, "gazetteer").first()
    recode = {place.municipio: "otro-nombre"}
    for job in (crawl.search_urls_layout_a, crawl.search_urls_layout_b):
        urls = [r.url for r in job(spark, small, recode=recode).collect()]
        assert any("otro-nombre" in u for u in urls) and not any(f"/{place.municipio}/" in u or f"-en-{place.municipio}.html" in u for u in urls)


def test_aliases_and_recodes_of_names(spark):
    rows = spark.createDataFrame([("Ecatepec", "Lindavista Norte II"), ("Tecamac", "Ampliación Álamos"), (None, None)], "municipio string, colonia string")
    named = harmonize.alias_municipalities(rows, config.LEGACY_MUNICIPALITY_ALIASES)
    assert [r.municipio for r in named.collect()] == ["Ecatepec de Morelos", "Tecamac", None]
    plain = cleaning.normalize_place_names(named, tuple(config.CDMX_COLONIA_RECODES))
    assert [tuple(r) for r in plain.collect()] == [("ECATEPEC DE MORELOS", "LINDAVISTA"), ("TECAMAC", "AMPL ALAMOS"), (None, None)]


def test_choropleth_layer_has_the_map_and_its_stored_boundaries(spark, medium):
    shapes = {r.cvegeo: r.polygons for r in tables.read_table(spark, medium, "municipalities").collect()}
    columns = ["year", "zone_id", "name", "nb_offers", "price_m2", "class_id"]
    layer = maps.choropleth_layer(spark, medium).collect()
    assert all(r.polygons == shapes[r.zone_id] for r in layer)
    wanted = maps.municipality_maps(spark, medium).select(*columns).withColumn("price_m2", F.round("price_m2", 6))
    assert sorted((*r[:4], round(r.price_m2, 6), r.class_id) for r in layer) == sorted(map(tuple, wanted.collect()))
