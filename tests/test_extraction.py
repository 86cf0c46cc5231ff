"""Page extraction: round trips through pages rendered from known rows, and the stored pages."""

from pyspark.sql import functions as F

from inmuebla.functions import html
from inmuebla.operators import extract as X
from inmuebla.plans import crawl

# Pages below are made up for the test; they follow each site's markup with unclosed tags,
# entities and scripts.
PAGE_A = """<html><head><script>if (a < b && c) { go(); }</script></head><body><div class="nav"><a href="/">x</a>
<span class="ui-pdp-subtitle">Casa en Venta</span>
<span class="andes-money-amount__currency-symbol">U$S</span><span class="andes-money-amount__fraction">1,250,000</span>
<p class="ui-pdp-media__title">Calle 1, Roma, Cuauht&eacute;moc, CDMX</p>
<img class="ui-vip-location__map" src="https://m.example/staticmap?center=19.4%2C-99.1&amp;zoom=16">
<table class="andes-table"><tr><th>Superficie</th><td><span class="andes-table__column--value">120 m²</span>
<tr><th>Construida</th><td><span class="andes-table__column--value">n/d m²</span></table>
<div><span class="ui-pdp-label">3 recámaras</span><span class="ui-pdp-label">1.5 baños</span></div>
<p class="ui-pdp-description__content">Linda   casa<br>con jard&iacute;n</p>
<span class="ui-pdp-seller__header__subtitle">Publicación #12345</span></body></html>"""

PAGE_B = """<html><body><ol class="breadcrumb"><li><a title="Inicio">I</a><li><a title="Venta">V</a>
<li><a title="Casa">C</a><li><a title="CDMX">E</a><li><a title="Cuauhtémoc">M</a><li><a title="Roma">R</a></ol>
<div class="price-items"><span>USD 250,000.50</span></div><h2 class="title-location"> Calle 2, Roma </h2>
<ul><li class="icon-feature"><i class="icon-stotal"></i> 130 m² tot.
<li class="icon-feature"><i class="icon-scubierta"></i> 90.5 m² cub.<li class="icon-feature"><i class="icon-bano"></i> 2 baños
<li class="icon-feature"><i class="icon-dormitorio"></i> 3 rec.<li class="icon-feature"><i class="icon-bano"></i> 3 baños</ul>
<h2 class="title-type-sup-property">Departamento · 130m²</h2>
<img id="static-map" src="https://m.example/map?markers=-19.5,-99.2&amp;key=k"><div id="longDescription">Texto</div></body></html>"""

PAGE_C = ("<html><body><h1>CASA - Col. Centro</h1><div id=\"escaparate_detalles_precio\">$ 1,793,660 MXN</div>"
          "<ul class=\"detalles\"><li>Superficie: 141 m²<li>Baños: 2.5<li>Recámaras: 4<li>Superficie: 150 m²"
          "<li>Delegación / Municipio: Villa X<li>Colonia: Centro</ul><p class=\"descripcion\">Hola</p>\n"
          "<script>\n\t\t\t\t\tcenter: {lat: 18.1, lng: -99.5},\n\t\t\t\t\t\tcenter: {lat: 1.0, lng: 1.0},\n"
          "\t\t\t\t\tcenter: {lat: -18.98999, lng: -99.507021},\n</script></body></html>")


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, source string, html string")


def test_layout_a_round_trip(spark):
    p = _pages(spark, [(1, "https://a.example/MLM-1", "A", PAGE_A)])
    r = X.parse_offers(p, "A").collect()[0]
    assert (r.id_offer, r.type, r.price, r.currency) == ("12345", "Casa en Venta", 1250000.0, "U$S")
    assert (r.colonia, r.municipio, r.estado) == ("Roma", "Cuauhtémoc", "CDMX")
    assert (r.lat, r.lng, r.surface_grnd, r.surface_good) == (19.4, -99.1, 120.0, None)
    assert (r.nb_room, r.nb_bathroom, r.desc_good) == ("3 recámaras", "1.5 baños", "Linda casacon jardín")
    assert r.has_map and r.has_surface


def test_layout_b_round_trip(spark):
    p = _pages(spark, [(2, "https://b.example/propiedades/depto-en-roma-700123.html", "B", PAGE_B)])
    r = X.parse_offers(p, "B").collect()[0]
    assert (r.id_offer, r.type, r.price, r.currency) == ("700123", "Departamento", 250000.0, "USD")
    assert (r.estado, r.municipio, r.colonia, r.adress) == ("CDMX", "Cuauhtémoc", "Roma", "Calle 2, Roma")
    assert (r.surface_grnd, r.surface_good, r.nb_bathroom, r.nb_room) == (130.0, 90.5, "3", "3")
    assert (r.lat, r.lng, r.desc_good) == (-19.5, -99.2, "Texto")


def test_layout_c_round_trip(spark):
    p = _pages(spark, [(3, "https://c.example/inmueble/PG%2000896092", "C", PAGE_C)])
    p = p.withColumn("center_line", X.c_center_line(F.col("html")))
    r = X.parse_layout_c(X.extract_fields(p, {"C": X.OFFER_FIELDS["C"]}, ["url", "page_id", "center_line"])).collect()[0]
    assert (r.id_offer, r.type, r.price, r.currency) == ("PG 00896092", "CASA", 1793660.0, "MXN")
    assert (r.surface_good, r.nb_bathroom, r.nb_room, r.municipio, r.colonia) == (150.0, "2.5", "4", "Villa X", "Centro")
    assert (r.lat, r.lng, r.surface_grnd) == (-18.98999, -99.507021, None)


def test_unclosed_items_and_pager():
    root = html.parse("<ul class='andes-pagination'><li><a href='/p1'>Anterior</a><li>2<li><a href='/p3'>3</a>"
                      "<li><a href='/p4'>Siguiente</a></ul>")
    got = html.extract(root, X.PAGER)
    assert got == {"pager_text": "Anterior23Siguiente", "pager_links": ["/p1", None, "/p3", "/p4"]}


def test_links_on_stored_pages_are_absolute(spark, small):
    links = crawl.discover_offer_links(spark, small)
    assert links.where(~F.col("offer_url").startswith("https://") | F.col("offer_url").contains("#")).count() == 0
    dup = links.groupBy("page_id", "position").count().where("count > 1").count()
    assert dup == 0


def test_result_page_counts_rule(spark, scratch):
    from datetime import datetime

    from inmuebla.sources.tables import LISTING_PAGES

    def page(pid, url, count):
        body = f'<h1 class="sc-1oqs0ed-0 guPmPw">{count} Casas en venta</h1>' if count is not None else "<h1>x</h1>"
        return (pid, url, "B", "results", datetime(2023, 3, 1), 200, f"<html><body>{body}</body></html>")

    # Search pages made up for the test: counts 0, 19, 20, 1.234 and none.
    rows = [page(1, "https://b.example/a-en-venta-en-x.html", "0"), page(2, "https://b.example/b-en-venta-en-y.html", "19"),
            page(3, "https://b.example/c-en-venta-en-z.html", "20"), page(4, "https://b.example/d-en-venta-en-w.html", "1.234"),
            page(5, "https://b.example/e-en-venta-en-v.html", None),
            page(6, "https://b.example/c-en-venta-en-z-pagina-2.html", "20")]
    spark.createDataFrame(rows, LISTING_PAGES).write.parquet(f"{scratch}/listing_pages.parquet")
    got = crawl.result_page_counts(spark, scratch).collect()
    per = {}
    for r in got:
        per.setdefault(r.search_url, []).append((r.page_no, r.page_url))
    assert {k.split("/")[-1]: len(v) for k, v in per.items()} == {
        "a-en-venta-en-x.html": 1, "b-en-venta-en-y.html": 1, "c-en-venta-en-z.html": 2, "d-en-venta-en-w.html": 62}
    assert sorted(per["https://b.example/c-en-venta-en-z.html"]) == [
        (1, "https://b.example/c-en-venta-en-z.html"), (2, "https://b.example/c-en-venta-en-z-pagina-2.html")]
