"""Crawl jobs on small hand-made pages, readers of many files, and positions. All pages are made up."""

import datetime
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from inmuebla.functions import html
from inmuebla.operators import ranking
from inmuebla.plans import crawl, maps
from inmuebla.sources import tables

DAY = datetime.datetime(2023, 3, 1, tzinfo=datetime.timezone.utc)
C_SEARCH = "https://www.gamma-casas.example/buscar/venta/edoval/"


def stored(spark, folder, rows):
    """``listing_pages`` of (url, source, kind, status, html); later rows were fetched later."""
    data = [(i, url, source, kind, DAY + datetime.timedelta(hours=i), status, page)
            for i, (url, source, kind, status, page) in enumerate(rows, 1)]
    spark.createDataFrame(data, tables.LISTING_PAGES).write.parquet(f"{folder}/listing_pages.parquet")
    return folder


def counted(n):
    return f'<div class="risultati">Resultados <strong>{n}</strong></div>'


def test_request_holds_all_results_of_a_state(spark, scratch):
    folder = stored(spark, scratch, [
        (C_SEARCH + "uno?p=1", "C", "results", 200, counted(4)),
        (C_SEARCH + "uno?p=1", "C", "results", 200, counted(7)),
        (C_SEARCH + "dos", "C", "results", 200, counted(30)),
        (C_SEARCH.replace("venta", "renta") + "dos", "C", "results", 0, None),
        ("https://www.gamma-casas.example/", "C", "results", 200, counted(99)),
    ])
    got = {(r["mode"], r.estado): r for r in crawl.search_requests_layout_c(spark, folder).collect()}
    assert {k: r.page_size for k, r in got.items()} == {("VENTA", "EDOVAL"): 37, ("RENTA", "EDOVAL"): 10}
    form = got["VENTA", "EDOVAL"].form
    assert len(form) == 20 and form["resultados_por_pagina"] == "37" and form["busca_motivo"] == "VENTA"


def test_place_without_a_loaded_page_is_reported(spark, scratch):
    folder = stored(spark, scratch, [(C_SEARCH + "uno", "C", "results", 0, None), (C_SEARCH + "dos", "C", "results", 200, counted(3))])
    got = {r.place: (r.n_pages, r.advertised, r.n_links, r.n_fetched) for r in crawl.crawl_completeness(spark, folder).collect()}
    assert got == {"uno": (1, None, 0, 0), "dos": (1, 3, 0, 0)}


@pytest.mark.parametrize("odd", ["<![foo]>", "<![CDATA[x]]>", "<!DOCTYPE html [<!x>]>", "<![if !IE]>", "<!>", "</>", "<?php x ?>", "<!-- -- >", "&#xZZ;"])
def test_odd_declarations_hide_nothing(odd):
    tree = html.parse(f"<p>one</p>{odd}<b>two</b><!-- end -->")
    assert [n.raw_text() for n in tree.walk() if n.tag == "b"] == ["two"]


def test_positions_with_extra_columns_and_no_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(300_000).select((F.col("id") % 1000).alias("v"), F.concat(F.lit("x"), "id").alias("extra"))
        got = ranking.with_positions(rows, ["v"], num_partitions=7)
        n, low, high, distinct = got.agg(F.count("pos"), F.min("pos"), F.max("pos"), F.count_distinct("pos")).first()
        assert (n, low, high, distinct) == (300_000, 1, 300_000, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_legacy_rows_are_numbered_within_each_of_many_files(spark, scratch):
    names = tables.LEGACY_LISTINGS.fieldNames()
    os.mkdir(f"{scratch}/text")
    for f in range(20):
        with open(f"{scratch}/text/{f:02}.csv", "w", encoding="utf-8") as out:
            out.write(";".join(names) + "\n")
            out.writelines(f"{f}-{i}" + ";" * (len(names) - 1) + "\n" for i in range(25))
    rows = tables.read_legacy_csv(spark, f"{scratch}/text").collect()
    assert len(rows) == 500 and all(r.row_index == int(r.alfaclave.split("-")[1]) for r in rows)


def test_offer_counts_share_one_scale(spark, medium):
    rows = maps.cross_year_offer_counts(spark, medium).toPandas()
    levels = np.round(np.quantile(rows[rows.year == 2023].nb_offers, [k / 6 for k in range(6)]))
    assert (rows.class_id == 1 + (rows.nb_offers.to_numpy()[:, None] >= levels[1:]).sum(1)).all()
    assert rows[rows.class_id == 1].class_label.eq(f"1. Entre {levels[0]:.0f} et {levels[1]:.0f} offres").all()


@pytest.mark.parametrize("job", [maps.adaptive_grid_maps_by_type, maps.tract_maps_by_type])
def test_types_have_scales_of_their_own(spark, medium, job):
    rows = job(spark, medium).toPandas()
    assert len(rows) and set(rows.type) <= {"Casa en Venta", "Departamento en Venta"}
    for (_, metric), own in rows.groupby(["type", "metric"]):
        levels = np.round(np.quantile(own[own.year == 2023].value, [k / 6 for k in range(1, 6)]), -2 if metric == "price_m2" else 0)
        classes = 1 + (own.value.to_numpy()[:, None] >= levels).sum(1)
        if "class_label" in own:
            classes[own.nb_offers < 3] = 0
        assert (own.class_id == classes).all()


@pytest.mark.parametrize("job", [crawl.extract_layout_a_offers, crawl.extract_layout_b_offers, crawl.extract_layout_c_offers,
                                 crawl.incomplete_captures, crawl.resume_offer_collection, crawl.result_page_counts])
def test_no_page_is_shuffled(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan()
    above = [line for line in plan.toString().splitlines() if "html#" in line and ("Window" in line or "Join" in line or "Aggregate" in line)]
    assert not above


def test_page_jobs_run_where_workers_lack_the_package(small):
    """Another process in another folder, with the package on its own path but not on the workers'."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (f"import sys; sys.path.insert(0, {root!r})\n"
            "from inmuebla.session import build_session\nfrom inmuebla.plans import crawl\n"
            f"print('rows', crawl.extract_layout_a_offers(build_session('local[2]', 2), {small!r}).count())")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd="/", env=env, capture_output=True, text=True, timeout=300)
    assert "rows" in done.stdout, done.stderr[-2000:]
