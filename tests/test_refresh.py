"""The scheduled rebuild writes every output, and each equals its standalone job."""

from inmuebla.operators import cleaning as operators
from inmuebla.plans import cleaning, crawl, maps, refresh, reports


def test_refresh_outputs_match_jobs(spark, small, scratch):
    out = {r.output: r.rows for r in refresh.end_to_end_refresh(spark, small, f"{scratch}/run").collect()}
    assert out["validated_sales"] == cleaning.validated_sales(spark, small).count()
    assert out["validated_points_csv"] == out["validated_sales"] == out["points_geojson"]
    assert out["rejected_offers"] == cleaning.rejected_offers(spark, small).count()
    assert out["validated_rentals"] == cleaning.validated_rentals(spark, small).count()
    assert out["validated_neighborhood_points"] == reports.clean_validate_neighborhoods(spark, small).count()
    assert out["regular_grid_maps"] == maps.regular_grid_maps(spark, small).count()
    assert out["adaptive_grid_maps"] == maps.adaptive_grid_maps(spark, small).count()
    assert out["zone_maps_tract"] == maps.tract_maps(spark, small).count()
    assert out["offer_links"] == crawl.discover_offer_links(spark, small).count()
    assert out["extracted_offers"] == crawl.all_offers(spark, small).count()
    assert out["attrition_report"] == out["validation_report"] == 4


def test_refresh_cleans_sales_once_and_moves_no_descriptions(spark, small, scratch, monkeypatch):
    cleaned, moved = [], []
    clean, first = operators.clean_listings, operators.keep_first
    monkeypatch.setattr(operators, "clean_listings", lambda df, r=operators.SALES: cleaned.append(r) or clean(df, r))
    monkeypatch.setattr(operators, "keep_first", lambda df, key: moved.append(df.schema["desc_good"].dataType.typeName()) or first(df, key))
    refresh.end_to_end_refresh(spark, small, f"{scratch}/run")
    assert cleaned == [operators.RENTALS]
    assert moved == ["binary"] * 4


def test_sales_from_pages_reach_the_map(spark, medium, scratch):
    from inmuebla.plans import crawl, refresh

    points = refresh.validated_sales_from_pages(spark, medium, scratch).toPandas()
    raw = spark.read.parquet(f"{scratch}/raw_listings").toPandas()
    offers = crawl.all_offers(spark, medium).toPandas()
    assert set(raw.row_seq) == set(offers.page_id) and len(raw) == len(offers)
    assert 0 < len(points) < len(raw) and not points.duplicated(["source", "row_seq"]).any()
    urls = dict(zip(raw.row_seq, raw.url))
    assert all(urls[r.row_seq] == r.url for r in points.itertuples()) and points.mun_reel.notna().all()
