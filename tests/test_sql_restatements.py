"""Spark jobs against independent DuckDB restatements over the stored tables."""

import pytest
from pyspark.sql import functions as F

from inmuebla.plans import cleaning, cleaning_sql, crawl, crawl_sql, maps, maps_sql, reports, reports_sql
from tests.sqlcheck import assert_same

CASES = [
    ("harmonize_listings", cleaning.harmonized_sites, cleaning_sql.HARMONIZED_SITES_SQL, ["row_seq"]),
    ("harmonize_legacy_listings", cleaning.harmonized_legacy, cleaning_sql.HARMONIZED_LEGACY_SQL, ["row_seq"]),
    ("clean_validate_sales", cleaning.validated_sales, cleaning_sql.VALIDATED_SALES_SQL, ["source", "row_seq"]),
    ("clean_validate_rentals", cleaning.validated_rentals, cleaning_sql.VALIDATED_RENTALS_SQL, ["source", "row_seq"]),
    ("type_mix_by_municipality", reports.type_mix_by_municipality, cleaning_sql.TYPE_MIX_SQL, ["year", "mun_reel"]),
    ("source_coverage_by_municipality", reports.source_coverage_by_municipality, cleaning_sql.SOURCE_COVERAGE_SQL,
     ["year", "mun_reel", "source"]),
    ("summarize_metric", reports.summarize_metric, cleaning_sql.SUMMARY_SQL, ["year", "source"]),
    ("point_layer_export", reports.point_layer_export, cleaning_sql.POINT_LAYER_SQL, ["source", "row_seq"]),
    ("names_by_municipality", reports.names_by_municipality, reports_sql.NAMES_BY_MUNICIPALITY_SQL, ["mun_name"]),
    ("relisted_offers", reports.relisted_offers, reports_sql.RELISTED_OFFERS_SQL, ["source", "id_offer"]),
    ("cross_source_duplicates", reports.cross_source_duplicates, reports_sql.CROSS_SOURCE_DUPLICATES_SQL,
     ["desc_good", "municipio", "surface_grnd"]),
    ("search_urls_layout_a", crawl.search_urls_layout_a, crawl_sql.SEARCH_URLS_A_SQL, ["url"]),
    ("search_urls_layout_b", crawl.search_urls_layout_b, crawl_sql.SEARCH_URLS_B_SQL, ["url"]),
    ("uncovered_places", crawl.uncovered_places, crawl_sql.UNCOVERED_PLACES_SQL, ["row_seq"]),
    ("points_in_municipalities", reports.points_in_municipalities, maps_sql.POINTS_IN_MUNICIPALITIES_SQL,
     ["source", "row_seq", "zone_id"]),
    ("locate_neighborhoods", reports.locate_neighborhoods, maps_sql.LOCATE_NEIGHBORHOODS_SQL, ["source", "row_seq"]),
    ("declared_vs_located_municipality", reports.declared_vs_located_municipality, maps_sql.DECLARED_VS_LOCATED_SQL,
     ["year", "declared", "located"]),
    ("municipality_maps", maps.municipality_maps, maps_sql.MUNICIPALITY_MAPS_SQL, ["year", "zone_id"]),
    ("tract_maps", maps.tract_maps, maps_sql.TRACT_MAPS_SQL, ["year", "zone_id"]),
    ("neighborhood_maps", maps.neighborhood_maps, maps_sql.NEIGHBORHOOD_MAPS_SQL, ["year", "zone_id"]),
    ("regular_grid_maps", maps.regular_grid_maps, maps_sql.REGULAR_GRID_MAPS_SQL,
     ["year", "cell_size", "ix", "iy", "metric"]),
    ("quantile_breaks", maps.quantile_breaks, maps_sql.QUANTILE_BREAKS_SQL, ["year", "metric", "k"]),
    ("house_price_m2_grid", maps.house_price_m2_grid, maps_sql.HOUSE_PRICE_M2_GRID_SQL, ["ix", "iy"]),
    ("make_grid", maps.make_grid, maps_sql.MAKE_GRID_SQL, ["grid_id"]),
    ("adaptive_grid_leaves", maps.adaptive_grid_leaves, maps_sql.ADAPTIVE_GRID_LEAVES_SQL,
     ["year", "cell_size", "ix", "iy"]),
    ("child_cells", maps.child_cells, maps_sql.CHILD_CELLS_SQL, ["ix", "iy"]),
    ("cross_year_grid_comparison", maps.cross_year_grid_comparison, maps_sql.CROSS_YEAR_GRID_SQL, ["year", "ix", "iy"]),
    ("class_transition_matrix", maps.class_transition_matrix, maps_sql.CLASS_TRANSITION_SQL,
     ["class_2015", "class_2023"]),
    ("grid_price_change", maps.grid_price_change, maps_sql.GRID_PRICE_CHANGE_SQL, ["ix", "iy"]),
    ("class_histogram", maps.class_histogram, maps_sql.CLASS_HISTOGRAM_SQL, ["year", "cell_size", "metric", "class_id"]),
    ("municipality_price_change", maps.municipality_price_change, maps_sql.MUNICIPALITY_PRICE_CHANGE_SQL, ["zone_id"]),
    ("rejected_offers_with_reason", cleaning.rejected_offers, cleaning_sql.REJECTED_OFFERS_SQL, ["source", "row_seq"]),
    ("attrition_report", cleaning.attrition, cleaning_sql.ATTRITION_SQL, ["source"]),
    ("validation_report", cleaning.validation_summary, cleaning_sql.VALIDATION_REPORT_SQL, ["source"]),
    ("price_m2_by_municipality_type", reports.price_m2_by_municipality_type,
     reports_sql.PRICE_M2_BY_MUNICIPALITY_TYPE_SQL, ["year", "mun_reel", "type"]),
    ("gross_rental_yield_by_municipality", reports.gross_rental_yield_by_municipality,
     reports_sql.GROSS_RENTAL_YIELD_SQL, ["mun_reel"]),
    ("price_outliers_by_municipality", reports.price_outliers_by_municipality, reports_sql.PRICE_OUTLIERS_SQL,
     ["source", "row_seq"]),
    ("number_rows", reports.number_rows, reports_sql.NUMBER_ROWS_SQL, ["source", "row_seq"]),
    ("clean_validate_neighborhoods", reports.clean_validate_neighborhoods, maps_sql.CLEAN_VALIDATE_NEIGHBORHOODS_SQL,
     ["source", "row_seq"]),
    ("neighborhood_mismatch_report", reports.neighborhood_mismatch_report, maps_sql.NEIGHBORHOOD_MISMATCH_SQL,
     ["year", "mun_reel"]),
    ("transect_listings", reports.transect_listings, maps_sql.TRANSECT_SQL, ["source", "row_seq"]),
    ("class_legend", maps.class_legend, maps_sql.CLASS_LEGEND_SQL, ["class_id"]),
    ("gradient_stops", maps.gradient_stops, maps_sql.GRADIENT_STOPS_SQL, ["k"]),
    ("adaptive_grid_maps", maps.adaptive_grid_maps, maps_sql.ADAPTIVE_GRID_MAPS_SQL, ["year", "cell_size", "ix", "iy", "metric"]),
    ("top_dense_cells", maps.top_dense_cells, maps_sql.TOP_DENSE_CELLS_SQL, ["year", "rank"]),
    ("listing_quality_profile", reports.listing_quality_profile, reports_sql.LISTING_QUALITY_PROFILE_SQL,
     ["source", "column_name"]),
    ("prepare_zone_layers", cleaning.zone_layers, maps_sql.PREPARE_ZONE_LAYERS_SQL, ["layer", "zone_id"]),
    ("tract_price_change", maps.tract_price_change, maps_sql.TRACT_PRICE_CHANGE_SQL, ["zone_id"]),
    ("monthly_price_m2_by_municipality", reports.monthly_price_m2_by_municipality, reports_sql.MONTHLY_PRICE_M2_SQL,
     ["mun_reel", "month"]),
]

DENSE = [c for c in CASES if c[0] in ("adaptive_grid_leaves", "child_cells", "adaptive_grid_maps", "top_dense_cells")]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, key, scale):
    d = f"{data_root}/{scale}"
    assert_same(job(spark, d), sql, d, key)


@pytest.mark.parametrize("name,job,sql,key", DENSE, ids=[c[0] for c in DENSE])
def test_dense_grids_match_sql(spark, data_root, name, job, sql, key):
    d = f"{data_root}/sf0.1"
    assert_same(job(spark, d), sql, d, key)
