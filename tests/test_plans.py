"""Physical plans: no nested-loop joins of points with zones, no Python outside page parsing,
pruned scans, and the core jobs run on tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from inmuebla.plans import cleaning, crawl, maps, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.points_in_municipalities, reports.locate_neighborhoods,
                                 maps.tract_maps, cleaning.validated_sales])
def test_spatial_joins_are_equi_joins(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [cleaning.validated_sales, maps.regular_grid_maps, reports.summarize_metric])
def test_no_python_in_listing_jobs(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_page_jobs_use_one_python_pass(spark, small):
    plan = plan_of(crawl.extract_layout_a_offers(spark, small))
    assert plan.count("MapInPandas") == 1


def test_cleaning_scan_is_pruned(spark, small):
    plan = plan_of(cleaning.validated_sales(spark, small))
    raw_scan = next(line for line in plan.split("\n") if "FileScan parquet" in line and "row_seq" in line)
    for unused in ("adress", "estado", "url", "fetched_at"):
        assert f"{unused}#" not in raw_scan.split("]")[0]


@pytest.mark.parametrize("job", [cleaning.harmonized_sites, cleaning.harmonized_legacy, cleaning.validated_sales,
                                 cleaning.rejected_offers, maps.house_price_m2_grid, maps.adaptive_grid_leaves,
                                 reports.locate_neighborhoods, reports.duplicate_offer_groups,
                                 crawl.discover_offer_links, crawl.extract_layout_b_offers])
def test_odd_tables(spark, data_root, job):
    job(spark, os.path.join(data_root, "odd")).collect()
