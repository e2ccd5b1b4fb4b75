"""KPI and traffic reports against independent DuckDB reference SQL."""

from __future__ import annotations

import pytest

from adlens.plans import reports
from tests.compare import assert_matches_reference

CASES = [
    (reports.ads_region_report, reports.ADS_REGION_REPORT_REFERENCE_SQL),
    (reports.sql_report, reports.ADS_REGION_REPORT_REFERENCE_SQL),
    (reports.kpi_report_unfiltered, reports.KPI_REPORT_UNFILTERED_REFERENCE_SQL),
    (reports.region_city_count, reports.REGION_CITY_COUNT_REFERENCE_SQL),
    (reports.hourly_kpi_report, reports.HOURLY_KPI_REPORT_REFERENCE_SQL),
    (reports.app_kpi_report, reports.APP_KPI_REPORT_REFERENCE_SQL),
    (reports.adspace_kpi_report, reports.ADSPACE_KPI_REPORT_REFERENCE_SQL),
    (reports.isp_network_kpi_report, reports.ISP_NETWORK_KPI_REPORT_REFERENCE_SQL),
    (reports.device_os_kpi_report, reports.DEVICE_OS_KPI_REPORT_REFERENCE_SQL),
    (reports.kpi_region_rollup, reports.KPI_REGION_ROLLUP_REFERENCE_SQL),
    (reports.kpi_grouping_sets, reports.KPI_GROUPING_SETS_REFERENCE_SQL),
    (reports.paid_event_prices, reports.PAID_EVENT_PRICES_REFERENCE_SQL),
    (reports.advertiser_order_spend, reports.ADVERTISER_ORDER_SPEND_REFERENCE_SQL),
    (reports.creative_click_report, reports.CREATIVE_CLICK_REPORT_REFERENCE_SQL),
    (reports.provider_traffic_mix, reports.PROVIDER_TRAFFIC_MIX_REFERENCE_SQL),
    (reports.top_cities_by_spend, reports.TOP_CITIES_BY_SPEND_REFERENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_reference_sf001(spark, sf001, query, sql):
    assert_matches_reference(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_reference_odd(spark, odd, query, sql):
    assert_matches_reference(query(spark, odd), sql, odd)
