"""Analytics queries against DuckDB reference SQL; approximate queries
against the exact answers within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from adlens.plans import analytics as a
from tests.compare import assert_matches_reference, duckdb_result

CASES = [
    (a.city_share_of_region, a.CITY_SHARE_OF_REGION_REFERENCE_SQL),
    (a.day_over_day_kpi_change, a.DAY_OVER_DAY_KPI_CHANGE_REFERENCE_SQL),
    (a.city_centroids, a.CITY_CENTROIDS_REFERENCE_SQL),
    (a.geo_grid_traffic, a.GEO_GRID_TRAFFIC_REFERENCE_SQL),
    (a.bid_price_histogram, a.BID_PRICE_HISTOGRAM_REFERENCE_SQL),
    (a.session_summary, a.SESSION_SUMMARY_REFERENCE_SQL),
    (a.user_daily_activity, a.USER_DAILY_ACTIVITY_REFERENCE_SQL),
    (a.suspicious_ip_traffic, a.SUSPICIOUS_IP_TRAFFIC_REFERENCE_SQL),
    (a.exact_distinct_devices_per_city, a.EXACT_DISTINCT_DEVICES_PER_CITY_REFERENCE_SQL),
    (a.win_rate_anomaly, a.WIN_RATE_ANOMALY_REFERENCE_SQL),
    (a.device_retention, a.DEVICE_RETENTION_REFERENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_analytics_matches_reference(spark, sf001, query, sql):
    assert_matches_reference(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_analytics_matches_reference_odd(spark, odd, query, sql):
    assert_matches_reference(query(spark, odd), sql, odd)


def test_approx_devices_within_five_percent(spark, sf001):
    exact = {(r.region, r.city): r.devices for r in a.exact_distinct_devices_per_city(spark, sf001).collect()}
    approx = {(r.region, r.city): r.devices_approx for r in a.approx_distinct_devices_per_city(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, v, approx[k])


def test_approx_users_within_three_percent(spark, sf001):
    sql = """
    SELECT batch_day, count(DISTINCT CASE WHEN length(userid) > 0 THEN userid END) AS users,
           count(DISTINCT coalesce(""" + ", ".join(
        f"CASE WHEN {c} IS NOT NULL AND NOT (regexp_full_match({c}, '[0:\\-]*') OR {c} = '02:00:00:00:00:00') THEN {c} END"
        for c in ["imei", "idfa", "androidid", "mac", "openudid"]
    ) + """)) AS devices
    FROM ad_events GROUP BY batch_day"""
    exact = {r.batch_day: (r.users, r.devices) for r in duckdb_result(sql, sf001).itertuples()}
    got = {r.batch_day: (r.users_approx, r.devices_approx) for r in a.approx_distinct_users_per_day(spark, sf001).collect()}
    assert exact.keys() == got.keys()
    for day, (u, d) in exact.items():
        assert abs(got[day][0] - u) <= 0.03 * u and abs(got[day][1] - d) <= 0.03 * d


def test_win_price_quantiles_rank_bounds(spark, sf001):
    sql = """SELECT region, list_sort(list(winprice)) AS prices FROM (
        SELECT * EXCLUDE (region), coalesce(region, 'unknown') AS region FROM ods) WHERE iswin = 1 AND winprice IS NOT NULL
        GROUP BY region"""
    from adlens.plans.ods import ods_reference_sql

    exact = {r.region: list(r.prices) for r in duckdb_result(ods_reference_sql(sql), sf001).itertuples()}
    got = a.win_price_quantiles(spark, sf001).collect()
    assert {r.region for r in got} == exact.keys()
    for r in got:
        prices = exact[r.region]
        n = len(prices)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert v in prices[lo - 1 : hi], (r.region, q, v)


def test_top_apps_cover_heavy_hitters(spark, sf001):
    sql = "SELECT appid, count(*) AS c FROM ad_events WHERE appid IS NOT NULL GROUP BY appid ORDER BY c DESC, appid"
    exact = duckdb_result(sql, sf001)
    total = int(exact["c"].sum())
    true = dict(zip(exact["appid"], exact["c"]))
    got = {r.appid: r.est_events for r in a.approx_top_apps(spark, sf001).collect()}
    assert len(got) == min(20, len(true))
    kth = int(exact["c"].iloc[min(20, len(exact)) - 1])
    for app, c in true.items():
        if c > kth + 0.01 * total:
            assert app in got
    for app, est in got.items():
        assert abs(est - true[app]) <= 0.005 * total
