"""Physical plan shapes of the main queries: joins, shuffles, pruning, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from adlens.plans import analytics, lookups, reports


def _explain(df, mode: str) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def _plan(df) -> str:
    return _explain(df, "simple")


def _formatted(df) -> str:
    return _explain(df, "formatted")


NO_PYTHON = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]
NO_LOOPS = ["BroadcastNestedLoopJoin", "CartesianProduct"]


@pytest.mark.parametrize(
    "query",
    [reports.ads_region_report, reports.kpi_report_unfiltered, reports.region_city_count, lookups.ip_enrich,
     analytics.city_centroids, reports.kpi_grouping_sets],
    ids=lambda q: q.__name__,
)
def test_no_python_and_no_nested_loops(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for bad in NO_PYTHON + NO_LOOPS:
        assert bad not in plan, bad
    assert "BroadcastHashJoin" in plan


def test_flagship_plan_shape(spark, sf0001):
    text = _formatted(reports.ads_region_report(spark, sf0001))
    shuffles = re.findall(r"Arguments: hashpartitioning\(", text)
    assert len(shuffles) == 2, text  # the (batch_day, uuid) dedupe and the (region, city) aggregate
    scan = re.search(r"Scan parquet.*?ad_events\.parquet.*?ReadSchema: (struct<[^\n]*>)", text, re.S)
    assert scan is not None
    schema = scan.group(1)
    for unused in ["title", "keywords", "storeurl", "imei", "appname"]:
        assert f"{unused}:" not in schema, schema
    assert "IsNotNull(uuid)" in text
    assert "WindowGroupLimit" in text  # map-side top-1 per key before the shuffle


def test_range_join_large_table_path_plan(spark, sf0001):
    from pyspark.sql import functions as F

    from adlens.functions.ip import ipv4_to_long
    from adlens.operators.enrich import region_ranges
    from adlens.operators.range_join import range_join
    from adlens.sources import landed

    events = landed.ad_events(spark, sf0001).select("ip").withColumn("ip_num", ipv4_to_long("ip"))
    ranges = region_ranges(landed.ip_region(spark, sf0001))
    joined = range_join(events, "ip_num", ranges, ["region"], broadcast_row_limit=0)
    plan = _plan(joined)
    for bad in NO_LOOPS + NO_PYTHON:
        assert bad not in plan, bad
    assert "HashAggregate" in plan  # distinct keys are collapsed before the shuffle join
    assert joined.count() == events.count()
    assert joined.where(F.col("ip_num").isNotNull() & F.col("region").isNull()).count() == (
        range_join(events, "ip_num", ranges, ["region"]).where(F.col("ip_num").isNotNull() & F.col("region").isNull()).count()
    )
