"""IP parsing, range lookups and range-table checks."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from adlens.functions.ip import city_of, ipv4_to_long, region_of
from adlens.operators.range_join import range_join
from adlens.plans import lookups
from tests.compare import assert_matches_reference

CASES = [
    (lookups.ipv4_to_long, lookups.IPV4_TO_LONG_REFERENCE_SQL),
    (lookups.region_path_split, lookups.REGION_PATH_SPLIT_REFERENCE_SQL),
    (lookups.ip_region_lookup, lookups.IP_REGION_LOOKUP_REFERENCE_SQL),
    (lookups.ip_geo_lookup, lookups.IP_GEO_LOOKUP_REFERENCE_SQL),
    (lookups.ip_enrich, lookups.IP_ENRICH_REFERENCE_SQL),
    (lookups.ip_range_validation, lookups.IP_RANGE_VALIDATION_REFERENCE_SQL),
    (lookups.ip_region_compact, lookups.IP_REGION_COMPACT_REFERENCE_SQL),
    (lookups.unmatched_ip_report, lookups.UNMATCHED_IP_REPORT_REFERENCE_SQL),
    (lookups.ip_quality_audit, lookups.IP_QUALITY_AUDIT_REFERENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_lookup_matches_reference(spark, sf001, query, sql):
    assert_matches_reference(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_lookup_matches_reference_odd(spark, odd, query, sql):
    assert_matches_reference(query(spark, odd), sql, odd)


IP_CASES = [
    ("1.0.0.0", 16777216),
    ("1.0.0.255", 16777471),
    ("0.0.0.0", 0),
    ("255.255.255.255", 4294967295),
    ("001.002.003.004", 16909060),
    ("1.0.0.256", None),
    ("256.1.1.1", None),
    ("1.2.3", None),
    ("1.2.3.4.5", None),
    (" 1.2.3.4", None),
    ("1.2.3.4 ", None),
    ("1.2.3.4\n", None),
    ("+1.2.3.4", None),
    ("1.2.3.-4", None),
    ("a.b.c.d", None),
    ("::1", None),
    ("1.2.3.٤", None),  # an Arabic-Indic digit is not an ASCII digit
    ("", None),
    (None, None),
]


def test_ipv4_to_long_edge_cases(spark):
    df = spark.createDataFrame(IP_CASES, "ip string, expected bigint")
    got = df.select("ip", "expected", ipv4_to_long("ip").alias("n")).collect()
    for r in got:
        assert r["n"] == r["expected"], (r["ip"], r["n"], r["expected"])


def test_region_path_fields(spark):
    df = spark.createDataFrame(
        [("C|0|Prov|City|ISP",), ("C|0|Prov",), ("C|0",), ("C|0|Prov|City |ISP",), ("C|0|0|0|0",)], "p string"
    )
    got = [(r[0], r[1]) for r in df.select(region_of("p"), city_of("p")).collect()]
    assert got == [("Prov", "City"), ("Prov", None), (None, None), ("Prov", "City "), ("0", "0")]


def _lookup_cases(spark):
    ranges = spark.createDataFrame(
        [(16777216, 16777471, "A"), (16777728, 16908287, "B")], "ip_start bigint, ip_end bigint, name string"
    )
    keys = spark.createDataFrame(
        [
            (16777216, "A"),
            (16777471, "A"),
            (16777472, None),
            (16777728, "B"),
            (16908287, "B"),
            (0, None),
            (4294967295, None),
            (None, None),
        ],
        "k bigint, expected string",
    )
    return ranges, keys


@pytest.mark.parametrize("limit", [10_000, 0])
def test_range_join_bounds_both_strategies(spark, limit):
    ranges, keys = _lookup_cases(spark)
    out = range_join(keys, "k", ranges, ["name"], broadcast_row_limit=limit)
    rows = out.collect()
    assert len(rows) == keys.count()
    for r in rows:
        assert r["name"] == r["expected"], (r["k"], r["name"])


def test_range_join_plan_has_no_nested_loop(spark, sf001):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        lookups.ip_enrich(spark, sf001).explain()
    plan = buf.getvalue()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_range_join_keeps_row_count_with_repeated_hot_key(spark):
    ranges, _ = _lookup_cases(spark)
    hot = spark.range(5000).select(F.lit(16777300).alias("k"))
    assert range_join(hot, "k", ranges, ["name"]).where(F.col("name") == "A").count() == 5000
    assert range_join(hot, "k", ranges, ["name"], broadcast_row_limit=0).where(F.col("name") == "A").count() == 5000
