"""Landed-log audits against independent DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from adlens.functions.time import parse_event_time
from adlens.plans import audits
from tests.compare import assert_matches_reference

CASES = [
    (audits.uuid_dedupe_in_batch, audits.UUID_DEDUPE_IN_BATCH_REFERENCE_SQL),
    (audits.late_event_report, audits.LATE_EVENT_REPORT_REFERENCE_SQL),
    (audits.resend_audit, audits.RESEND_AUDIT_REFERENCE_SQL),
    (audits.device_id_coverage, audits.DEVICE_ID_COVERAGE_REFERENCE_SQL),
    (audits.column_null_profile, audits.COLUMN_NULL_PROFILE_REFERENCE_SQL),
    (audits.event_time_parse, audits.EVENT_TIME_PARSE_REFERENCE_SQL),
    (audits.event_time_consistency, audits.EVENT_TIME_CONSISTENCY_REFERENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_audit_matches_reference(spark, sf001, query, sql):
    assert_matches_reference(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_audit_matches_reference_odd(spark, odd, query, sql):
    assert_matches_reference(query(spark, odd), sql, odd)


def test_event_time_forms(spark):
    rows = [
        ("2026-05-11 13:08:18", dt.datetime(2026, 5, 11, 13, 8, 18)),
        ("2026-05-11T13:08:18", dt.datetime(2026, 5, 11, 13, 8, 18)),
        ("2026-02-30 10:00:00", None),
        ("2026-05-11 24:00:00", None),
        ("2026-05-11", None),
        ("2026-05-11 13:08:18.5", None),
        ("2026/05/11 13:08:18", None),
        (" 2026-05-11 13:08:18", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "t string, expected timestamp_ntz")
    for r in df.select("t", "expected", parse_event_time("t").alias("got")).collect():
        assert r["got"] == r["expected"], r
