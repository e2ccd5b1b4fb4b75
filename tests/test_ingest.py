"""JSON log scan, quarantine and the daily ingest job, checked against a
plain-Python reading of the same lines."""

from __future__ import annotations

import json
import os
from collections import Counter

import pandas as pd
import pytest

from adlens.plans import ingest
from adlens.schemas import RAW_COLUMNS
from adlens.sources import tables
from tests.compare import assert_frames_match, duckdb_result
from tests.json_reference import read_line

SAMPLE = ["uuid", "reqhour", "adprice", "winprice", "iswin", "age", "appname"]


def _expected_lines(data_dir):
    lines = duckdb_result("SELECT line_id, batch_day, line FROM ad_log_lines", data_dir)
    out = []
    for r in lines.itertuples(index=False):
        reason, fields = read_line(r.line)
        out.append((r.line_id, r.batch_day, r.line, reason, fields))
    return out


def test_scan_typed_fields_match_python_reading(spark, sf001):
    exp = _expected_lines(sf001)
    rows = []
    for lid, day, line, reason, fields in exp:
        if reason == "blank":
            continue
        corrupt = reason in ("malformed", "bad_type")
        rows.append([lid, day, line if corrupt else None] + [None if corrupt else fields[c] for c in SAMPLE])
    expected = pd.DataFrame(rows, columns=["line_id", "batch_day", "corrupt_record"] + SAMPLE)
    assert_frames_match(ingest.json_log_scan(spark, sf001).toPandas(), expected)


def test_reject_quarantine_and_summary(spark, sf001):
    exp = _expected_lines(sf001)
    rejects = ingest.json_reject_quarantine(spark, sf001).toPandas()
    expected = pd.DataFrame(
        [(lid, day, reason, line) for lid, day, line, reason, _ in exp if reason not in (None, "blank")],
        columns=["line_id", "batch_day", "reason", "line"],
    )
    assert_frames_match(rejects, expected)
    summary = {r.batch_day: r for r in ingest.reject_summary(spark, sf001).collect()}
    for day, s in summary.items():
        day_rows = [e for e in exp if e[1] == day]
        assert s.lines == len(day_rows)
        assert s.blank == sum(1 for e in day_rows if e[3] == "blank")
        assert s.malformed == sum(1 for e in day_rows if e[3] == "malformed")
        assert s.bad_type == sum(1 for e in day_rows if e[3] == "bad_type")
        assert s.null_uuid == sum(1 for e in day_rows if e[3] == "null_uuid")
        assert s.accepted == sum(1 for e in day_rows if e[3] is None)
        assert s.distinct_uuids == len({e[4]["uuid"] for e in day_rows if e[3] is None})


def expected_ingest(data_dir, days=None):
    """Accepted lines reduced to the highest line_id per (day, uuid), enriched in DuckDB."""
    best = {}
    for lid, day, _line, reason, fields in _expected_lines(data_dir):
        if reason is not None or (days and day not in days):
            continue
        key = (day, fields["uuid"])
        if key not in best or lid > best[key][0]:
            best[key] = (lid, fields)
    rows = pd.DataFrame(
        [(day, uuid, lid, f["ip"], f["reqhour"], f["adprice"], f["winprice"], f["iswin"], f["age"]) for (day, uuid), (lid, f) in best.items()],
        columns=["dt", "uuid", "line_id", "ip", "reqhour", "adprice", "winprice", "iswin", "age"],
    )
    import duckdb

    con = duckdb.connect()
    con.register("accepted", rows)
    for t in ["ip_region", "ip_geo"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    from adlens.plans.lookups import _ip_num_reference

    return con.execute(f"""
        WITH a AS (SELECT *, {_ip_num_reference('ip')} AS ip_num FROM accepted)
        SELECT dt, uuid, line_id, reqhour, adprice, winprice, iswin, age,
               string_split(r.region_path, '|')[3] AS region, string_split(r.region_path, '|')[4] AS city,
               CAST(g.longitude AS DOUBLE) AS longitude, CAST(g.latitude AS DOUBLE) AS latitude
        FROM a LEFT JOIN ip_region r ON ip_num BETWEEN r.ip_start AND r.ip_end
               LEFT JOIN ip_geo g ON ip_num BETWEEN g.ip_start AND g.ip_end""").df()


def test_ingest_job_one_day(spark, sf001, scratch):
    got = ingest.ingest_job(spark, sf001, day="20260513", table_path=f"{scratch}/ods", rejects_path=f"{scratch}/rej")
    assert_frames_match(got.toPandas(), expected_ingest(sf001, {"20260513"}))
    again = ingest.ingest_job(spark, sf001, day="20260513", table_path=f"{scratch}/ods", rejects_path=f"{scratch}/rej")
    assert_frames_match(again.toPandas(), expected_ingest(sf001, {"20260513"}))
    stored = tables.read_table(spark, f"{scratch}/ods")
    assert stored.columns[:2] == ["ingest_seq", "line_id"] and stored.columns[-1] == "dt"
    assert stored.columns[23:28] == ["ph", "longitude", "latitude", "region", "city"]
    assert len(stored.columns) == 94


def test_ingest_job_all_days(spark, odd):
    assert_frames_match(ingest.ingest_job(spark, odd).toPandas(), expected_ingest(odd))


LINES = {
    '{"uuid":"a"}{"uuid":"b"}': "malformed",
    '{"uuid":"a"} junk}': "malformed",
    '{"uuid":"a"},"x":{}': "malformed",
    '{"uuid":"a"},{"uuid":"b"}': "malformed",
    '{"uuid":"a"}] }': "malformed",
    "{'uuid':'a'}": "malformed",
    '{"uuid":"a","adprice":NaN}': "malformed",
    '{"uuid":"a","reqhour":09}': "malformed",
    '{"uuid":"a"': "malformed",
    "[]": "malformed",
    "5": "malformed",
    "null": "malformed",
    '{"uuid":"a","winprice":"12d"}': "bad_type",
    '{"uuid":"a","winprice":"NaN"}': "bad_type",
    '{"uuid":"a","appname":{"x":1}}': "bad_type",
    '{"uuid":"a","appname":[]}': "bad_type",
    '{"uuid":"a","reqhour":9.5}': "bad_type",
    '{"uuid":"a","reqhour":true}': "bad_type",
    '{"other":{"uuid":"a"}}': "null_uuid",
    ' {"uuid":"a","age":1.50,"appname":"{\\"x\\": 1}","winprice":"1.5e1","reqhour":"09","city":[1,{"a":"]"}]} ': None,
    '{"\\u0075uid":"=\\\\","age":-2E+3,"appname":"a:1, \\"b\\":2","winprice":5,"title":"","sex":true}': None,
}


def _json_type(value) -> str:
    for kind, name in ((type(None), "null"), (bool, "boolean"), ((int, float), "number"), (str, "string"), (dict, "object")):
        if isinstance(value, kind):
            return name
    return "array"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_field_types_match_python_reading(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    expected = Counter()
    for line in duckdb_result("SELECT batch_day, line FROM ad_log_lines", folder).itertuples(index=False):
        if read_line(line.line)[0] not in ("blank", "malformed"):
            expected.update((line.batch_day, field, _json_type(value)) for field, value in json.loads(line.line).items())
    found = ingest.log_field_drift(spark, folder).collect()
    assert {(r["batch_day"], r["field"], r["json_type"]): r["lines"] for r in found} == expected
    assert {r["field"] for r in found if r["known"]} == {r["field"] for r in found} & set(RAW_COLUMNS)
