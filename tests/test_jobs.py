"""Stored-table jobs: results against DuckDB reference SQL, plus the storage
guarantees (rerun, resume after a stop, staged swap, empty-day replace)."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlens.plans import jobs
from adlens.plans.ods import ods_reference_sql
from adlens.schemas import ODS_FIELDS
from adlens.sources import tables
from tests.compare import assert_frames_match, assert_matches_reference, duckdb_result
from tests.test_ingest import expected_ingest

CASES = [
    (jobs.ods_load_typed_log, jobs.ODS_LOAD_TYPED_LOG_REFERENCE_SQL),
    (jobs.ods_restart_after_stop, jobs.ODS_LOAD_TYPED_LOG_REFERENCE_SQL),
    (jobs.table_replace, jobs.TABLE_REPLACE_REFERENCE_SQL),
    (jobs.keyed_upsert, jobs.KEYED_UPSERT_REFERENCE_SQL),
    (jobs.region_report_job, jobs.REGION_REPORT_JOB_REFERENCE_SQL),
    (jobs.daily_snapshot, jobs.REGION_REPORT_JOB_REFERENCE_SQL),
    (jobs.daily_reports_job, jobs.DAILY_REPORTS_JOB_REFERENCE_SQL),
    (jobs.table_scan_if_exists, jobs.TABLE_SCAN_IF_EXISTS_REFERENCE_SQL),
    (jobs.ingest_limit_job, jobs.INGEST_LIMIT_JOB_REFERENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_job_matches_reference(spark, sf001, query, sql):
    assert_matches_reference(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_job_matches_reference_odd(spark, odd, query, sql):
    assert_matches_reference(query(spark, odd), sql, odd)


def _build(spark, data_dir, path, **kw):
    return jobs._build_from_landed(spark, data_dir, path, **kw)


def test_ods_rerun_and_resume(spark, sf0001, scratch):
    path = f"{scratch}/ods"
    assert _build(spark, sf0001, path, resume=True, max_days=3) == ["20260511", "20260512", "20260513"]

    def crash(event, day):
        if event == "committed" and day == "20260515":
            raise jobs.StopRequested("stop in the middle of the swaps")

    with pytest.raises(jobs.StopRequested):
        _build(spark, sf0001, path, resume=True, progress=crash)
    # Readers see all days of a run at once, so the stop came too late to lose any.
    assert tables.stored_days(spark, path) == {f"2026051{d}" for d in range(1, 8)}
    assert _build(spark, sf0001, path, resume=True) == []
    got = jobs.read_ods_table(spark, path).select("dt", "uuid", "ingest_seq", "region", "city", "longitude", "latitude")
    assert_matches_reference(got, jobs.ODS_LOAD_TYPED_LOG_REFERENCE_SQL, sf0001)
    before = jobs.read_ods_table(spark, path).toPandas()
    _build(spark, sf0001, path)
    assert_frames_match(jobs.read_ods_table(spark, path).toPandas(), before)


def test_stored_layout(spark, sf0001, scratch):
    _build(spark, sf0001, f"{scratch}/ods")
    stored = tables.read_table(spark, f"{scratch}/ods")
    assert stored.columns == ["ingest_seq", "line_id"] + [n for n, _ in ODS_FIELDS] + ["dt"]
    assert dict(stored.dtypes)["dt"] == "string"


def test_replace_table_keeps_old_table_when_write_fails(spark, scratch):
    path = f"{scratch}/t"
    tables.replace_table(spark.range(10), path)
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        tables.replace_table(failing, path)
    assert sorted(r.id for r in tables.read_table(spark, path).collect()) == list(range(10))
    tables.replace_table(tables.read_table(spark, path).where("id < 5"), path)
    assert sorted(r.id for r in tables.read_table(spark, path).collect()) == list(range(5))


def test_replace_days_empty_day_and_other_days(spark, scratch):
    path = f"{scratch}/r"
    df = spark.createDataFrame([("a", 1, "20260511"), ("b", 2, "20260512")], "k string, v int, dt string")
    tables.replace_days(df, path, ["20260511", "20260512"])
    tables.replace_days(df.where("false"), path, ["20260512"])
    got = tables.read_table(spark, path, "k string, v int, dt string").collect()
    assert [(r.k, r.dt) for r in got] == [("a", "20260511")]


def test_read_table_if_exists(spark, scratch):
    assert tables.read_table_if_exists(spark, f"{scratch}/missing") is None
    with open(f"{scratch}/not-parquet.parquet", "w") as f:
        f.write("plain text, not a parquet file")
    with pytest.raises(Exception):
        tables.read_table_if_exists(spark, f"{scratch}/not-parquet.parquet").collect()


def test_region_report_skips_missing_day(spark, sf0001):
    got = jobs.region_report_job(spark, sf0001, day="20260520")
    assert got.count() == 0


def test_hash_bucketed_write_law(spark, sf001):
    got = jobs.hash_bucketed_write(spark, sf001, n=3)
    pdf = got.toPandas()
    assert set(pdf["bucket"]) <= {0, 1, 2}
    assert pdf.groupby("uuid")["bucket"].nunique().max() == 1
    expected = got.select(F.pmod(F.hash("uuid"), F.lit(3)).alias("h"), "bucket").where("h != bucket").count()
    assert expected == 0
    assert_frames_match(pdf.drop(columns=["bucket"]), duckdb_result(jobs.ODS_LOAD_TYPED_LOG_REFERENCE_SQL, sf001))


def test_ods_schema_conform_layout(spark, sf0001):
    rows = [(r.position, r.column_name, r.data_type) for r in jobs.ods_schema_conform(spark, sf0001).orderBy("position").collect()]
    assert len(rows) == 93
    assert rows[:3] == [(1, "ingest_seq", "bigint"), (2, "dt", "string"), (3, "uuid", "string")]
    assert rows[23:28] == [(24, "ph", "bigint"), (25, "longitude", "double"), (26, "latitude", "double"), (27, "region", "string"), (28, "city", "string")]
    assert rows[-1] == (93, "sex", "string")


def test_ods_upsert_batch(spark, sf001):
    got = jobs.ods_upsert_batch(spark, sf001).toPandas()
    stored = duckdb_result(ods_reference_sql("SELECT dt, uuid, ingest_seq, region, city FROM ods"), sf001)
    batch = expected_ingest(sf001)[["dt", "uuid", "line_id", "region", "city"]]
    keys = set(zip(batch["dt"], batch["uuid"]))
    kept = stored[[k not in keys for k in zip(stored["dt"], stored["uuid"])]].assign(line_id=None)
    exp = pd.concat([kept, batch.assign(ingest_seq=None)])[["dt", "uuid", "ingest_seq", "line_id", "region", "city"]]
    assert_frames_match(got, exp.reset_index(drop=True))
