"""Streaming jobs: final results equal the batch answers, whatever the split
into micro-batches, and restarts from the checkpoint lose or repeat nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from adlens.plans.jobs import StopRequested
from adlens.sources import landed, tables
from adlens.streaming import jobs as sj
from adlens.streaming.versions import store_batch, versions_path
from tests.compare import assert_frames_match, assert_matches_reference
from tests.test_ingest import expected_ingest


def land_in_parts(data_dir: str, table: str, folder: str, parts: int, order: str) -> list[str]:
    """Copy a landed table into ``parts`` files in arrival order (test input only)."""
    t = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(order)
    step = -(-t.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    files = []
    for i in range(parts):
        f = f"{folder}/{table}-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), f)
        files.append(f)
    return files


def test_ingest_stream_equals_daily_ingest(spark, sf001):
    assert_frames_match(sj.ingest_stream(spark, sf001).toPandas(), expected_ingest(sf001))


def test_stream_restart_inside_batch(spark, sf001):
    assert_frames_match(sj.stream_restart_checkpoint(spark, sf001).toPandas(), expected_ingest(sf001))


def test_ingest_stream_many_batches_with_restarts(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    files = land_in_parts(sf001, landed.AD_LOG_LINES, f"{scratch}/all", 6, "line_id")
    os.makedirs(landing)
    table, rejects, ckpt = f"{scratch}/ods", f"{scratch}/rejects", f"{scratch}/ckpt"
    ranges = landed.ip_region(spark, sf001), landed.ip_geo(spark, sf001)

    def run(**kw):
        sj.start_ingest_stream(spark, landing, *ranges, table, rejects, ckpt, max_files_per_trigger=1, **kw)

    for f in files[:2]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    run()

    calls = []

    def stop_on_second_swap(event, day):
        if event == "committed":
            calls.append(day)
            if len(calls) == 2:
                raise StopRequested("stop")

    for f in files[2:4]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    with pytest.raises(Exception):
        run(progress=stop_on_second_swap)
    for f in files[4:]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    run()
    got = sj._ingest_result(spark, table).toPandas()
    assert_frames_match(got, expected_ingest(sf001))
    rej = tables.read_table(spark, rejects)
    assert rej.count() == rej.select("line_id").distinct().count()


def test_region_count_stream(spark, sf001):
    assert_matches_reference(sj.region_count_stream(spark, sf001), sj.REGION_COUNT_STREAM_REFERENCE_SQL, sf001)


@pytest.mark.parametrize("query,sql", [
    (sj.region_count_stream, sj.REGION_COUNT_STREAM_REFERENCE_SQL),
    (sj.kpi_stream, sj.KPI_STREAM_REFERENCE_SQL),
    (sj.hourly_window_stream, sj.HOURLY_WINDOW_STREAM_REFERENCE_SQL),
], ids=["region_count_stream", "kpi_stream", "hourly_window_stream"])
def test_counts_over_many_batches(spark, odd, scratch, query, sql):
    land_in_parts(odd, landed.AD_EVENTS, f"{scratch}/landing", 5, "ingest_seq")
    got = query(spark, odd, landing_folder=f"{scratch}/landing", max_files_per_trigger=1)
    assert_matches_reference(got, sql, odd)


def test_kpi_and_hourly_single_batch(spark, sf001):
    assert_matches_reference(sj.kpi_stream(spark, sf001), sj.KPI_STREAM_REFERENCE_SQL, sf001)
    assert_matches_reference(sj.hourly_window_stream(spark, sf001), sj.HOURLY_WINDOW_STREAM_REFERENCE_SQL, sf001)


def made_up_versions(spark, rows):
    """Rows (uuid, ingest_seq, event day, place) of one batch day, made up for the test."""
    rows = spark.createDataFrame(rows, "uuid string, ingest_seq bigint, day string, place string")
    return rows.selectExpr("'20260510' AS batch_day", "uuid", "ingest_seq", "to_timestamp(day) AS at", "place", "ingest_seq AS seqs")


def stored_sums(spark, path):
    rows = tables.read_table(spark, path).groupBy("place").agg(F.sum("d_rows").alias("n"), F.sum("d_seqs").alias("s")).collect()
    return {r.place: (r.n, r.s) for r in rows if r.n}


def test_running_sums_follow_versions_and_replays(spark, scratch):
    path = f"{scratch}/sums"
    first = made_up_versions(spark, [("a", 1, "2026-05-10", "x"), ("b", 5, "2026-05-10", "x"), ("b", 5, "2026-05-10", "x")])
    second = made_up_versions(spark, [("a", 3, "2026-05-10", "y"), ("b", 4, "2026-05-10", "y"), ("c", 6, "2026-05-10", "y")])
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        store_batch(spark, batch, batch_id, path, ["place"], ["seqs"])
    assert stored_sums(spark, path) == {"x": (1, 5), "y": (2, 9)}


def test_running_counts_call_no_python_per_record(spark, sf0001, monkeypatch):
    def refuse(*_args, **_kw):
        raise AssertionError("a Python call per record key")

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", refuse)
    assert_matches_reference(sj.region_count_stream(spark, sf0001), sj.REGION_COUNT_STREAM_REFERENCE_SQL, sf0001)


def test_running_sums_leave_out_what_is_behind_the_watermark(spark, scratch):
    path = f"{scratch}/sums"
    batches = [[("a", 1, "2026-05-10", "x")], [("b", 2, "2026-05-30", "x")], [("c", 3, "2026-05-23", "x"), ("d", 4, "2026-05-25", "x")]]
    for batch_id, rows in enumerate(batches):
        store_batch(spark, made_up_versions(spark, rows), batch_id, path, ["place"], ["seqs"], time_col="at", delay="6 days")
    assert stored_sums(spark, path) == {"x": (3, 7)}
    assert tables.stored_days(spark, versions_path(path)) == {"20260510-1", "20260510-2"}


def test_running_sums_count_values_without_nulls(spark, scratch):
    path = f"{scratch}/sums"
    rows = made_up_versions(spark, [("a", 1, "2026-05-10", "x")])
    store_batch(spark, rows, 0, path, ["place"], ["seqs"])
    newer = rows.selectExpr("batch_day", "uuid", "2L AS ingest_seq", "place", "CAST(NULL AS bigint) AS seqs")
    store_batch(spark, newer, 1, path, ["place"], ["seqs"])
    sums = tables.read_table(spark, path).agg(F.sum("d_rows"), F.sum("d_seqs"), F.sum("n_seqs")).first()
    assert tuple(sums) == (1, 0, 0)
