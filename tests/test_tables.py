"""Stored tables change in one step, wherever a run stops."""

from __future__ import annotations

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from adlens.sources import tables


class Stopped(Exception):
    pass


def _rows(spark, n: int, days: int = 2):
    return spark.createDataFrame([(i, f"d{i % days}") for i in range(n)], "k int, dt string")


def _keys(spark, path: str) -> list[int]:
    return sorted(r["k"] for r in tables.read_table(spark, path).collect())


REPLACEMENTS = {
    "days": lambda rows, path: tables.replace_days(rows, path, ["d0"]),
    "split table": lambda rows, path: tables.replace_table(rows, path, "dt"),
    "table": tables.replace_table,
}


@pytest.mark.parametrize("kind", REPLACEMENTS)
def test_readers_see_the_old_or_the_new_table(spark, scratch, monkeypatch, kind):
    """A writer is stopped before each of its steps on the file system in turn."""
    replace, path = REPLACEMENTS[kind], f"{scratch}/t"
    replace_all = tables.replace_table if kind == "table" else lambda rows, path: tables.replace_table(rows, path, "dt")
    replace_all(_rows(spark, 4), path)
    old, new = [0, 1, 2, 3], [0, 1, 2, 3, 4, 6, 8] if kind == "days" else list(range(10))
    for stop in range(100):
        steps = iter(range(stop))

        def step(action):
            def run(*args):
                if next(steps, None) is None:
                    raise Stopped
                done = action(*args)
                assert _keys(spark, path) in (old, new)
                return done

            return run

        with monkeypatch.context() as patch:
            for name in ("_write_text", "_rename"):
                patch.setattr(tables, name, step(getattr(tables, name)))
            try:
                replace(_rows(spark, 10), path)
                break
            except Stopped:
                assert _keys(spark, path) == old
    assert stop == 2 and _keys(spark, path) == new


def test_a_second_writer_of_the_same_version_fails(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    tables.replace_table(_rows(spark, 2), path)
    seen = tables.current_version(spark, path)
    tables.replace_table(_rows(spark, 3), path)
    monkeypatch.setattr(tables, "current_version", lambda *_: seen)
    with pytest.raises(OSError):
        tables.replace_table(_rows(spark, 4), path)


def test_other_folders_are_left_alone(spark, scratch):
    path = f"{scratch}/plain"
    _rows(spark, 3).write.parquet(path)
    with pytest.raises(ValueError, match="no versioned table"):
        tables.replace_table(_rows(spark, 1), path)
    assert _keys(spark, path) == [0, 1, 2]


def test_partitions_with_odd_names_and_without_rows(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.createDataFrame([(1, "a/b=c %"), (2, "x"), (3, None)], "k int, dt string")
    tables.replace_days(rows, path, ["a/b=c %", "x", "empty"])
    assert tables.stored_days(spark, path) == {"a/b=c %", "x", "empty"}
    assert [tuple(r) for r in tables.read_table(spark, path, only=["a/b=c %", "empty", "none"]).collect()] == [(1, "a/b=c %")]
    assert tables.read_table(spark, path, only=["empty"]).columns == ["k", "dt"]


def test_stream_reads_a_folder_of_part_files(spark, scratch):
    from adlens.streaming.sources import landed_stream

    _rows(spark, 20).repartition(3).write.parquet(f"{scratch}/in/log.parquet")
    query = landed_stream(spark, f"{scratch}/in", "log").writeStream.format("parquet")
    query = query.option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True)
    query.start().awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 20


@pytest.mark.parametrize("rewrite_at", [0, 0.25, 1e9])
def test_upserts_store_few_rows_beside_many(spark, scratch, rewrite_at):
    path, stored = f"{scratch}/t", {i: "old" for i in range(2000)}

    def rows(values: dict):
        return spark.createDataFrame([(k, v, f"p{k % 2}") for k, v in values.items()], "k int, v string, dt string")

    tables.replace_days(rows(stored), path, ["p0", "p1", "empty"])
    for n, batch in enumerate([{4: "a", 3000: "a"}, {4: "b", 7: None}, {4: "b", 7: None}, {3000: "c", 8: "c"}]):
        days = tables.upsert_days(rows(batch), path, [f"p{k % 2}" for k in batch], "k", rewrite_at=rewrite_at)
        stored |= batch
        found = tables.read_table(spark, path)
        assert sorted((r["k"], r["v"] or "") for r in found.collect()) == sorted((k, v or "") for k, v in stored.items())
        assert sorted(r["v"] or "" for r in tables.read_table(spark, path, "v string").collect()) == sorted(v or "" for v in stored.values())
        runs = tables.current_version(spark, path).runs
        written = {run[1] if isinstance(run, list) else run for run in (runs[day] for day in days)}
        assert len(written) == 1
        if n == 0 or rewrite_at > 1:
            assert spark.read.parquet(f"{path}/_data/_run={written.pop()}").count() <= 4
    live = {day: runs[day] if isinstance(runs[day], list) else [runs[day]] for day in ("p0", "p1")}
    assert {len(names) for names in live.values()} == {1 if rewrite_at == 0 else 2}
    assert not set(tables.stale_folders(spark, path)) & {f"{path}/_data/_run={run}/dt={day}" for day in live for run in live[day]}
    tables.replace_days(rows({0: "x"}), path, ["p0"])
    assert sorted(r["k"] for r in tables.read_table(spark, path, only=["p0"]).collect()) == [0]


def test_few_partitions_are_written_without_sorting(spark, scratch, monkeypatch):
    limits, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        limits.append(int(spark.conf.get(tables.OPEN_FILES_SETTING)))
        write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(tables.OPEN_FILES_SETTING)
    for days in (7, 100):
        tables.replace_table(_rows(spark, 200, days), f"{scratch}/{days}", "dt")
        assert _keys(spark, f"{scratch}/{days}") == list(range(200))
    assert limits[0] >= 7 and limits[1] == int(before) == int(spark.conf.get(tables.OPEN_FILES_SETTING))
