"""Stored tables on a Hadoop-compatible file system (Parquet), replaced in one step.

Plain Parquet has no transactions, so a table keeps a list of its live folders:

* Every write goes to a folder of its own, ``_data/_run=<id>``, split by the table's partition
  column if it has one. Nothing reads it yet.
* A new version then names the live folder of every partition: those just written, and for all
  others the ones they had. It is a small file, renamed into ``_versions`` once it is complete.

That one rename switches readers, for any number of partitions at once. A run that stops before
it leaves the table as it was, and folders that no version names. A table may be replaced by rows
computed from itself, as its files are never changed. A partition without rows is named without a
folder, and one in which a few rows were replaced by key with two: all its rows, and the new ones.

Old folders are never deleted here, so readers that started earlier can finish; ``stale_folders``
lists them for whoever keeps the tables. One writer per table is assumed: a second one that would end
with the same version number fails. Read these tables with ``read_table``; Spark's own reader
finds nothing in them, rather than old rows. Other Parquet folders can be read with it too.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.dedupe import without_keys

PARTITION = "dt"
VERSIONS, DATA, RUN = "_versions", "_data", "_run"
#: Partitions that a task writes side by side. For more, Spark sorts its rows by partition first, which
#: spills wide rows; each open file takes memory for all its columns, though.
OPEN_FILES = 16
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Version:
    """A state of a table: the run that wrote each partition, or None for one without rows.

    A table without a partition column has the single partition "". Where ``upsert_days`` stored
    rows beside older ones, there are two runs, and the second one's rows go first by ``key``.
    """

    number: int
    partition: str | None
    schema: T.StructType
    runs: dict[str, str | list[str] | None]
    key: str | None = None


def _jvm_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).isDirectory()


def _list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _jvm_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    p, fs = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    s, fs = _jvm_path(spark, src)
    d, _ = _jvm_path(spark, dst)
    if fs.exists(d) or not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def _folder_name(spark: SparkSession, partition: str, key: str) -> str:
    """The name that Spark gives the folder of a partition."""
    return f"{partition}=" + spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(key)


def _run_folder(spark: SparkSession, partition: str | None, key: str, run: str) -> str:
    return f"{RUN}={run}" + (f"/{_folder_name(spark, partition, key)}" if partition else "")


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The newest version of the table at ``path``; None if there is no such table."""
    numbers = [int(n.removesuffix(".json")) for n in _list_names(spark, f"{path}/{VERSIONS}") if n.endswith(".json") and n[0] != "."]
    if not numbers:
        return None
    found = json.loads(_read_text(spark, f"{path}/{VERSIONS}/{max(numbers):010d}.json"))
    return Version(max(numbers), found["partition"], T.StructType.fromJson(found["schema"]), found["runs"], found.get("key"))


def _next_number(spark: SparkSession, path: str, old: Version | None) -> int:
    if old is None and any(name[0] not in "._" for name in _list_names(spark, path)):
        raise ValueError(f"{path} holds files that are no versioned table")
    return old.number + 1 if old else 1


def _commit(spark: SparkSession, path: str, version: Version, run: str) -> None:
    """Make ``version`` the newest: the rename is the one step that readers notice."""
    text = json.dumps({"partition": version.partition, "schema": version.schema.jsonValue(), "runs": version.runs, "key": version.key})
    draft = f"{path}/{VERSIONS}/.{run}"
    _write_text(spark, draft, text)
    _rename(spark, draft, f"{path}/{VERSIONS}/{version.number:010d}.json")


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None, only: Iterable[str] | None = None) -> DataFrame:
    """The newest version of a table, or the Parquet files of any other folder.

    ``only`` names the partitions to open; others are not even listed.
    """
    version = current_version(spark, path)
    if version is None:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    wanted = version.schema if schema is None else T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    keys = version.runs.keys() if only is None else version.runs.keys() & set(only)
    return _read_runs(spark, path, version, {key: version.runs[key] for key in sorted(keys)}, wanted)


def _read_runs(spark: SparkSession, path: str, version: Version, runs: dict[str, str | list[str] | None], wanted: T.StructType) -> DataFrame:
    """The rows that ``runs`` wrote, by partition; of two runs, the second one's replace the first one's."""
    base = f"{path}/{DATA}"

    def read(runs: dict[str, str], schema: T.StructType) -> DataFrame:
        folders = [f"{base}/{_run_folder(spark, version.partition, key, run)}" for key, run in runs.items()]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*[f"`{name}`" for name in schema.names])

    rows = read({key: run for key, run in runs.items() if isinstance(run, str)}, wanted)
    changed = {key: run for key, run in runs.items() if isinstance(run, list)}
    if not changed:
        return rows
    keyed = wanted if version.key in wanted.names else T.StructType([*wanted.fields, version.schema[version.key]])
    old, new = (read({key: run[i] for key, run in changed.items()}, keyed) for i in (0, 1))
    merged = without_keys(old, new, [version.key]).unionByName(new).select(*[f"`{name}`" for name in wanted.names])
    return merged if len(changed) == len(runs) else merged.unionByName(rows)


def read_table_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """As ``read_table``, or None when the path does not exist.

    Only a missing path is mapped to None; any other read error is raised.
    """
    try:
        return read_table(spark, path, schema)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


def replace_table(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Make ``df`` the whole table at ``path``, split by the string column ``partition`` if given."""
    if partition:
        keys = [r[0] for r in df.select(partition).where(F.col(partition).isNotNull()).distinct().collect()]
        _write(df, path, keys, partition, keep=False)
        return
    spark, run = df.sparkSession, uuid.uuid4().hex
    number = _next_number(spark, path, current_version(spark, path))
    df.write.mode("errorifexists").parquet(f"{path}/{DATA}/{RUN}={run}")
    _commit(spark, path, Version(number, None, df.schema, {"": run}), run)


def replace_days(
    df: DataFrame,
    path: str,
    days: list[str],
    progress: Callable[[str, str | None], None] | None = None,
    partition: str = PARTITION,
) -> list[str]:
    """Replace the partitions ``days`` of a table by the rows of ``df``, all in one step.

    ``df`` must have the string column ``partition``; rows of other days are ignored, and a day
    without rows becomes empty. Files of other days stay as they are. ``progress(event, day)`` is
    called with "staged" once the rows are written and with "committed" for each day once readers
    see them. Returns the days written.
    """
    days = sorted(set(days))
    if days:
        _write(df.where(F.col(partition).isin(days)), path, days, partition, keep=True, progress=progress)
    return days


def upsert_days(df: DataFrame, path: str, days: list[str], key: str, partition: str = PARTITION, rewrite_at: float = 0.25) -> list[str]:
    """Put the rows of ``df``, one per ``key``, in place of those stored in ``days``, all in one step.

    Rows with the same key must be in the same partition. New rows are stored beside the old ones,
    which ``read_table`` leaves out where they were replaced, so a small batch writes little. A
    partition is written whole once the rows beside it take more than ``rewrite_at`` of its bytes.
    Returns the days written.
    """
    spark, days = df.sparkSession, sorted(set(days))
    old = current_version(spark, path)
    if old is None:
        return replace_days(df, path, days, partition=partition)
    again, below = {}, {}
    for day in days:
        runs = old.runs.get(day)
        first, *beside = runs if isinstance(runs, list) else [runs]
        sizes = [_size(spark, f"{path}/{DATA}/{_run_folder(spark, partition, day, run)}") for run in (first, *beside)] if beside else []
        if sizes and sizes[1] > rewrite_at * sizes[0]:
            again[day] = runs
        elif first:
            below[day] = first
            again |= {day: run for run in beside}
    rows = df.where(F.col(partition).isin(days))
    if again:
        stored = _read_runs(spark, path, old, again, old.schema)
        rows = without_keys(stored, rows, [key]).select(rows.columns).unionByName(rows)
    _write(rows.repartition(partition), path, days, partition, keep=True, below=below, key=key)
    return days


def _size(spark: SparkSession, path: str) -> int:
    p, fs = _jvm_path(spark, path)
    return fs.getContentSummary(p).getLength()


def _write(
    df: DataFrame, path: str, keys: list[str], partition: str, keep: bool, progress=None, below: dict[str, str] | None = None, key: str | None = None
) -> None:
    """Store ``df`` as the partitions ``keys``, or beside the runs ``below`` of those named there."""
    spark, run = df.sparkSession, uuid.uuid4().hex
    folder = f"{path}/{DATA}/{RUN}={run}"
    old = current_version(spark, path)
    number = _next_number(spark, path, old)
    before = spark.conf.get(OPEN_FILES_SETTING)
    if len(keys) <= OPEN_FILES:
        spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        df.write.mode("errorifexists").partitionBy(partition).parquet(folder)
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)
    if progress:
        progress("staged", None)
    written = set(_list_names(spark, folder))
    runs = dict(old.runs) if old and keep else {}
    runs |= {k: run if _folder_name(spark, partition, k) in written else None for k in keys}
    runs |= {k: [first, run] if runs[k] else first for k, first in (below or {}).items()}
    _commit(spark, path, Version(number, partition, df.schema, runs, key or (old.key if old and keep else None)), run)
    if progress:
        for k in keys:
            progress("committed", k)


def drop_days(spark: SparkSession, path: str, days: Iterable[str]) -> list[str]:
    """Take partitions out of a table; those that it lacks are passed over. Returns those dropped."""
    old = current_version(spark, path)
    gone = sorted(old.runs.keys() & set(days)) if old else []
    if gone:
        runs = {day: run for day, run in old.runs.items() if day not in gone}
        _commit(spark, path, replace(old, number=old.number + 1, runs=runs), uuid.uuid4().hex)
    return gone


def stale_folders(spark: SparkSession, path: str) -> list[str]:
    """Data folders that the newest version doesn't read: old rows and those of stopped runs.

    Whoever keeps the table deletes them once no reader or writer is busy; rows that were erased
    or are past their keeping time lie there until then.
    """
    version = current_version(spark, path)
    live = set()
    for key, runs in version.runs.items() if version else ():
        live |= {_run_folder(spark, version.partition, key, run) for run in (runs if isinstance(runs, list) else [runs])}
    found = []
    for run in _list_names(spark, f"{path}/{DATA}"):
        parts = [run] if version and version.partition is None else [f"{run}/{name}" for name in _list_names(spark, f"{path}/{DATA}/{run}") if "=" in name]
        found += [f"{path}/{DATA}/{part}" for part in parts if part not in live]
    return sorted(found)


def stored_days(spark: SparkSession, path: str) -> set[str]:
    """The partitions of a table, those without rows included."""
    version = current_version(spark, path)
    return set(version.runs) if version else set()
