"""Batch jobs that store tables: the ODS build (resumable), whole-table
replacement, bucketed storage, keyed upserts, dated report snapshots and the
daily report runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.kpi import MEASURES, kpi_measures, kpi_nonzero, kpi_rates
from adlens.operators.conform import conform, schema_rows
from adlens.operators.dedupe import latest_per_key_of_wide_rows, without_keys
from adlens.plans.custom import ReportSpec, run_report
from adlens.plans.ingest import accepted_rows, rejected_lines, write_rejects
from adlens.plans.ods import (
    ODS_RESULT_COLUMNS,
    STORED_FIELDS,
    STORED_SCHEMA,
    null_uuid_rejects,
    ods_from_events,
    ods_reference_sql,
    stored_layout,
    with_unknown,
)
from adlens.plans.reports import KPI_MEASURES_REFERENCE_SQL
from adlens.schemas import ODS_FIELDS, RAW_FIELDS
from adlens.session import new_work_dir
from adlens.sources import landed, tables


class StopRequested(Exception):
    """Raised from a progress callback to stop a run; the next run resumes."""


def batch_days(df: DataFrame, col: str = "batch_day") -> list[str]:
    """Distinct day values of a table, ascending (one small aggregate)."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


# ---------------------------------------------------------------- ODS table


def build_ods_table(
    spark: SparkSession,
    events: DataFrame,
    ip_region: DataFrame,
    ip_geo: DataFrame,
    table_path: str,
    rejects_path: str | None = None,
    days: list[str] | None = None,
    resume: bool = False,
    max_days: int | None = None,
    progress: Callable[[str, str | None], None] | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> list[str]:
    """Store the ODS rows of ``days`` (default: every batch day), one partition each.

    With ``resume`` the days already stored are skipped, so a run stopped at
    any point can be restarted with the same inputs: readers never see its
    partial output, and a finished day is never written twice.  ``max_days``
    bounds the days written by one run.  ``transform`` is a user's step
    between the IP lookups and the ODS layout; it is applied to the rejects
    too, so that what it masks is stored nowhere.  Returns the days written.
    """
    all_days = days if days is not None else batch_days(events)
    pending = sorted(set(all_days) - (tables.stored_days(spark, table_path) if resume else set()))
    if max_days is not None:
        pending = pending[:max_days]
    if not pending:
        return []
    todo = events.where(F.col("batch_day").isin(pending))
    if rejects_path:
        refused = null_uuid_rejects(todo)
        if transform is not None:
            refused = refused.transform(transform)
        rejects = conform(refused, [("ingest_seq", "bigint"), *RAW_FIELDS, ("reason", "string"), ("batch_day", "string")])
        tables.replace_days(rejects, rejects_path, pending, partition="batch_day")
    rows = stored_layout(ods_from_events(todo, ip_region, ip_geo, transform))
    return tables.replace_days(rows, table_path, pending, progress=progress)


def read_ods_table(spark: SparkSession, table_path: str) -> DataFrame:
    return tables.read_table(spark, table_path, STORED_SCHEMA)


def _build_from_landed(spark: SparkSession, data_dir: str, table_path: str, **kw) -> list[str]:
    return build_ods_table(
        spark,
        landed.ad_events(spark, data_dir),
        landed.ip_region(spark, data_dir),
        landed.ip_geo(spark, data_dir),
        table_path,
        **kw,
    )


def stored_ods(spark: SparkSession, data_dir: str) -> str:
    """Build the ODS table of ``data_dir`` in a fresh work folder; returns its path."""
    path = new_work_dir(spark, "ods")
    _build_from_landed(spark, data_dir, path, rejects_path=new_work_dir(spark, "ods-rejects"))
    return path


def ods_load_typed_log(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Build and store the ODS table from the typed landed log; returns the stored rows."""
    path = table_path or new_work_dir(spark, "ods")
    _build_from_landed(spark, data_dir, path, rejects_path=f"{path}-rejects")
    return read_ods_table(spark, path).select(*ODS_RESULT_COLUMNS)


def ods_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ODS table in runs that stop early, then resume to completion.

    The first run stops cleanly after two days; the second stops after its
    write is done but before readers see it, as a killed job would; the third
    resumes.  The stored table is what one uninterrupted run writes.
    """
    path = new_work_dir(spark, "ods")
    _build_from_landed(spark, data_dir, path, resume=True, max_days=2)

    def stop_when_staged(event: str, _day: str | None) -> None:
        if event == "staged":
            raise StopRequested("stopped after staging")

    try:
        _build_from_landed(spark, data_dir, path, resume=True, progress=stop_when_staged)
    except StopRequested:
        pass
    _build_from_landed(spark, data_dir, path, resume=True)
    return read_ods_table(spark, path).select(*ODS_RESULT_COLUMNS)


def ods_schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform typed log rows to the ODS layout and store them; returns that layout.

    Rows are matched by column name; enrichment columns absent from the input
    become typed NULLs.  Rows without a uuid go to the rejects.
    """
    events = landed.ad_events(spark, data_dir)
    fields = [("ingest_seq", "bigint"), ("dt", "string"), *ODS_FIELDS]
    keyed = events.where(F.col("uuid").isNotNull()).withColumn("dt", F.col("batch_day"))
    conformed = conform(keyed, fields)
    path = new_work_dir(spark, "ods-conformed")
    conformed.write.parquet(path)
    null_uuid_rejects(events).write.parquet(f"{path}-rejects")
    stored = tables.read_table(spark, path)
    return spark.createDataFrame(schema_rows(stored), "position int, column_name string, data_type string")


# ---------------------------------------------------------------- replacing and bucketing


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored ODS table by its rows with a known region, read from itself."""
    path = stored_ods(spark, data_dir)
    kept = read_ods_table(spark, path).where(F.col("region").isNotNull())
    tables.replace_table(kept, path, partition="dt")
    return read_ods_table(spark, path).select(*ODS_RESULT_COLUMNS)


def hash_bucketed_write(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Store the ODS rows in ``n`` hash buckets on uuid as a catalog table.

    The catalog records the bucket count and column, so joins and upserts on
    uuid against this table need no shuffle.  Each bucket's rows go to their
    own files; the returned ``bucket`` is read from the file holding the row.
    """
    rows = ods_from_events(landed.ad_events(spark, data_dir), landed.ip_region(spark, data_dir), landed.ip_geo(spark, data_dir))
    path = new_work_dir(spark, "ods-bucketed")
    name = "ods_bucketed_" + path.rsplit("-", 1)[-1]
    (
        stored_layout(rows)
        .write.bucketBy(n, "uuid")
        .sortBy("uuid")
        .partitionBy("dt")
        .option("path", path)
        .saveAsTable(name)
    )
    stored = spark.table(name)
    bucket = F.regexp_extract(F.input_file_name(), r"_(\d{5})(\.c\d+)?\.[^/]*$", 1).cast("int")
    return stored.select(*ODS_RESULT_COLUMNS, bucket.alias("bucket"))


# ---------------------------------------------------------------- keyed upsert


KEYED_FIELDS = [("uuid", "string"), ("last_dt", "string"), ("ingest_seq", "bigint")] + [
    (n, t) for n, t in ODS_FIELDS if n != "uuid"
]


def upsert_by_key(current: DataFrame | None, batch: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """Rows of ``current`` and ``batch`` reduced to the latest per ``key``.

    A batch row replaces the stored row with its key as a whole; reapplying a
    batch leaves the result unchanged.  Stored rows without a newer version aren't shuffled.
    """
    merged = batch if current is None else current.unionByName(batch)
    return latest_per_key_of_wide_rows(merged, [key] if isinstance(key, str) else key, *order)


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily ODS batches in day order as upserts keyed by uuid.

    The keyed table is persisted after every batch (as a new version, since
    each version is computed from the previous one).
    """
    ods_path = stored_ods(spark, data_dir)
    ods = read_ods_table(spark, ods_path)
    path = new_work_dir(spark, "keyed")
    for day in sorted(tables.stored_days(spark, ods_path)):
        batch = conform(ods.where(F.col("dt") == day).withColumn("last_dt", F.col("dt")), KEYED_FIELDS)
        current = tables.read_table_if_exists(spark, path)
        tables.replace_table(upsert_by_key(current, batch, "uuid", ["last_dt", "ingest_seq"]), path)
    out = tables.read_table(spark, path)
    return out.select("uuid", "last_dt", "ingest_seq", "region", "city", "longitude", "latitude")


# ---------------------------------------------------------------- dated reports


def _region_counts(source: DataFrame) -> DataFrame:
    return with_unknown(source).groupBy("dt", "region", "city").agg(F.count(F.lit(1)).alias("count"))


def _region_kpis(source: DataFrame) -> DataFrame:
    agg = with_unknown(source).groupBy("dt", "region", "city").agg(*kpi_measures())
    return agg.where(kpi_nonzero()).select("dt", "region", "city", *MEASURES, *kpi_rates())


REGION_REPORT = ReportSpec(
    name="report_data_region",
    transform=_region_counts,
    fields=[("region", "string"), ("city", "string"), ("count", "bigint")],
    keys=["region", "city"],
    filled=["region", "city"],
)

ADS_REGION_REPORT = ReportSpec(
    name="report_ads_region",
    transform=_region_kpis,
    fields=[("region", "string"), ("city", "string")]
    + [(m, "bigint") for m in MEASURES]
    + [("success_rtx_rate", "double"), ("ad_click_rate", "double")],
    keys=["region", "city"],
    filled=["region", "city"],
)


def _report_schema(spec: ReportSpec) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in spec.fields + [("dt", "string")])


def read_report(spark: SparkSession, spec: ReportSpec, path: str) -> DataFrame:
    cols = ["dt"] + [n for n, _ in spec.fields]
    return tables.read_table(spark, path, _report_schema(spec)).select(*cols)


def region_report_job(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Store the region report of ``day`` (every ODS day when None); a day
    without ODS rows is skipped and keeps any stored report."""
    ods_path = stored_ods(spark, data_dir)
    days = [day] if day else sorted(tables.stored_days(spark, ods_path))
    target = new_work_dir(spark, "report_data_region")
    written = run_report(spark, REGION_REPORT, ods_path, STORED_SCHEMA, target, days)
    if not written:
        return spark.createDataFrame([], "dt string, region string, city string, count bigint")
    return read_report(spark, REGION_REPORT, target)


def daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region counts stored as one ``dt`` partition per day, read back whole."""
    ods_path = stored_ods(spark, data_dir)
    target = new_work_dir(spark, "report_data_region")
    run_report(spark, REGION_REPORT, ods_path, STORED_SCHEMA, target, sorted(tables.stored_days(spark, ods_path)))
    return read_report(spark, REGION_REPORT, target)


def daily_reports_job(spark: SparkSession, data_dir: str, days: list[str] | None = None) -> DataFrame:
    """For each day with ODS rows: store the region report, then the KPI report.

    Returns the stored KPI report of the processed days.
    """
    ods_path = stored_ods(spark, data_dir)
    days = days or sorted(tables.stored_days(spark, ods_path))
    region_target = new_work_dir(spark, "report_data_region")
    kpi_target = new_work_dir(spark, "report_ads_region")
    run_report(spark, REGION_REPORT, ods_path, STORED_SCHEMA, region_target, days)
    written = run_report(spark, ADS_REGION_REPORT, ods_path, STORED_SCHEMA, kpi_target, days)
    if not written:
        return spark.createDataFrame([], _report_schema(ADS_REGION_REPORT)).select("dt", *[n for n, _ in ADS_REGION_REPORT.fields])
    return read_report(spark, ADS_REGION_REPORT, kpi_target).where(F.col("dt").isin(written))


DEFAULT_SCAN_DAYS = [f"202605{d:02d}" for d in range(10, 19)]


def table_scan_if_exists(spark: SparkSession, data_dir: str, days: list[str] | None = None) -> DataFrame:
    """Per listed day: whether the ODS has rows that day and the region-report rows.

    A missing source day is skipped; any other read error fails the job.
    """
    days = days or DEFAULT_SCAN_DAYS
    ods_path = stored_ods(spark, data_dir)
    present = [d for d in days if d in tables.stored_days(spark, ods_path)]
    listed = spark.createDataFrame([(d,) for d in days], "dt string")
    if present:
        src = read_ods_table(spark, ods_path).where(F.col("dt").isin(present))
        per_day = _region_counts(src).groupBy("dt").agg(
            F.count(F.lit(1)).alias("report_rows"), F.sum("count").alias("_rows")
        )
    else:
        per_day = spark.createDataFrame([], "dt string, report_rows bigint, _rows bigint")
    out = listed.join(per_day, "dt", "left")
    return out.select(
        "dt",
        F.coalesce(F.col("_rows") > 0, F.lit(False)).alias("source_present"),
        F.coalesce("report_rows", F.lit(0)).cast("bigint").alias("report_rows"),
    )


# ---------------------------------------------------------------- batch upsert and limits


def ods_upsert_batch(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Merge a day's JSON batch (every batch day when None) into the stored ODS by uuid.

    For each merged day the stored rows whose uuid is not in the batch are
    kept and every batch row is added; readers see the new day as a whole.
    """
    ods_path = stored_ods(spark, data_dir)
    lines = landed.ad_log_lines(spark, data_dir)
    days = [day] if day else batch_days(lines)
    rejects_path = new_work_dir(spark, "batch-rejects")
    day_lines = lines.where(F.col("batch_day").isin(days))
    write_rejects(rejected_lines(day_lines), rejects_path, days)
    batch = accepted_rows(day_lines, landed.ip_region(spark, data_dir), landed.ip_geo(spark, data_dir))
    merge_batch_into_days(spark, ods_path, batch, days)
    out = read_ods_table(spark, ods_path)
    return out.select("dt", "uuid", "ingest_seq", "line_id", "region", "city")


def merge_batch_into_days(spark: SparkSession, ods_path: str, batch: DataFrame, days: list[str]) -> None:
    """Replace each day of ``days`` by its stored rows outside the batch plus the batch rows."""
    stored = read_ods_table(spark, ods_path).where(F.col("dt").isin(days))
    kept = without_keys(stored, batch, ["dt", "uuid"])
    merged = conform(kept, STORED_FIELDS).unionByName(conform(batch, STORED_FIELDS))
    tables.replace_days(merged, ods_path, days)


def limited_ods_rows(ods: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the lowest ingest_seq of each day (a bounded top-n per day)."""
    w = Window.partitionBy("dt").orderBy("ingest_seq")
    return ods.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def ingest_limit_job(spark: SparkSession, data_dir: str, day: str | None = None, n: int = 100) -> DataFrame:
    """Store at most ``n`` ODS rows of ``day`` (of each day when None), the earliest landed."""
    events = landed.ad_events(spark, data_dir)
    days = [day] if day else batch_days(events)
    ods = ods_from_events(events.where(F.col("batch_day").isin(days)), landed.ip_region(spark, data_dir), landed.ip_geo(spark, data_dir))
    path = new_work_dir(spark, "ods-limited")
    tables.replace_days(stored_layout(limited_ods_rows(ods, n)), path, days)
    return read_ods_table(spark, path).select(*ODS_RESULT_COLUMNS)



# ---------------------------------------------------------------- reference SQL
# DuckDB text stating what the stored tables hold, over views ad_events,
# ip_region and ip_geo, built on the ODS reference CTE.


ODS_LOAD_TYPED_LOG_REFERENCE_SQL = ods_reference_sql(
    "SELECT dt, uuid, ingest_seq, region, city, longitude, latitude FROM ods"
)

TABLE_REPLACE_REFERENCE_SQL = ods_reference_sql(
    "SELECT dt, uuid, ingest_seq, region, city, longitude, latitude FROM ods WHERE region IS NOT NULL"
)

KEYED_UPSERT_REFERENCE_SQL = ods_reference_sql("""
SELECT uuid, dt AS last_dt, ingest_seq, region, city, longitude, latitude FROM ods
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY dt DESC, ingest_seq DESC) = 1
""")

REGION_REPORT_JOB_REFERENCE_SQL = ods_reference_sql("""
SELECT dt, region, city, count(*) AS count FROM (
  SELECT dt, coalesce(region, 'unknown') AS region, coalesce(city, 'unknown') AS city FROM ods)
GROUP BY dt, region, city
""")

DAILY_REPORTS_JOB_REFERENCE_SQL = ods_reference_sql(f"""
, k AS (SELECT dt, region, city, {KPI_MEASURES_REFERENCE_SQL}
        FROM (SELECT * EXCLUDE (region, city), coalesce(region, 'unknown') AS region,
                     coalesce(city, 'unknown') AS city FROM ods) GROUP BY dt, region, city)
SELECT *, CAST(success_rtx_cnt AS DOUBLE) / join_rtx_cnt AS success_rtx_rate,
       CAST(media_click_cnt AS DOUBLE) / ad_click_cnt AS ad_click_rate FROM k
WHERE join_rtx_cnt <> 0 AND success_rtx_cnt <> 0 AND ad_click_cnt <> 0 AND media_click_cnt <> 0
""")

TABLE_SCAN_IF_EXISTS_REFERENCE_SQL = ods_reference_sql("""
, days AS (SELECT strftime(d, '%Y%m%d') AS dt FROM (
           SELECT unnest(generate_series(DATE '2026-05-10', DATE '2026-05-18', INTERVAL 1 DAY)) AS d)),
r AS (SELECT dt, count(*) AS report_rows FROM (
        SELECT DISTINCT dt, coalesce(region, 'unknown'), coalesce(city, 'unknown') FROM ods) GROUP BY dt)
SELECT days.dt, r.dt IS NOT NULL AS source_present, coalesce(report_rows, 0) AS report_rows
FROM days LEFT JOIN r USING (dt)
""")

INGEST_LIMIT_JOB_REFERENCE_SQL = ods_reference_sql("""
SELECT dt, uuid, ingest_seq, region, city, longitude, latitude FROM ods
QUALIFY row_number() OVER (PARTITION BY dt ORDER BY ingest_seq) <= 100
""")
