"""Ingest of raw JSON log lines: scan, quarantine, daily summary and the
daily ingest job into the keyed ODS table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.dedupe import latest_per_key
from adlens.operators.enrich import ip_enrich
from adlens.plans.ods import STORED_SCHEMA, stored_layout
from adlens.schemas import ODS_COLUMNS, RAW_COLUMNS
from adlens.session import new_work_dir
from adlens.sources import landed, tables
from adlens.sources.json_log import classify_lines, field_types, scan_log_lines

# Typed fields returned by the scan and ingest queries (all 87 are produced).
SCAN_SAMPLE_FIELDS = ["uuid", "reqhour", "adprice", "winprice", "iswin", "age", "appname"]
INGEST_RESULT_COLUMNS = [
    "dt", "uuid", "line_id", "reqhour", "adprice", "winprice", "iswin", "age", "region", "city", "longitude", "latitude",
]
REJECT_COLUMNS = ["line_id", "batch_day", "reason", "line"]


def json_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank raw lines typed against the 87-field schema, corrupt lines marked."""
    scanned = scan_log_lines(landed.ad_log_lines(spark, data_dir).select("line_id", "batch_day", "line"))
    return scanned.select("line_id", "batch_day", "corrupt_record", *SCAN_SAMPLE_FIELDS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines ingest refuses, with the reason; blank lines are ignored, not rejected."""
    c = classify_lines(lines)
    return c.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def accepted_rows(
    lines: DataFrame, ip_region: DataFrame, ip_geo: DataFrame, transform: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Accepted lines as ODS rows, one per (batch_day, uuid): the highest line_id wins.

    The stored layout is returned: lineage (line_id), the 91 ODS columns and
    ``dt`` equal to the line's batch day.  ``transform`` is a user's step after
    the IP lookups.
    """
    c = classify_lines(lines).where(F.col("reason").isNull() & ~F.col("blank"))
    latest = latest_per_key(c, ["batch_day", "uuid"], "line_id")
    enriched = ip_enrich(latest, ip_region, ip_geo)
    if transform is not None:
        enriched = enriched.transform(transform)
    return stored_layout(enriched.select("line_id", *ODS_COLUMNS, F.col("batch_day").alias("dt")))


def write_rejects(rejects: DataFrame, path: str, days: list[str]) -> None:
    """Store rejected lines partitioned by batch day, replacing those days."""
    tables.replace_days(rejects, path, days, partition="batch_day")


def json_reject_quarantine(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """The lines ingest must refuse, stored apart by batch day for replay."""
    lines = landed.ad_log_lines(spark, data_dir)
    path = rejects_path or new_work_dir(spark, "rejects")
    days = [r[0] for r in lines.select("batch_day").distinct().collect()]
    write_rejects(rejected_lines(lines), path, days)
    return tables.read_table(spark, path, "line_id bigint, reason string, line string, batch_day string").select(
        *REJECT_COLUMNS
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch day: lines read, blank, rejected by reason, accepted, distinct uuids."""
    c = classify_lines(landed.ad_log_lines(spark, data_dir))
    accepted = ~F.col("blank") & F.col("reason").isNull()
    return c.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.count_if(F.col("reason") == "bad_type").alias("bad_type"),
        F.count_if(F.col("reason") == "null_uuid").alias("null_uuid"),
        F.count_if(accepted).alias("accepted"),
        F.count_distinct(F.when(accepted, F.col("uuid"))).alias("distinct_uuids"),
    )


def log_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, in how many lines each field has each JSON type, and whether the schema has the field.

    New fields and changed types show here before ingest drops or rejects them.
    """
    lines = landed.ad_log_lines(spark, data_dir).select("batch_day", "line")
    counts = field_types(lines).groupBy("batch_day", "field", "json_type").agg(F.count("*").alias("lines"))
    return counts.withColumn("known", F.col("field").isin(RAW_COLUMNS))


def ingest_days(
    spark: SparkSession,
    lines: DataFrame,
    ip_region: DataFrame,
    ip_geo: DataFrame,
    days: list[str],
    table_path: str,
    rejects_path: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Ingest the lines of ``days`` into the ODS table, one partition per day.

    Each day is replaced whole (a day with no accepted line becomes empty), so
    rerunning a day leaves the table unchanged.  Rejected lines are stored
    under the rejects path, partitioned by batch day.  ``transform`` is a user's
    step after the IP lookups; it is applied to the rejects too, whose ``line``
    is the raw text.
    """
    day_lines = lines.where(F.col("batch_day").isin(days))
    rejects = rejected_lines(day_lines)
    write_rejects(rejects if transform is None else rejects.transform(transform), rejects_path, days)
    tables.replace_days(accepted_rows(day_lines, ip_region, ip_geo, transform), table_path, days)


def ingest_job(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    table_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Ingest one day's raw JSON lines (every batch day when ``day`` is None)
    into the keyed ODS table, quarantining unreadable lines; returns the
    stored rows of the ingested days."""
    lines = landed.ad_log_lines(spark, data_dir)
    days = [day] if day else sorted(r[0] for r in lines.select("batch_day").distinct().collect())
    table_path = table_path or new_work_dir(spark, "ods")
    rejects_path = rejects_path or new_work_dir(spark, "rejects")
    ingest_days(spark, lines, landed.ip_region(spark, data_dir), landed.ip_geo(spark, data_dir), days, table_path, rejects_path)
    stored = tables.read_table(spark, table_path, STORED_SCHEMA).where(F.col("dt").isin(days))
    return stored.select(*INGEST_RESULT_COLUMNS)
