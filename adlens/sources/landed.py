"""Readers of the landed tables in a data folder (one Parquet dataset each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schemas import RAW_FIELDS, ddl

# Declared layouts of the landed tables.  Reading with a declared schema skips
# footer inference and pins the types the jobs rely on.
AD_EVENTS_SCHEMA = "ingest_seq bigint, batch_day string, " + ddl(RAW_FIELDS)
AD_LOG_LINES_SCHEMA = "line_id bigint, batch_day string, received_at timestamp_ntz, line string"
IP_REGION_SCHEMA = "ip_start bigint, ip_end bigint, region_path string"
IP_GEO_SCHEMA = "ip_start bigint, ip_end bigint, longitude float, latitude float"

AD_EVENTS = "ad_events"
AD_LOG_LINES = "ad_log_lines"
IP_REGION = "ip_region"
IP_GEO = "ip_geo"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landed log: ingest_seq, batch_day and the 87 raw fields."""
    return read_table(spark, data_dir, AD_EVENTS, AD_EVENTS_SCHEMA)


def ad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON lines: line_id, batch_day, received_at, line."""
    return read_table(spark, data_dir, AD_LOG_LINES, AD_LOG_LINES_SCHEMA)


def ip_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP-to-place ranges: ip_start, ip_end, region_path."""
    return read_table(spark, data_dir, IP_REGION, IP_REGION_SCHEMA)


def ip_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP-to-coordinates ranges: ip_start, ip_end, longitude, latitude."""
    return read_table(spark, data_dir, IP_GEO, IP_GEO_SCHEMA)
