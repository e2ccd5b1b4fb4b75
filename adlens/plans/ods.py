"""The ODS (operational data store): the keyed, enriched detail table.

An ODS row is the latest landed version of one record (highest ``ingest_seq``
per batch day and uuid), with region, city and coordinates added from its IP.
Records without a uuid cannot be keyed and go to the rejects instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.dedupe import latest_per_key, latest_per_key_of_wide_rows
from adlens.operators.enrich import ip_enrich
from adlens.schemas import LINEAGE_FIELDS, ODS_COLUMNS, ODS_FIELDS, RAW_COLUMNS, struct_type
from adlens.sources import landed

ODS_KEY = ["dt", "uuid"]
ODS_RESULT_COLUMNS = ["dt", "uuid", "ingest_seq", "region", "city", "longitude", "latitude"]

# Stored layout: lineage (which landed row or log line won), the 91 ODS
# columns with the enrichment after ``ph``, and the day partition ``dt``.
STORED_FIELDS = LINEAGE_FIELDS + ODS_FIELDS + [("dt", "string")]
STORED_SCHEMA = struct_type(STORED_FIELDS)


def keyed_rows(events: DataFrame) -> DataFrame:
    """Landed rows that carry a uuid (the rest are rejects)."""
    return events.where(F.col("uuid").isNotNull())


def null_uuid_rejects(events: DataFrame) -> DataFrame:
    """Landed rows that cannot be keyed, with the reason."""
    return events.where(F.col("uuid").isNull()).withColumn("reason", F.lit("null_uuid"))


def ods_from_events(
    events: DataFrame,
    ip_region: DataFrame,
    ip_geo: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """ODS rows: ``dt``, ``ingest_seq`` and the 91 ODS columns, one per (dt, uuid).

    ``columns`` narrows the rows to the ODS columns a caller needs (the key,
    ``ip`` and lineage are always kept), which keeps plans small; Catalyst
    prunes the scan to the same columns either way.  ``transform`` is an
    optional user step applied between the enrichment and the ODS projection
    (``DataFrame.transform``).
    """
    if columns is not None:
        wanted = set(columns) | {"uuid", "ip"}
        events = events.select("ingest_seq", "batch_day", *[c for c in RAW_COLUMNS if c in wanted])
    latest_rows = latest_per_key_of_wide_rows if columns is None else latest_per_key
    latest = latest_rows(keyed_rows(events), ["batch_day", "uuid"], "ingest_seq")
    enriched = ip_enrich(latest, ip_region, ip_geo)
    if transform is not None:
        enriched = enriched.transform(transform)
    present = set(enriched.columns)
    return enriched.select(F.col("batch_day").alias("dt"), "ingest_seq", *[c for c in ODS_COLUMNS if c in present])


def ods_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """ODS rows built from the typed landed log of ``data_dir`` (optionally
    narrowed to ``columns``)."""
    return ods_from_events(
        landed.ad_events(spark, data_dir),
        landed.ip_region(spark, data_dir),
        landed.ip_geo(spark, data_dir),
        columns=columns,
    )


def stored_layout(ods: DataFrame) -> DataFrame:
    """ODS rows in the stored layout (missing lineage columns become NULL)."""
    from adlens.operators.conform import conform

    return conform(ods, STORED_FIELDS)


def with_unknown(df: DataFrame, cols: tuple[str, ...] = ("region", "city")) -> DataFrame:
    """Replace NULL grouping values by 'unknown' so no event drops out of a report."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("unknown")) for c in cols})



# DuckDB reference SQL for the ODS rows, used by tests as a common table
# expression named ``ods``: the same rules written independently with a plain
# BETWEEN join, over views ad_events, ip_region and ip_geo.
ODS_REFERENCE_CTE = r"""
ods_latest AS (
  SELECT * FROM ad_events WHERE uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_day, uuid ORDER BY ingest_seq DESC) = 1
),
ods_num AS (
  SELECT *,
    CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND try_cast(split_part(ip, '.', 1) AS BIGINT) <= 255
          AND try_cast(split_part(ip, '.', 2) AS BIGINT) <= 255
          AND try_cast(split_part(ip, '.', 3) AS BIGINT) <= 255
          AND try_cast(split_part(ip, '.', 4) AS BIGINT) <= 255
         THEN try_cast(split_part(ip, '.', 1) AS BIGINT) * 16777216
            + try_cast(split_part(ip, '.', 2) AS BIGINT) * 65536
            + try_cast(split_part(ip, '.', 3) AS BIGINT) * 256
            + try_cast(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
  FROM ods_latest
),
ods AS (
  SELECT e.batch_day AS dt, e.* EXCLUDE (ip_num),
         string_split(r.region_path, '|')[3] AS region,
         string_split(r.region_path, '|')[4] AS city,
         CAST(g.longitude AS DOUBLE) AS longitude,
         CAST(g.latitude AS DOUBLE) AS latitude
  FROM ods_num e
  LEFT JOIN ip_region r ON e.ip_num BETWEEN r.ip_start AND r.ip_end
  LEFT JOIN ip_geo g ON e.ip_num BETWEEN g.ip_start AND g.ip_end
)
"""


def ods_reference_sql(select: str) -> str:
    """Wrap a query over the ``ods`` view with the ODS reference CTE."""
    return "WITH " + ODS_REFERENCE_CTE + select
