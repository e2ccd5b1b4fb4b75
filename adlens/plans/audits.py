"""Quality audits of the landed log: versions, resends, lateness, device ids,
NULL profiles and event-time checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.device import is_placeholder, is_real_id
from adlens.functions.time import day_stamp, day_to_date, parse_event_time
from adlens.operators.dedupe import latest_per_key
from adlens.plans.ods import keyed_rows
from adlens.schemas import RAW_COLUMNS
from adlens.sources import landed

# Identifier columns whose coverage is audited, in report order.
COVERAGE_ID_COLUMNS = ["imei", "mac", "idfa", "androidid", "openudid"]


def latest_landed(events: DataFrame) -> DataFrame:
    """One landed row per (batch_day, uuid): the highest ingest_seq, NULL uuids left out."""
    return latest_per_key(keyed_rows(events), ["batch_day", "uuid"], "ingest_seq")


def uuid_dedupe_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch day and uuid: the winning ingest_seq, landed copies and versions."""
    ev = keyed_rows(landed.ad_events(spark, data_dir))
    return ev.groupBy("batch_day", "uuid").agg(
        F.max("ingest_seq").alias("ingest_seq"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("ingest_seq").alias("versions"),
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per batch day by how many days the event day lags the batch day."""
    rows = latest_landed(landed.ad_events(spark, data_dir)).select("batch_day", "requestdate")
    event_day = F.to_date(parse_event_time("requestdate"))
    lag = F.datediff(day_to_date("batch_day"), event_day).cast("int")
    return rows.groupBy("batch_day", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("records"))


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """uuids landed in two or more versions, with the raw fields that changed.

    A narrow aggregate over (uuid, ingest_seq, batch_day) finds the resent
    uuids first; only their rows go through the wide comparison.  A field is
    unchanged when all versions hold the same value (NULL counts as its own
    value); ``min``/``max`` and NULL counts decide this per field, so no
    per-field distinct count is needed.
    """
    ev = keyed_rows(landed.ad_events(spark, data_dir))
    versions = ev.groupBy("uuid").agg(
        F.count_distinct("ingest_seq").alias("versions"),
        F.count_distinct("batch_day").alias("days"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
    ).where(F.col("versions") >= 2)
    fields = sorted(c for c in RAW_COLUMNS if c != "uuid")
    resent = ev.join(versions.select("uuid"), "uuid", "left_semi")
    aggs = []
    for c in fields:
        differs = (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        aggs.append(F.coalesce(differs, F.lit(False)).alias(f"_chg_{c}"))
    changes = resent.groupBy("uuid").agg(*aggs)
    changed = F.filter(F.array(*[F.when(F.col(f"_chg_{c}"), F.lit(c)) for c in fields]), lambda x: x.isNotNull())
    return versions.join(changes, "uuid").select("uuid", "versions", "days", "first_seq", "last_seq", changed.alias("changed"))


def device_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch day and OS family: records carrying a real or a placeholder id."""
    rows = latest_landed(landed.ad_events(spark, data_dir))
    aggs = [F.count(F.lit(1)).alias("records")]
    for c in COVERAGE_ID_COLUMNS:
        aggs.append(F.count_if(is_real_id(c)).alias(f"with_{c}"))
        aggs.append(F.count_if(is_placeholder(c)).alias(f"placeholder_{c}"))
    return rows.groupBy("batch_day", "client").agg(*aggs)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every raw column per batch day.

    One aggregate computes all 87 counts per day; ``unpivot`` then turns the
    wide row into one row per column.
    """
    ev = landed.ad_events(spark, data_dir)
    wide = ev.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS]
    )
    long = wide.unpivot(["batch_day", "rows"], RAW_COLUMNS, "column_name", "nulls")
    return long.select(
        "batch_day", "column_name", "rows", "nulls", (F.col("nulls") / F.col("rows")).cast("double").alias("null_share")
    )


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event-time text with its timestamp and yyyyMMdd day."""
    texts = landed.ad_events(spark, data_dir).select("requestdate").where(F.col("requestdate").isNotNull()).distinct()
    ts = parse_event_time("requestdate")
    return texts.select("requestdate", ts.alias("event_time"), day_stamp(ts).alias("event_dt"))


def event_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch day whose event time agrees or disagrees with reqdate and reqhour."""
    ev = landed.ad_events(spark, data_dir)
    ts = parse_event_time("requestdate")
    status = (
        F.when(ts.isNull(), "unparsable")
        .when(F.col("reqdate").isNull() | F.col("reqhour").isNull(), "missing")
        .when(
            (F.col("reqdate") == F.date_format(ts, "yyyy-MM-dd")) & (F.col("reqhour") == F.hour(ts)),
            "match",
        )
        .otherwise("mismatch")
    )
    return ev.groupBy("batch_day", status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- reference SQL

_LATEST = """(SELECT * FROM ad_events WHERE uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_day, uuid ORDER BY ingest_seq DESC) = 1)"""

_EVENT_TIME_REFERENCE = r"""CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime(replace(requestdate, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""

UUID_DEDUPE_IN_BATCH_REFERENCE_SQL = """
SELECT batch_day, uuid, max(ingest_seq) AS ingest_seq, count(*) AS copies, count(DISTINCT ingest_seq) AS versions
FROM ad_events WHERE uuid IS NOT NULL GROUP BY batch_day, uuid
"""

LATE_EVENT_REPORT_REFERENCE_SQL = f"""
SELECT batch_day, lag_days, count(*) AS records FROM (
  SELECT batch_day, CAST(date_diff('day', CAST({_EVENT_TIME_REFERENCE} AS DATE), strptime(batch_day, '%Y%m%d')::DATE) AS INTEGER) AS lag_days
  FROM {_LATEST})
GROUP BY batch_day, lag_days
"""

DEVICE_ID_COVERAGE_REFERENCE_SQL = "SELECT batch_day, client, count(*) AS records, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (regexp_full_match({c}, '[0:\\-]*') OR {c} = '02:00:00:00:00:00')) AS with_{c}, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '[0:\\-]*') OR {c} = '02:00:00:00:00:00') AS placeholder_{c}"
    for c in COVERAGE_ID_COLUMNS
) + f" FROM {_LATEST} GROUP BY batch_day, client"

COLUMN_NULL_PROFILE_REFERENCE_SQL = " UNION ALL ".join(
    f"SELECT batch_day, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS DOUBLE) / count(*) AS null_share FROM ad_events GROUP BY batch_day"
    for c in RAW_COLUMNS
)

EVENT_TIME_PARSE_REFERENCE_SQL = f"""
SELECT requestdate, {_EVENT_TIME_REFERENCE} AS event_time, strftime({_EVENT_TIME_REFERENCE}, '%Y%m%d') AS event_dt
FROM (SELECT DISTINCT requestdate FROM ad_events WHERE requestdate IS NOT NULL)
"""

EVENT_TIME_CONSISTENCY_REFERENCE_SQL = f"""
SELECT batch_day, status, count(*) AS rows FROM (
  SELECT batch_day,
    CASE WHEN et IS NULL THEN 'unparsable'
         WHEN reqdate IS NULL OR reqhour IS NULL THEN 'missing'
         WHEN reqdate = strftime(et, '%Y-%m-%d') AND reqhour = hour(et) THEN 'match'
         ELSE 'mismatch' END AS status
  FROM (SELECT *, {_EVENT_TIME_REFERENCE} AS et FROM ad_events))
GROUP BY batch_day, status
"""

RESEND_AUDIT_REFERENCE_SQL = (
    "WITH v AS (SELECT DISTINCT ON (ingest_seq) * FROM ad_events WHERE uuid IS NOT NULL), "
    "g AS (SELECT uuid, count(*) AS versions, count(DISTINCT batch_day) AS days, min(ingest_seq) AS first_seq, "
    "max(ingest_seq) AS last_seq, list_filter(["
    + ", ".join(
        f"CASE WHEN count(DISTINCT \"{c}\") > 1 OR (count(\"{c}\") > 0 AND count(\"{c}\") < count(*)) THEN '{c}' END"
        for c in sorted(c for c in RAW_COLUMNS if c != "uuid")
    )
    + "], lambda x: x IS NOT NULL) AS changed FROM v GROUP BY uuid HAVING count(*) >= 2) SELECT * FROM g"
)
