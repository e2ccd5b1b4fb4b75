"""Streaming jobs: JSON ingest into the keyed ODS, and running region,
KPI and hourly counts over the landed log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.kpi import COUNT_MEASURES, KPI_INPUT_COLUMNS, MEASURES, kpi_rates, measure_predicates, paid_amount
from adlens.functions.time import parse_event_time
from adlens.operators.conform import conform
from adlens.operators.enrich import ip_enrich
from adlens.plans.ingest import INGEST_RESULT_COLUMNS, accepted_rows, rejected_lines
from adlens.plans.jobs import StopRequested, upsert_by_key
from adlens.plans.ods import STORED_FIELDS, STORED_SCHEMA, ods_reference_sql, with_unknown
from adlens.plans.reports import KPI_MEASURES_REFERENCE_SQL, RATES_REFERENCE_SQL
from adlens.session import new_work_dir
from adlens.sources import landed, tables
from adlens.streaming.sources import landed_stream
from adlens.streaming.versions import store_batch

# Event-time tolerance of the hourly windows.
HOURLY_WATERMARK = "6 days"


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- ingest


def merge_ingest_batch(spark: SparkSession, batch_lines: DataFrame, batch_id: int, table_path: str, rejects_path: str,
                       ip_region: DataFrame, ip_geo: DataFrame, progress=None) -> None:
    """Apply one micro-batch of raw lines: store its rejects, upsert its rows.

    Rejects are stored as partition ``batch_id=<id>``; accepted rows are
    merged into the days they touch, the highest line_id per (dt, uuid)
    winning.  Both steps replace what they write, so a replay is harmless.
    """
    tables.replace_days(rejected_lines(batch_lines).withColumn("batch_id", F.lit(str(batch_id))), rejects_path,
                        [str(batch_id)], partition="batch_id")
    rows = accepted_rows(batch_lines, ip_region, ip_geo).cache()
    days = sorted(r[0] for r in rows.select("dt").distinct().collect())
    if days:
        current = tables.read_table_if_exists(spark, table_path, STORED_SCHEMA)
        stored = None if current is None else conform(current.where(F.col("dt").isin(days)), STORED_FIELDS)
        latest = upsert_by_key(stored, rows, ["dt", "uuid"], ["line_id"])
        tables.replace_days(latest, table_path, days, progress=progress)
    rows.unpersist()


def start_ingest_stream(
    spark: SparkSession,
    landing_folder: str,
    ip_region: DataFrame,
    ip_geo: DataFrame,
    table_path: str,
    rejects_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    progress: Callable[[str, str | None], None] | None = None,
) -> None:
    """Ingest every raw line landed so far, then stop (restartable from ``checkpoint``)."""
    lines = landed_stream(spark, landing_folder, landed.AD_LOG_LINES, max_files_per_trigger)
    lines = lines.select("line_id", "batch_day", "line")

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_ingest_batch(spark, batch, batch_id, table_path, rejects_path, ip_region, ip_geo, progress)

    _run(lines.writeStream.foreachBatch(apply), checkpoint)


def _ingest_result(spark: SparkSession, table_path: str) -> DataFrame:
    return tables.read_table(spark, table_path, STORED_SCHEMA).select(*INGEST_RESULT_COLUMNS)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed raw lines as a stream, upserting the ODS by day and uuid."""
    table = new_work_dir(spark, "ods-stream")
    start_ingest_stream(
        spark, data_dir, landed.ip_region(spark, data_dir), landed.ip_geo(spark, data_dir), table, f"{table}-rejects",
        f"{table}-checkpoint",
    )
    return _ingest_result(spark, table)


def stream_restart_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the streaming ingest in the middle of a micro-batch, then restart it.

    The first run is stopped once readers see its rows and before
    the batch commits; the restart replays that batch from the checkpoint.
    The table equals that of one uninterrupted run.
    """
    table = new_work_dir(spark, "ods-stream")
    args = (spark, data_dir, landed.ip_region(spark, data_dir), landed.ip_geo(spark, data_dir), table,
            f"{table}-rejects", f"{table}-checkpoint")

    def stop_after_first_day(event: str, _day: str | None) -> None:
        if event == "committed":
            raise StopRequested("stopped inside a micro-batch")

    try:
        start_ingest_stream(*args, progress=stop_after_first_day)
    except Exception as e:
        if "stopped inside a micro-batch" not in str(e):
            raise
    start_ingest_stream(*args)
    return _ingest_result(spark, table)


# ---------------------------------------------------------------- running counts


def _keep_sums(
    spark: SparkSession,
    landing_folder: str,
    max_files: int | None,
    columns: list[str],
    contributions: Callable[[DataFrame], DataFrame],
    path: str,
    groups: list[str],
    measures: list[str],
    **watermark: str,
) -> None:
    """Apply every event landed so far to the running sums at ``path``, then stop.

    ``contributions`` adds ``groups`` and ``measures`` to the events, of which ``columns`` are read.
    """
    events = landed_stream(spark, landing_folder, landed.AD_EVENTS, max_files).where(F.col("uuid").isNotNull())
    events = events.select("batch_day", "uuid", "ingest_seq", *columns)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store_batch(spark, contributions(batch), batch_id, path, groups, measures, **watermark)

    _run(events.writeStream.foreachBatch(apply), f"{path}-checkpoint")


def _keep_region_sums(spark: SparkSession, data_dir: str, landing_folder: str, max_files: int | None, path: str, measures: list[str]) -> None:
    ip_region, ip_geo = landed.ip_region(spark, data_dir), landed.ip_geo(spark, data_dir)
    values = {}
    if measures:
        values = {m: F.when(holds, 1).otherwise(0).cast("bigint") for m, holds in measure_predicates().items()}
        values |= {"dsp_pay_money": paid_amount("winprice"), "dsp_cost_money": paid_amount("adpayment")}

    def contributions(events: DataFrame) -> DataFrame:
        return with_unknown(ip_enrich(events, ip_region, ip_geo)).withColumns({"dt": F.col("batch_day"), **values})

    columns = ["ip", *(KPI_INPUT_COLUMNS if measures else [])]
    _keep_sums(spark, landing_folder, max_files, columns, contributions, path, ["dt", "region", "city"], measures)


def running_region_counts(spark: SparkSession, delta_path: str) -> DataFrame:
    d = tables.read_table(spark, delta_path)
    return d.groupBy("dt", "region", "city").agg(F.sum("d_rows").alias("count")).where(F.col("count") > 0)


def region_count_stream(spark: SparkSession, data_dir: str, landing_folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running event counts per day, region and city from the landed log as a stream."""
    path = new_work_dir(spark, "region-count-deltas")
    _keep_region_sums(spark, data_dir, landing_folder or data_dir, max_files_per_trigger, path, [])
    return running_region_counts(spark, path).select("dt", "region", "city", F.col("count").cast("bigint"))


def running_kpis(spark: SparkSession, delta_path: str) -> DataFrame:
    d = tables.read_table(spark, delta_path)
    aggs = [F.sum("d_rows").alias("_rows")]
    for m in COUNT_MEASURES:
        aggs.append(F.sum(f"d_{m}").cast("bigint").alias(m))
    for m in ["dsp_pay_money", "dsp_cost_money"]:
        aggs.append(F.when(F.sum(f"n_{m}") > 0, F.sum(f"d_{m}")).cast("bigint").alias(m))
    k = d.groupBy("dt", "region", "city").agg(*aggs).where(F.col("_rows") > 0)
    return k.select("dt", "region", "city", *MEASURES, *kpi_rates())


def kpi_stream(spark: SparkSession, data_dir: str, landing_folder: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-day KPI measures per region and city from the landed log as a stream."""
    path = new_work_dir(spark, "kpi-deltas")
    _keep_region_sums(spark, data_dir, landing_folder or data_dir, max_files_per_trigger, path, MEASURES)
    return running_kpis(spark, path)


def hourly_window_stream(spark: SparkSession, data_dir: str, landing_folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Event-time hourly counts of events, requests, impressions and clicks.

    The watermark trails the latest event time by six days: later records
    still count, older ones are dropped, and stored versions are released once
    the watermark is six days past them.
    """
    t = parse_event_time("requestdate")
    modes = {"requests": 1, "impressions": 2, "clicks": 3}

    def contributions(events: DataFrame) -> DataFrame:
        return events.withColumns(
            {
                "event_ts": F.coalesce(t.cast("timestamp"), F.to_timestamp("batch_day", "yyyyMMdd")),
                "window_start": F.date_format(F.date_trunc("hour", t), "yyyy-MM-dd HH:mm:ss"),
                **{name: F.coalesce((F.col("requestmode") == mode).cast("bigint"), F.lit(0)) for name, mode in modes.items()},
            }
        )

    path = new_work_dir(spark, "hourly-deltas")
    _keep_sums(spark, landing_folder or data_dir, max_files_per_trigger, ["requestdate", "requestmode"], contributions, path,
               ["window_start"], list(modes), time_col="event_ts", delay=HOURLY_WATERMARK)
    d = tables.read_table(spark, path)
    out = d.groupBy("window_start").agg(
        F.sum("d_rows").cast("bigint").alias("events"),
        F.sum("d_requests").cast("bigint").alias("requests"),
        F.sum("d_impressions").cast("bigint").alias("impressions"),
        F.sum("d_clicks").cast("bigint").alias("clicks"),
    ).where(F.col("window_start").isNotNull() & (F.col("events") > 0))
    return out.select(F.to_timestamp_ntz("window_start").alias("window_start"), "events", "requests", "impressions", "clicks")


# ---------------------------------------------------------------- reference SQL
# DuckDB text of the final results over views ad_events, ip_region, ip_geo.

REGION_COUNT_STREAM_REFERENCE_SQL = ods_reference_sql("""
SELECT dt, region, city, count(*) AS count FROM (
  SELECT dt, coalesce(region, 'unknown') AS region, coalesce(city, 'unknown') AS city FROM ods)
GROUP BY dt, region, city
""")

KPI_STREAM_REFERENCE_SQL = ods_reference_sql(f"""
, k AS (SELECT dt, region, city, {KPI_MEASURES_REFERENCE_SQL}
        FROM (SELECT * EXCLUDE (region, city), coalesce(region, 'unknown') AS region,
                     coalesce(city, 'unknown') AS city FROM ods) GROUP BY dt, region, city)
SELECT *, {RATES_REFERENCE_SQL} FROM k
""")

HOURLY_WINDOW_STREAM_REFERENCE_SQL = r"""
WITH latest AS (SELECT * FROM ad_events WHERE uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_day, uuid ORDER BY ingest_seq DESC) = 1),
t AS (SELECT *, CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(requestdate, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS et FROM latest)
SELECT date_trunc('hour', et) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE requestmode = 1) AS requests,
       count(*) FILTER (WHERE requestmode = 2) AS impressions,
       count(*) FILTER (WHERE requestmode = 3) AS clicks
FROM t WHERE et IS NOT NULL GROUP BY 1
"""
