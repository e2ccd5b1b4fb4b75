"""Which impression a click is credited to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.device import device_key
from adlens.functions.time import parse_event_time
from adlens.operators.dedupe import latest_per_key
from adlens.plans.ods import ods_reference_sql, ods_rows
from adlens.schemas import DEVICE_ID_COLUMNS

#: Seconds of a device's time that are put in order at once.
STRETCH = 3600


def last_before(events: DataFrame, keys: list[str], payload: list[str], stretch: int = STRETCH) -> DataFrame:
    """Add ``last`` to every row: the ``payload`` of the last marked row with its keys.

    ``events`` has ``second`` (a long), ``order`` (which decides among equal seconds, later rows
    higher) and ``marked``. Marked rows of the same second count. Rows with a NULL key or second
    find nothing.

    No pairs are made. Each stretch of a key's time is put in order apart from the others, so that
    a key with very many rows is spread over tasks, and takes over the last marked row of earlier
    stretches from a table with one row for each stretch.
    """
    known = F.col("second").isNotNull()
    for key in keys:
        known = known & F.col(key).isNotNull()
    own = F.when(F.col("marked"), F.struct("second", "order", *payload))
    rows = events.where(known).withColumns({"stretch": F.floor(F.col("second") / stretch), "own": own})
    # Marked rows first, as those of the same second count.
    so_far = Window.partitionBy(*keys, "stretch").orderBy("second", F.col("marked").desc(), "order")
    rows = rows.withColumn("inside", F.last("own", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "stretch").agg(F.max("own").alias("own"))
    carried = carried.select(*keys, "stretch", F.last("own", ignorenulls=True).over(earlier).alias("carried"))
    found = rows.join(carried, [*keys, "stretch"]).select(*events.columns, F.coalesce("inside", "carried").alias("last"))
    return found.unionByName(events.where(~known), allowMissingColumns=True)


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each valid click to the last impression of its advertiser on its device."""
    columns = [*DEVICE_ID_COLUMNS, "advertisersid", "adcreativeid", "requestmode", "iseffective", "requestdate"]
    latest = latest_per_key(ods_rows(spark, data_dir, columns), ["uuid"], "dt")
    shown = latest.where("iseffective = 1 AND requestmode IN (2, 3)")
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), parse_event_time("requestdate"))
    events = shown.select(
        "uuid",
        "advertisersid",
        "adcreativeid",
        device_key().alias("device"),
        second.alias("second"),
        F.col("ingest_seq").alias("order"),
        (F.col("requestmode") == 2).alias("marked"),
    )
    found = last_before(events, ["device", "advertisersid"], ["uuid", "adcreativeid"]).where("NOT marked")
    return found.select(
        "uuid",
        "advertisersid",
        F.col("last.uuid").alias("impression_uuid"),
        F.col("last.adcreativeid").alias("credited_creative"),
        (F.col("second") - F.col("last.second")).alias("seconds_to_click"),
    )


CLICK_ATTRIBUTION_REFERENCE_SQL = ods_reference_sql(r"""
, latest AS (SELECT * FROM ods QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY dt DESC) = 1),
ids AS (SELECT uuid, unnest([imei, idfa, androidid, mac, openudid]) AS id, unnest(range(5)) AS place FROM latest),
devices AS (SELECT uuid, arg_min(id, place) AS device_key FROM ids
            WHERE translate(id, '0:-', '') <> '' AND id <> '02:00:00:00:00:00' GROUP BY uuid),
e AS (SELECT latest.*, device_key, CASE WHEN regexp_full_match(requestdate, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
             THEN try_strptime(replace(requestdate, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS at
      FROM latest LEFT JOIN devices USING (uuid) WHERE iseffective = 1)
SELECT c.uuid, c.advertisersid, i.uuid AS impression_uuid, i.adcreativeid AS credited_creative,
       date_diff('second', i.at, c.at) AS seconds_to_click
FROM (SELECT * FROM e WHERE requestmode = 3) c
LEFT JOIN (SELECT * FROM e WHERE requestmode = 2) i
  ON i.device_key = c.device_key AND i.advertisersid = c.advertisersid AND i.at <= c.at
QUALIFY row_number() OVER (PARTITION BY c.uuid ORDER BY i.at DESC NULLS LAST, i.ingest_seq DESC) = 1
""")
