"""Traffic analytics over the ODS rows: shares, trends, places, sessions,
users, devices, price distributions and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.device import device_key
from adlens.functions.kpi import KPI_INPUT_COLUMNS, measure_predicates, paid_amount
from adlens.schemas import DEVICE_ID_COLUMNS
from adlens.functions.time import day_stamp, day_to_date, parse_event_time
from adlens.plans.ods import ods_reference_sql, ods_rows, with_unknown
from adlens.sources import landed

# Size of the HyperLogLog sketches (log2 of the register count).  At 16 the
# relative standard error is about 0.4%, so a 3% bound is about seven standard
# errors; small groups stay in the sketch's exact list mode.  Sketches are a
# few tens of KB per group and merge across days with ``hll_union_agg``.
HLL_LG_CONFIG_K = 16
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _count() -> Column:
    return F.count(F.lit(1))


def city_share_of_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's share of its region's and of the day's events.

    The windows run over the aggregated (dt, region, city) rows, so a
    partition holds a day's cities, never its events.
    """
    per_city = with_unknown(ods_rows(spark, data_dir, [])).groupBy("dt", "region", "city").agg(_count().alias("events"))
    region_total = F.sum("events").over(Window.partitionBy("dt", "region"))
    day_total = F.sum("events").over(Window.partitionBy("dt"))
    return per_city.select(
        "dt",
        "region",
        "city",
        "events",
        (F.col("events") / region_total).cast("double").alias("region_share"),
        (F.col("events") / day_total).cast("double").alias("day_share"),
    )


def day_over_day_kpi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, wins and spend per region and day, beside the previous day's.

    Every region gets a row for each calendar day from the first to the last
    batch day (0 where it had no rows).  The day range is two scalars read
    from the aggregate; the grid is an explode per region, not a cross join.
    """
    ods = with_unknown(ods_rows(spark, data_dir, KPI_INPUT_COLUMNS), ("region",))
    preds = measure_predicates()
    daily = ods.groupBy("region", "dt").agg(
        _count().alias("events"),
        F.count_if(preds["success_rtx_cnt"]).alias("success_rtx_cnt"),
        F.coalesce(F.sum(paid_amount("winprice")), F.lit(0).cast("bigint")).alias("dsp_pay_money"),
    )
    keyed = landed.ad_events(spark, data_dir).where(F.col("uuid").isNotNull())
    first_day, last_day = keyed.agg(F.min("batch_day"), F.max("batch_day")).first()
    if first_day is None:
        days = F.array().cast("array<string>")
    else:
        dates = F.sequence(day_to_date(F.lit(first_day)), day_to_date(F.lit(last_day)))
        days = F.transform(dates, lambda d: day_stamp(d))
    grid = daily.select("region").distinct().select("region", F.explode(days).alias("dt"))
    full = grid.join(daily, ["region", "dt"], "left").na.fill(0, ["events", "success_rtx_cnt", "dsp_pay_money"])
    w = Window.partitionBy("region").orderBy("dt")
    prev = {c: F.lag(c).over(w) for c in ["events", "success_rtx_cnt", "dsp_pay_money"]}
    out = full.select(
        "region",
        "dt",
        "events",
        "success_rtx_cnt",
        "dsp_pay_money",
        prev["events"].alias("prev_events"),
        prev["success_rtx_cnt"].alias("prev_success_rtx_cnt"),
        prev["dsp_pay_money"].alias("prev_dsp_pay_money"),
    )
    change = F.col("events") - F.col("prev_events")
    return out.withColumns(
        {
            "events_change": change,
            "events_growth": F.try_divide(change, F.col("prev_events")).cast("double"),
        }
    )


def city_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position and coordinate coverage of each region and city's events."""
    ods = with_unknown(ods_rows(spark, data_dir, []))
    located = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    return ods.groupBy("region", "city").agg(
        _count().alias("events"),
        F.count_if(located).alias("located"),
        F.avg(F.when(located, F.col("longitude"))).alias("mean_longitude"),
        F.avg(F.when(located, F.col("latitude"))).alias("mean_latitude"),
    )


def _device_values(df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, value) for each non-empty imei, idfa or androidid of each row."""
    ids = F.array(*[F.col(c) for c in ["imei", "idfa", "androidid"]])
    return df.select(*keys, F.explode(ids).alias("_device")).where(
        F.col("_device").isNotNull() & (F.length("_device") > 0)
    )


def _distinct_device_counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return _device_values(df, keys).groupBy(*keys).agg(F.count_distinct("_device").alias(name))


def geo_grid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, clicks and distinct devices per one-degree grid cell."""
    ods = ods_rows(spark, data_dir, ["requestmode", "imei", "idfa", "androidid"])
    ods = ods.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    cells = ods.withColumns(
        {"cell_lon": F.floor("longitude").cast("int"), "cell_lat": F.floor("latitude").cast("int")}
    )
    keys = ["cell_lon", "cell_lat"]
    traffic = cells.groupBy(*keys).agg(
        _count().alias("events"), F.count_if(F.col("requestmode") == 3).alias("clicks")
    )
    devices = _distinct_device_counts(cells, keys, "devices")
    return traffic.join(devices, keys, "left").select(
        *keys, "events", "clicks", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices")
    )


def bid_price_histogram(spark: SparkSession, data_dir: str, width: int = 500) -> DataFrame:
    """Bids, wins and mean win price per day and bid-price bucket."""
    ods = ods_rows(spark, data_dir, ["isbid", "bidprice", "iswin", "winprice"])
    ods = ods.where((F.col("isbid") == 1) & F.col("bidprice").isNotNull())
    bucket = (F.floor(F.col("bidprice") / width) * width).cast("bigint")
    won = F.col("iswin") == 1
    agg = ods.groupBy("dt", bucket.alias("bucket")).agg(
        _count().alias("bids"),
        F.count_if(won).alias("wins"),
        F.avg(F.when(won & (F.col("winprice") >= 0), F.col("winprice"))).alias("mean_winprice"),
    )
    return agg.withColumn("win_rate", (F.col("wins") / F.col("bids")).cast("double"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad session: events, impressions, clicks, time span, billed click."""
    ods = ods_rows(spark, data_dir, ["sessionid", "requestmode", "requestdate", "iseffective", "isbilling"])
    ods = ods.where(F.col("sessionid").isNotNull())
    ts = parse_event_time("requestdate")
    billed_click = F.coalesce(
        (F.col("requestmode") == 3) & (F.col("iseffective") == 1) & (F.col("isbilling") == 1), F.lit(False)
    )
    return ods.groupBy("sessionid").agg(
        _count().alias("events"),
        F.count_if(F.col("requestmode") == 2).alias("impressions"),
        F.count_if(F.col("requestmode") == 3).alias("clicks"),
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_seen"),
        F.bool_or(billed_click).alias("billed_click"),
    )


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user and day: events, apps, valid clicks, regions and spend."""
    ods = ods_rows(spark, data_dir, KPI_INPUT_COLUMNS + ["userid", "appid"])
    ods = ods.where(F.col("userid").isNotNull() & (F.length("userid") > 0))
    return ods.groupBy("dt", "userid").agg(
        _count().alias("events"),
        F.count_distinct("appid").alias("apps"),
        F.count_if((F.col("requestmode") == 3) & (F.col("iseffective") == 1)).alias("clicks"),
        F.count_distinct("region").alias("regions"),
        F.sum(paid_amount("winprice")).alias("dsp_pay_money"),
    )


def exact_median_per_group(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of an integer column per group, from its value histogram.

    Values are first grouped into (group, value, frequency); the running
    frequency then locates the middle one or two values.  Only the histogram
    (distinct values per group) is windowed, so a group with many rows never
    sits whole in one task.
    """
    hist = counts.groupBy(group, value).agg(_count().alias("_freq"))
    w = Window.partitionBy(group).orderBy(value)
    cum = hist.select(
        group,
        value,
        F.sum("_freq").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_freq").over(Window.partitionBy(group)).alias("_n"),
    )
    lo_pos = F.floor((F.col("_n") + 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2) + 1
    lo = F.min(F.when(F.col("_cum") >= lo_pos, F.col(value)))
    hi = F.min(F.when(F.col("_cum") >= hi_pos, F.col(value)))
    return cum.groupBy(group).agg(((lo + hi) / 2).cast("double").alias("median"))


def suspicious_ip_traffic(spark: SparkSession, data_dir: str, factor: float = 50, floor_events: int = 100) -> DataFrame:
    """IPs whose daily events are far above the day's median IP."""
    ods = ods_rows(spark, data_dir, ["imei", "idfa", "androidid"]).where(F.col("ip").isNotNull())
    per_ip = ods.groupBy("dt", "ip").agg(_count().alias("events"))
    medians = exact_median_per_group(per_ip, "dt", "events").withColumnRenamed("median", "median_events")
    flagged = per_ip.join(F.broadcast(medians), "dt").where(
        (F.col("events") >= factor * F.col("median_events")) & (F.col("events") >= floor_events)
    )
    devices = _distinct_device_counts(ods.join(flagged.select("dt", "ip"), ["dt", "ip"], "left_semi"), ["dt", "ip"], "devices")
    return flagged.join(devices, ["dt", "ip"], "left").select(
        "dt",
        "ip",
        "events",
        F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"),
        "median_events",
        (F.col("events") / F.col("median_events")).cast("double").alias("ratio"),
    )


def _device_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ods = with_unknown(ods_rows(spark, data_dir, DEVICE_ID_COLUMNS))
    return ods.select("region", "city", device_key().alias("device_key")).where(F.col("device_key").isNotNull())


def exact_distinct_devices_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct devices per region and city."""
    return _device_rows(spark, data_dir).groupBy("region", "city").agg(F.count_distinct("device_key").alias("devices"))


def approx_distinct_devices_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per region and city from a fixed-size HyperLogLog sketch."""
    return _device_rows(spark, data_dir).groupBy("region", "city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_key", HLL_LG_CONFIG_K)).alias("devices_approx")
    )


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily distinct users and devices over the whole landed log."""
    ev = landed.ad_events(spark, data_dir)
    user = F.when(F.length("userid") > 0, F.col("userid"))
    return ev.groupBy("batch_day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(user, HLL_LG_CONFIG_K)).alias("users_approx"),
        F.hll_sketch_estimate(F.hll_sketch_agg(device_key(), HLL_LG_CONFIG_K)).alias("devices_approx"),
    )


def win_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the win price per region."""
    ods = with_unknown(ods_rows(spark, data_dir, ["iswin", "winprice"]), ("region",)).where(
        (F.col("iswin") == 1) & F.col("winprice").isNotNull()
    )
    q = F.percentile_approx("winprice", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = ods.groupBy("region").agg(_count().alias("n"), q.alias("_q"))
    return agg.select("region", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_apps(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested apps with their counts.

    Counts are exact: a hash aggregate with map-side combine keeps one counter
    per app and partition, and ``orderBy(...).limit(k)`` plans as a bounded
    top-k, so memory stays bounded by the app count, not the row count.
    """
    ev = landed.ad_events(spark, data_dir).where(F.col("appid").isNotNull())
    counts = ev.groupBy("appid").agg(_count().alias("est_events"))
    return counts.orderBy(F.col("est_events").desc(), F.col("appid").asc()).limit(k)


def win_rate_anomaly(spark: SparkSession, data_dir: str, z_limit: float = 3.0, min_other_days: int = 3) -> DataFrame:
    """Region-days whose win rate departs sharply from the region's other days.

    Rates are aggregated per (region, dt) first; each region's day rates (one
    per day, so bounded by the number of days) are gathered beside each day to
    take the mean and population deviation of the other days exactly.
    """
    ods = with_unknown(ods_rows(spark, data_dir, KPI_INPUT_COLUMNS), ("region",))
    preds = measure_predicates()
    daily = ods.groupBy("region", "dt").agg(
        F.count_if(preds["join_rtx_cnt"]).alias("j"), F.count_if(preds["success_rtx_cnt"]).alias("s")
    )
    rated = daily.select("region", "dt", F.try_divide(F.col("s"), F.col("j")).cast("double").alias("rate")).where(
        F.col("rate").isNotNull()
    )
    all_days = F.collect_list(F.struct("dt", "rate")).over(Window.partitionBy("region"))
    with_all = rated.withColumn("_all", all_days)
    others = F.transform(F.filter("_all", lambda x: x["dt"] != F.col("dt")), lambda x: x["rate"])
    o = with_all.select("region", "dt", "rate", others.alias("_o"))
    n = F.size("_o")
    mean = F.aggregate("_o", F.lit(0.0), lambda acc, x: acc + x) / n
    o = o.withColumn("other_mean", F.when(n > 0, mean))
    var = F.aggregate("_o", F.lit(0.0), lambda acc, x: acc + (x - F.col("other_mean")) * (x - F.col("other_mean"))) / n
    o = o.withColumn("other_sd", F.when(n > 0, F.sqrt(var)))
    o = o.withColumn("z", (F.col("rate") - F.col("other_mean")) / F.col("other_sd"))
    return o.where((F.size("_o") >= min_other_days) & (F.col("other_sd") > 0) & (F.abs("z") >= z_limit)).select(
        "region", "dt", "rate", "other_mean", "other_sd", "z"
    )


# Day offsets at which device retention is measured.
RETENTION_OFFSETS = [1, 3, 7]


def device_retention(spark: SparkSession, data_dir: str, offsets: list[int] = RETENTION_OFFSETS) -> DataFrame:
    """Share of each day's devices seen again ``k`` days later, for each offset.

    Devices are the ODS device keys.  Each offset is an equi-join of distinct
    (device, day) rows on (device, day + k), so every row finds at most one
    partner; no pairs of a device's days are formed.  ``retained`` and
    ``retention`` are NULL when day + k lies after the last day of the data.
    """
    ods = ods_rows(spark, data_dir, DEVICE_ID_COLUMNS)
    days = ods.select(device_key().alias("device_key"), day_to_date("dt").alias("day")).where(
        F.col("device_key").isNotNull()
    ).distinct()
    last_day = days.agg(F.max("day")).first()[0]
    base = days.groupBy("day").agg(F.count(F.lit(1)).alias("devices"))
    out = None
    for k in offsets:
        later = days.select("device_key", F.date_sub("day", k).alias("day"))
        kept = days.join(later, ["device_key", "day"], "left_semi").groupBy("day").agg(F.count(F.lit(1)).alias("retained"))
        part = base.join(kept, "day", "left").select(
            "day", F.lit(k).alias("offset_days"), "devices", F.coalesce("retained", F.lit(0)).alias("retained")
        )
        out = part if out is None else out.unionByName(part)
    observable = F.lit(last_day is not None) & (F.date_add("day", F.col("offset_days")) <= F.lit(last_day))
    return out.select(
        day_stamp("day").alias("dt"),
        "offset_days",
        "devices",
        F.when(observable, F.col("retained")).cast("bigint").alias("retained"),
        F.when(observable, F.col("retained") / F.col("devices")).cast("double").alias("retention"),
    )


# ---------------------------------------------------------------- reference SQL

_UNKNOWN = "coalesce(region, 'unknown') AS region, coalesce(city, 'unknown') AS city"
_PAID = """adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
  AND iswin = 1 AND adorderid > 20000 AND adcreativeid > 200000"""
_EVENT_TIME = r"""CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime(replace(requestdate, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""
_DEVICE_KEY = "coalesce(" + ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND NOT (regexp_full_match({c}, '[0:\\-]*') OR {c} = '02:00:00:00:00:00') THEN {c} END"
    for c in ["imei", "idfa", "androidid", "mac", "openudid"]
) + ")"

CITY_SHARE_OF_REGION_REFERENCE_SQL = ods_reference_sql(f"""
, c AS (SELECT dt, region, city, count(*) AS events FROM (SELECT dt, {_UNKNOWN} FROM ods) GROUP BY ALL)
SELECT dt, region, city, events,
       events / sum(events) OVER (PARTITION BY dt, region) AS region_share,
       events / sum(events) OVER (PARTITION BY dt) AS day_share
FROM c
""")

DAY_OVER_DAY_KPI_CHANGE_REFERENCE_SQL = ods_reference_sql(f"""
, d AS (SELECT coalesce(region, 'unknown') AS region, dt, count(*) AS events,
               count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1)
                 AS success_rtx_cnt,
               coalesce(CAST(sum(CASE WHEN {_PAID} THEN floor(winprice / 1000) ELSE 0 END) AS BIGINT), 0) AS dsp_pay_money
        FROM ods GROUP BY ALL),
days AS (SELECT strftime(x, '%Y%m%d') AS dt FROM (SELECT unnest(generate_series(
           min(strptime(dt, '%Y%m%d')), max(strptime(dt, '%Y%m%d')), INTERVAL 1 DAY)) AS x FROM d)),
g AS (SELECT r.region, days.dt FROM (SELECT DISTINCT region FROM d) r CROSS JOIN days),
f AS (SELECT g.region, g.dt, coalesce(events, 0) AS events, coalesce(success_rtx_cnt, 0) AS success_rtx_cnt,
             coalesce(dsp_pay_money, 0) AS dsp_pay_money FROM g LEFT JOIN d USING (region, dt)),
p AS (SELECT *, lag(events) OVER w AS prev_events, lag(success_rtx_cnt) OVER w AS prev_success_rtx_cnt,
             lag(dsp_pay_money) OVER w AS prev_dsp_pay_money FROM f WINDOW w AS (PARTITION BY region ORDER BY dt))
SELECT *, events - prev_events AS events_change,
       CAST(events - prev_events AS DOUBLE) / nullif(prev_events, 0) AS events_growth FROM p
""")

CITY_CENTROIDS_REFERENCE_SQL = ods_reference_sql(f"""
SELECT region, city, count(*) AS events,
       count(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS located,
       avg(longitude) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS mean_longitude,
       avg(latitude) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS mean_latitude
FROM (SELECT * EXCLUDE (region, city), {_UNKNOWN} FROM ods) GROUP BY region, city
""")

GEO_GRID_TRAFFIC_REFERENCE_SQL = ods_reference_sql("""
, c AS (SELECT *, CAST(floor(longitude) AS INTEGER) AS cell_lon, CAST(floor(latitude) AS INTEGER) AS cell_lat
        FROM ods WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
t AS (SELECT cell_lon, cell_lat, count(*) AS events, count(*) FILTER (WHERE requestmode = 3) AS clicks FROM c GROUP BY ALL),
v AS (SELECT cell_lon, cell_lat, count(DISTINCT d) AS devices FROM (
        SELECT cell_lon, cell_lat, unnest([imei, idfa, androidid]) AS d FROM c) WHERE d IS NOT NULL AND length(d) > 0
      GROUP BY ALL)
SELECT t.cell_lon, t.cell_lat, events, clicks, coalesce(devices, 0) AS devices FROM t LEFT JOIN v USING (cell_lon, cell_lat)
""")

BID_PRICE_HISTOGRAM_REFERENCE_SQL = ods_reference_sql("""
SELECT dt, CAST(floor(bidprice / 500) * 500 AS BIGINT) AS bucket, count(*) AS bids,
       count(*) FILTER (WHERE iswin = 1) AS wins,
       avg(winprice) FILTER (WHERE iswin = 1 AND winprice >= 0) AS mean_winprice,
       CAST(count(*) FILTER (WHERE iswin = 1) AS DOUBLE) / count(*) AS win_rate
FROM ods WHERE isbid = 1 AND bidprice IS NOT NULL GROUP BY ALL
""")

SESSION_SUMMARY_REFERENCE_SQL = ods_reference_sql(f"""
SELECT sessionid, count(*) AS events, count(*) FILTER (WHERE requestmode = 2) AS impressions,
       count(*) FILTER (WHERE requestmode = 3) AS clicks,
       min({_EVENT_TIME}) AS first_seen, max({_EVENT_TIME}) AS last_seen,
       coalesce(bool_or(requestmode = 3 AND iseffective = 1 AND isbilling = 1), false) AS billed_click
FROM ods WHERE sessionid IS NOT NULL GROUP BY sessionid
""")

USER_DAILY_ACTIVITY_REFERENCE_SQL = ods_reference_sql(f"""
SELECT dt, userid, count(*) AS events, count(DISTINCT appid) AS apps,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
       count(DISTINCT region) AS regions,
       CAST(sum(CASE WHEN {_PAID} THEN floor(winprice / 1000) ELSE 0 END) AS BIGINT) AS dsp_pay_money
FROM ods WHERE userid IS NOT NULL AND length(userid) > 0 GROUP BY dt, userid
""")

SUSPICIOUS_IP_TRAFFIC_REFERENCE_SQL = ods_reference_sql("""
, p AS (SELECT dt, ip, count(*) AS events FROM ods WHERE ip IS NOT NULL GROUP BY ALL),
m AS (SELECT dt, CAST(median(events) AS DOUBLE) AS median_events FROM p GROUP BY dt),
v AS (SELECT dt, ip, count(DISTINCT d) AS devices FROM (
        SELECT dt, ip, unnest([imei, idfa, androidid]) AS d FROM ods WHERE ip IS NOT NULL)
      WHERE d IS NOT NULL AND length(d) > 0 GROUP BY ALL)
SELECT p.dt, p.ip, events, coalesce(devices, 0) AS devices, median_events, events / median_events AS ratio
FROM p JOIN m USING (dt) LEFT JOIN v USING (dt, ip)
WHERE events >= 50 * median_events AND events >= 100
""")

EXACT_DISTINCT_DEVICES_PER_CITY_REFERENCE_SQL = ods_reference_sql(f"""
SELECT region, city, count(DISTINCT dk) AS devices FROM (
  SELECT {_UNKNOWN}, {_DEVICE_KEY} AS dk FROM ods) WHERE dk IS NOT NULL GROUP BY region, city
""")

WIN_RATE_ANOMALY_REFERENCE_SQL = ods_reference_sql("""
, d AS (SELECT coalesce(region, 'unknown') AS region, dt,
          CAST(count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1) AS DOUBLE)
          / nullif(count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                                     AND isbid = 1 AND adorderid <> 0), 0) AS rate
        FROM ods GROUP BY ALL),
r AS (SELECT * FROM d WHERE rate IS NOT NULL),
s AS (SELECT a.region, a.dt, a.rate, avg(b.rate) AS other_mean, stddev_pop(b.rate) AS other_sd, count(*) AS n
      FROM r a JOIN r b ON a.region = b.region AND a.dt <> b.dt GROUP BY a.region, a.dt, a.rate)
SELECT region, dt, rate, other_mean, other_sd, (rate - other_mean) / other_sd AS z FROM s
WHERE n >= 3 AND other_sd > 0 AND abs((rate - other_mean) / other_sd) >= 3
""")

DEVICE_RETENTION_REFERENCE_SQL = ods_reference_sql(f"""
, d AS (SELECT DISTINCT {_DEVICE_KEY} AS dk, strptime(dt, '%Y%m%d')::DATE AS day FROM ods),
d2 AS (SELECT * FROM d WHERE dk IS NOT NULL),
last AS (SELECT max(day) AS last_day FROM d2),
offs AS (SELECT unnest([1, 3, 7]) AS k),
base AS (SELECT day, count(*) AS devices FROM d2 GROUP BY day),
kept AS (SELECT a.day, k, count(*) AS retained FROM d2 a JOIN offs ON true
         JOIN d2 b ON a.dk = b.dk AND b.day = a.day + k GROUP BY a.day, k)
SELECT strftime(base.day, '%Y%m%d') AS dt, CAST(offs.k AS INTEGER) AS offset_days, devices,
       CASE WHEN base.day + offs.k <= last_day THEN coalesce(retained, 0) END AS retained,
       CASE WHEN base.day + offs.k <= last_day THEN CAST(coalesce(retained, 0) AS DOUBLE) / devices END AS retention
FROM base CROSS JOIN offs CROSS JOIN last LEFT JOIN kept ON kept.day = base.day AND kept.k = offs.k
""")
