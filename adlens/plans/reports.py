"""KPI and traffic reports over the ODS rows.

All KPI reports share the eleven measures of ``adlens.functions.kpi``; they
differ only in their grouping keys and in whether groups are filtered.  Each
is one partial + final hash aggregate (a single shuffle on the grouping keys,
with map-side combine so a hot group never lands whole in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.kpi import (
    KPI_INPUT_COLUMNS,
    MEASURES,
    kpi_measures,
    kpi_nonzero,
    kpi_rates,
    paid,
    price_units,
)
from adlens.plans.ods import ods_reference_sql, ods_rows, with_unknown

# ---------------------------------------------------------------- builders


def kpi_aggregate(ods: DataFrame, keys: list[str]) -> DataFrame:
    """The eleven KPI measures per group, no group dropped."""
    return ods.groupBy(*keys).agg(*kpi_measures())


def kpi_with_rates(ods: DataFrame, keys: list[str]) -> DataFrame:
    """Measures plus the two rates (NULL when a divisor is 0), no group dropped."""
    return kpi_aggregate(ods, keys).select(*keys, *MEASURES, *kpi_rates())


def region_kpis(ods: DataFrame) -> DataFrame:
    """The ad KPI report: measures per region and city, keeping only groups with
    bids, wins, valid clicks and billed clicks, plus the two rates."""
    keys = ["region", "city"]
    agg = kpi_aggregate(with_unknown(ods), keys)
    return agg.where(kpi_nonzero()).select(*keys, *MEASURES, *kpi_rates())


def region_city_counts(ods: DataFrame) -> DataFrame:
    """Events per region and city, NULL places counted as 'unknown'."""
    return with_unknown(ods).groupBy("region", "city").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- queries


def ads_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship KPI report per region and city over all ODS rows."""
    return region_kpis(ods_rows(spark, data_dir, KPI_INPUT_COLUMNS))


def kpi_report_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI measures per region and city with no group filter."""
    return kpi_aggregate(with_unknown(ods_rows(spark, data_dir, KPI_INPUT_COLUMNS)), ["region", "city"])


def region_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per region and city over every day."""
    return region_city_counts(ods_rows(spark, data_dir, []))


def hourly_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI measures per batch day and event hour (NULL hour is its own group)."""
    return kpi_with_rates(ods_rows(spark, data_dir, KPI_INPUT_COLUMNS + ["reqhour"]), ["dt", "reqhour"])


def app_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI measures per app, with the app's most frequent name.

    ``mode(..., deterministic=True)`` picks the most frequent non-NULL name and
    the smallest one on ties; it is a partial aggregate like the measures.
    """
    ods = ods_rows(spark, data_dir, KPI_INPUT_COLUMNS + ["appid", "appname"])
    agg = ods.groupBy("appid").agg(F.mode("appname", True).alias("appname"), *kpi_measures())
    return agg.select("appid", "appname", *MEASURES, *kpi_rates())


def adspace_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI measures per ad space type and day."""
    return kpi_with_rates(ods_rows(spark, data_dir, KPI_INPUT_COLUMNS + ["adspacetype"]), ["dt", "adspacetype"])


def isp_network_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI measures per carrier and network type, text compared exactly."""
    return kpi_with_rates(ods_rows(spark, data_dir, KPI_INPUT_COLUMNS + ["ispname", "networkmannername"]), ["ispname", "networkmannername"])


def device_os_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI measures per OS family (client 1 Android, 2 iOS) and device type."""
    return kpi_with_rates(ods_rows(spark, data_dir, KPI_INPUT_COLUMNS + ["client", "devicetype"]), ["client", "devicetype"])


def kpi_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI measures per city, per region (subtotal) and in total, in one aggregate."""
    ods = with_unknown(ods_rows(spark, data_dir, KPI_INPUT_COLUMNS))
    agg = ods.rollup("region", "city").agg(F.grouping_id().alias("_gid"), *kpi_measures())
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "region").otherwise("total")
    return agg.select(level.alias("level"), "region", "city", *MEASURES, *kpi_rates())


# Grouping sets of ``kpi_grouping_sets`` and the name of each.
GROUPING_SETS = {
    "region": ["region"],
    "client": ["client"],
    "network": ["networkmannername"],
    "region_network": ["region", "networkmannername"],
}


def kpi_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI measures over several dimension sets in one pass (one Expand, one shuffle)."""
    dims = ["region", "client", "networkmannername"]
    ods = with_unknown(ods_rows(spark, data_dir, KPI_INPUT_COLUMNS + ["client", "networkmannername"]), ("region",))
    sets = [[F.col(c) for c in cols] for cols in GROUPING_SETS.values()]
    agg = ods.groupingSets(sets, *dims).agg(F.grouping_id(*dims).alias("_gid"), *kpi_measures())
    name = None
    for set_name, cols in GROUPING_SETS.items():
        gid = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in cols)
        name = (F.when(F.col("_gid") == gid, set_name) if name is None else name.when(F.col("_gid") == gid, set_name))
    return agg.select(name.alias("grouping_set"), *dims, *MEASURES)


def sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI report written as SQL steps, each reading the one before."""
    from adlens.plans.sql_steps import run_kpi_sql_steps

    return run_kpi_sql_steps(spark, ods_rows(spark, data_dir, KPI_INPUT_COLUMNS))


def paid_event_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid event, win price and payment in whole thousands as the sums use them."""
    ods = ods_rows(spark, data_dir, KPI_INPUT_COLUMNS)
    return ods.where(paid()).select(
        "dt",
        "uuid",
        "winprice",
        "adpayment",
        price_units("winprice").alias("win_units"),
        price_units("adpayment").alias("pay_units"),
    )


def advertiser_order_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily paid events and spend per advertiser and order."""
    ods = ods_rows(spark, data_dir, KPI_INPUT_COLUMNS + ["advertisersid"]).where(paid())
    return ods.groupBy("dt", "advertisersid", "adorderid").agg(
        F.count(F.lit(1)).alias("paid_events"),
        F.sum(price_units("winprice")).alias("dsp_pay_money"),
        F.sum(price_units("adpayment")).alias("dsp_cost_money"),
    )


def creative_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid impressions, clicks and click-through rate per creative."""
    ods = ods_rows(spark, data_dir, ["iseffective", "adcreativeid", "requestmode"])
    ods = ods.where((F.col("iseffective") == 1) & F.col("adcreativeid").isNotNull())
    agg = ods.groupBy("adcreativeid").agg(
        F.count_if(F.col("requestmode") == 2).alias("impressions"),
        F.count_if(F.col("requestmode") == 3).alias("clicks"),
    )
    return agg.withColumn("ctr", F.try_divide(F.col("clicks"), F.col("impressions")).cast("double"))


def provider_traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and day: events by request mode and whether it is RTB traffic."""
    ods = ods_rows(spark, data_dir, ["adplatformproviderid", "requestmode"])
    agg = ods.groupBy("dt", "adplatformproviderid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("requestmode") == 1).alias("requests"),
        F.count_if(F.col("requestmode") == 2).alias("impressions"),
        F.count_if(F.col("requestmode") == 3).alias("clicks"),
    )
    return agg.select(
        "dt",
        "adplatformproviderid",
        (F.col("adplatformproviderid") >= 100000).alias("is_rtb"),
        "events",
        "requests",
        "impressions",
        "clicks",
    )


def top_cities_by_spend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest spend in each region.

    The window runs over the aggregated report (one row per city), so a
    region's partition holds its cities, not its events.
    """
    kpi = kpi_report_unfiltered(spark, data_dir).select(
        "region", "city", F.coalesce("dsp_pay_money", F.lit(0).cast("bigint")).alias("dsp_pay_money")
    )
    w = Window.partitionBy("region").orderBy(F.col("dsp_pay_money").desc(), F.col("city").asc())
    ranked = kpi.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("region", "rank", "city", "dsp_pay_money")


# ---------------------------------------------------------------- reference SQL

# DuckDB text of the eleven measures over a relation with the ODS columns.
KPI_MEASURES_REFERENCE_SQL = """
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS orginal_req_cnt,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_req_cnt,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_req_cnt,
  count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                     AND isbid = 1 AND adorderid <> 0) AS join_rtx_cnt,
  count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
                     AND iswin = 1) AS success_rtx_cnt,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS ad_show_cnt,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS ad_click_cnt,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS media_show_cnt,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS media_click_cnt,
  CAST(sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1
                 AND adorderid > 20000 AND adcreativeid > 200000
                THEN floor(winprice / 1000) ELSE 0 END) AS BIGINT) AS dsp_pay_money,
  CAST(sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1
                 AND adorderid > 20000 AND adcreativeid > 200000
                THEN floor(adpayment / 1000) ELSE 0 END) AS BIGINT) AS dsp_cost_money
"""

RATES_REFERENCE_SQL = """
  CAST(success_rtx_cnt AS DOUBLE) / nullif(join_rtx_cnt, 0) AS success_rtx_rate,
  CAST(media_click_cnt AS DOUBLE) / nullif(ad_click_cnt, 0) AS ad_click_rate
"""

_UNKNOWN = "coalesce(region, 'unknown') AS region, coalesce(city, 'unknown') AS city"

ADS_REGION_REPORT_REFERENCE_SQL = ods_reference_sql(f"""
, k AS (SELECT region, city, {KPI_MEASURES_REFERENCE_SQL}
        FROM (SELECT * EXCLUDE (region, city), {_UNKNOWN} FROM ods) GROUP BY region, city)
SELECT *, {RATES_REFERENCE_SQL} FROM k
WHERE join_rtx_cnt <> 0 AND success_rtx_cnt <> 0 AND ad_click_cnt <> 0 AND media_click_cnt <> 0
""")

KPI_REPORT_UNFILTERED_REFERENCE_SQL = ods_reference_sql(f"""
SELECT region, city, {KPI_MEASURES_REFERENCE_SQL}
FROM (SELECT * EXCLUDE (region, city), {_UNKNOWN} FROM ods) GROUP BY region, city
""")

REGION_CITY_COUNT_REFERENCE_SQL = ods_reference_sql(f"""
SELECT region, city, count(*) AS count
FROM (SELECT {_UNKNOWN} FROM ods) GROUP BY region, city
""")


def _grouped_reference_sql(keys: str) -> str:
    return ods_reference_sql(f"""
, k AS (SELECT {keys}, {KPI_MEASURES_REFERENCE_SQL} FROM ods GROUP BY {keys})
SELECT *, {RATES_REFERENCE_SQL} FROM k
""")


HOURLY_KPI_REPORT_REFERENCE_SQL = _grouped_reference_sql("dt, reqhour")
ADSPACE_KPI_REPORT_REFERENCE_SQL = _grouped_reference_sql("dt, adspacetype")
ISP_NETWORK_KPI_REPORT_REFERENCE_SQL = _grouped_reference_sql("ispname, networkmannername")
DEVICE_OS_KPI_REPORT_REFERENCE_SQL = _grouped_reference_sql("client, devicetype")

APP_KPI_REPORT_REFERENCE_SQL = ods_reference_sql(f"""
, names AS (SELECT appid, appname FROM (
      SELECT appid, appname, row_number() OVER (PARTITION BY appid ORDER BY count(*) DESC, appname) AS rn
      FROM ods WHERE appname IS NOT NULL GROUP BY appid, appname) WHERE rn = 1),
k AS (SELECT appid, {KPI_MEASURES_REFERENCE_SQL} FROM ods GROUP BY appid)
SELECT k.appid, names.appname, k.* EXCLUDE (appid), {RATES_REFERENCE_SQL}
FROM k LEFT JOIN names ON k.appid IS NOT DISTINCT FROM names.appid
""")

KPI_REGION_ROLLUP_REFERENCE_SQL = ods_reference_sql(f"""
, k AS (SELECT CASE grouping(region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END AS level,
               region, city, {KPI_MEASURES_REFERENCE_SQL}
        FROM (SELECT * EXCLUDE (region, city), {_UNKNOWN} FROM ods)
        GROUP BY ROLLUP (region, city))
SELECT *, {RATES_REFERENCE_SQL} FROM k
""")

KPI_GROUPING_SETS_REFERENCE_SQL = ods_reference_sql(f"""
SELECT CASE grouping(region, client, networkmannername)
         WHEN 3 THEN 'region' WHEN 5 THEN 'client' WHEN 6 THEN 'network' ELSE 'region_network' END
         AS grouping_set,
       region, client, networkmannername, {KPI_MEASURES_REFERENCE_SQL}
FROM (SELECT * EXCLUDE (region), coalesce(region, 'unknown') AS region FROM ods)
GROUP BY GROUPING SETS ((region), (client), (networkmannername), (region, networkmannername))
""")

PAID_REFERENCE_PREDICATE = """adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1
  AND iswin = 1 AND adorderid > 20000 AND adcreativeid > 200000"""

PAID_EVENT_PRICES_REFERENCE_SQL = ods_reference_sql(f"""
SELECT dt, uuid, winprice, adpayment,
       CAST(floor(winprice / 1000) AS BIGINT) AS win_units,
       CAST(floor(adpayment / 1000) AS BIGINT) AS pay_units
FROM ods WHERE {PAID_REFERENCE_PREDICATE}
""")

ADVERTISER_ORDER_SPEND_REFERENCE_SQL = ods_reference_sql(f"""
SELECT dt, advertisersid, adorderid, count(*) AS paid_events,
       CAST(sum(floor(winprice / 1000)) AS BIGINT) AS dsp_pay_money,
       CAST(sum(floor(adpayment / 1000)) AS BIGINT) AS dsp_cost_money
FROM ods WHERE {PAID_REFERENCE_PREDICATE}
GROUP BY dt, advertisersid, adorderid
""")

CREATIVE_CLICK_REPORT_REFERENCE_SQL = ods_reference_sql("""
SELECT adcreativeid,
       count(*) FILTER (WHERE requestmode = 2) AS impressions,
       count(*) FILTER (WHERE requestmode = 3) AS clicks,
       CAST(count(*) FILTER (WHERE requestmode = 3) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE requestmode = 2), 0) AS ctr
FROM ods WHERE iseffective = 1 AND adcreativeid IS NOT NULL
GROUP BY adcreativeid
""")

PROVIDER_TRAFFIC_MIX_REFERENCE_SQL = ods_reference_sql("""
SELECT dt, adplatformproviderid, adplatformproviderid >= 100000 AS is_rtb,
       count(*) AS events,
       count(*) FILTER (WHERE requestmode = 1) AS requests,
       count(*) FILTER (WHERE requestmode = 2) AS impressions,
       count(*) FILTER (WHERE requestmode = 3) AS clicks
FROM ods GROUP BY dt, adplatformproviderid
""")

TOP_CITIES_BY_SPEND_REFERENCE_SQL = ods_reference_sql(f"""
, k AS (SELECT region, city,
               coalesce(CAST(sum(CASE WHEN {PAID_REFERENCE_PREDICATE}
                                      THEN floor(winprice / 1000) ELSE 0 END) AS BIGINT), 0) AS dsp_pay_money
        FROM (SELECT * EXCLUDE (region, city), {_UNKNOWN} FROM ods) GROUP BY region, city)
SELECT region, CAST(rank AS INTEGER) AS rank, city, dsp_pay_money FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY dsp_pay_money DESC, city) AS rank FROM k)
WHERE rank <= 5
""")
