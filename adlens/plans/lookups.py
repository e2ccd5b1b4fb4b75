"""IP lookup queries and checks of the IP range tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import ip as ipf
from adlens.functions.ip import city_of, ipv4_is_valid, region_of
from adlens.operators.enrich import geo_ranges, ip_enrich as enrich_rows, region_ranges
from adlens.operators.ordered import with_previous, with_running_sum
from adlens.operators.range_join import range_join
from adlens.sources import landed
from adlens.sources.json_log import WHITE_SPACE

MAX_IPV4 = 4294967295
# Ordered buckets of the IPv4 space for order-dependent checks: the top 8 bits.
RANGE_ORDER_BUCKET_BITS = 24


def distinct_log_ips(events: DataFrame) -> DataFrame:
    """Distinct non-NULL ip texts of the log (a partial aggregate collapses hot IPs)."""
    return events.select("ip").where(F.col("ip").isNotNull()).distinct()


def ipv4_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct log IP text with its 32-bit number (NULL when invalid)."""
    ips = distinct_log_ips(landed.ad_events(spark, data_dir))
    return ips.select("ip", ipf.ipv4_to_long("ip").alias("ip_num"))


def region_path_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each IP-region record split into region (province) and city, as stored."""
    r = landed.ip_region(spark, data_dir)
    return r.select("ip_start", "ip_end", region_of("region_path").alias("region"), city_of("region_path").alias("city"))


def ip_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region record, region and city of every distinct log IP."""
    ips = distinct_log_ips(landed.ad_events(spark, data_dir)).withColumn("ip_num", ipf.ipv4_to_long("ip"))
    ranges = region_ranges(landed.ip_region(spark, data_dir), keep_path=True)
    out = range_join(ips, "ip_num", ranges, ["region_path", "region", "city"])
    return out.select("ip", "ip_num", "region_path", "region", "city")


def ip_geo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude of every distinct log IP (NULL in a gap)."""
    ips = distinct_log_ips(landed.ad_events(spark, data_dir)).withColumn("ip_num", ipf.ipv4_to_long("ip"))
    out = range_join(ips, "ip_num", geo_ranges(landed.ip_geo(spark, data_dir)), ["longitude", "latitude"])
    return out.select("ip", "ip_num", "longitude", "latitude")


def ip_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with region, city, longitude and latitude from its IP."""
    ev = landed.ad_events(spark, data_dir).select("ingest_seq", "batch_day", "uuid", "ip")
    out = enrich_rows(ev, landed.ip_region(spark, data_dir), landed.ip_geo(spark, data_dir))
    return out.select("ingest_seq", "batch_day", "uuid", "ip", "region", "city", "longitude", "latitude")


def range_issues(ranges: DataFrame, table_name: str) -> DataFrame:
    """Inverted, overlapping and missing ranges of one range table."""
    bucket = F.shiftright(F.col("ip_start"), RANGE_ORDER_BUCKET_BITS)
    r = with_previous(ranges.select("ip_start", "ip_end"), ["ip_start", "ip_end"], ["ip_end"], bucket)
    prev_end = F.col("prev_ip_end")
    inverted = r.where(F.col("ip_start") > F.col("ip_end")).select(
        "ip_start", F.lit("inverted").alias("issue"), F.lit(None).cast("bigint").alias("gap_size")
    )
    overlap = r.where(prev_end.isNotNull() & (F.col("ip_start") <= prev_end)).select(
        "ip_start", F.lit("overlap").alias("issue"), F.lit(None).cast("bigint").alias("gap_size")
    )
    gap_between = r.where(prev_end.isNotNull() & (F.col("ip_start") > prev_end + 1)).select(
        "ip_start", F.lit("gap").alias("issue"), (F.col("ip_start") - prev_end - 1).alias("gap_size")
    )
    gap_before = r.where(prev_end.isNull() & (F.col("ip_start") > 0)).select(
        "ip_start", F.lit("gap").alias("issue"), F.col("ip_start").alias("gap_size")
    )
    # The last row in (ip_start, ip_end) order: a single max_by, no global sort.
    last = ranges.agg(F.max_by(F.struct("ip_start", "ip_end"), F.struct("ip_start", "ip_end")).alias("l")).select("l.*")
    gap_after = last.where(F.col("ip_end") < MAX_IPV4).select(
        "ip_start", F.lit("gap").alias("issue"), (F.lit(MAX_IPV4) - F.col("ip_end")).alias("gap_size")
    )
    issues = inverted.unionByName(overlap).unionByName(gap_between).unionByName(gap_before).unionByName(gap_after)
    return issues.select(F.lit(table_name).alias("table_name"), "ip_start", "issue", F.col("gap_size").cast("bigint"))


def ip_range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted, overlapping and missing ranges of both IP range tables."""
    return range_issues(landed.ip_region(spark, data_dir), "ip_region").unionByName(
        range_issues(landed.ip_geo(spark, data_dir), "ip_geo")
    )


def compact_region_ranges(ip_region: DataFrame) -> DataFrame:
    """Merge adjacent ranges with equal region and city into maximal ranges."""
    r = region_ranges(ip_region)
    bucket = F.shiftright(F.col("ip_start"), RANGE_ORDER_BUCKET_BITS)
    order = ["ip_start", "ip_end"]
    p = with_previous(r, order, ["ip_end", "region", "city"], bucket)
    continues = (
        p["prev_ip_end"].isNotNull()
        & (F.col("ip_start") == F.col("prev_ip_end") + 1)
        & F.col("region").eqNullSafe(F.col("prev_region"))
        & F.col("city").eqNullSafe(F.col("prev_city"))
    )
    starts = p.withColumn("_new_run", F.when(continues, 0).otherwise(1))
    runs = with_running_sum(starts, order, F.col("_new_run"), bucket, "_run")
    return runs.groupBy("_run").agg(
        F.min("ip_start").alias("ip_start"),
        F.max("ip_end").alias("ip_end"),
        F.first("region").alias("region"),
        F.first("city").alias("city"),
        F.count(F.lit(1)).alias("ranges"),
    ).drop("_run")


def ip_region_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IP-region table with adjacent same-place ranges merged."""
    return compact_region_ranges(landed.ip_region(spark, data_dir))


def unmatched_ip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log IPs with no region or no coordinates, with their row counts.

    Rows are counted per ip first (map-side combine), so the lookups run on
    distinct IPs only.
    """
    ev = landed.ad_events(spark, data_dir)
    per_ip = ev.groupBy("ip").agg(F.count(F.lit(1)).alias("rows"))
    looked = enrich_rows(per_ip, landed.ip_region(spark, data_dir), landed.ip_geo(spark, data_dir))
    out = looked.select(
        "ip",
        "rows",
        ipv4_is_valid("ip").alias("valid"),
        F.col("region").isNull().alias("no_region"),
        (F.col("longitude").isNull() | F.col("latitude").isNull()).alias("no_geo"),
    )
    return out.where(F.col("no_region") | F.col("no_geo"))


def ip_class(ip: str = "ip"):
    """Class of an ip text: null, empty, padded, ipv6, valid or malformed."""
    c = F.col(ip)
    trimmed = F.btrim(c, F.lit(WHITE_SPACE))
    return (
        F.when(c.isNull(), "null")
        .when(F.length(c) == 0, "empty")
        .when((trimmed != c) & ipv4_is_valid(trimmed), "padded")
        .when(c.contains(":"), "ipv6")
        .when(ipv4_is_valid(c), "valid")
        .otherwise("malformed")
    )


def ip_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch day and ip class."""
    ev = landed.ad_events(spark, data_dir)
    return ev.groupBy("batch_day", ip_class().alias("ip_class")).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- reference SQL



def _ip_num_reference(c: str) -> str:
    """DuckDB text of the IPv4 number of column ``c`` (NULL when invalid)."""
    octet = [f"try_cast(split_part({c}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
        f"AND {octet[0]} <= 255 AND {octet[1]} <= 255 AND {octet[2]} <= 255 AND {octet[3]} <= 255 "
        f"THEN {octet[0]} * 16777216 + {octet[1]} * 65536 + {octet[2]} * 256 + {octet[3]} END"
    )


_IP_NUM_REFERENCE = _ip_num_reference("ip")

IPV4_TO_LONG_REFERENCE_SQL = f"""
SELECT ip, {_IP_NUM_REFERENCE} AS ip_num FROM (SELECT DISTINCT ip FROM ad_events WHERE ip IS NOT NULL)
"""

REGION_PATH_SPLIT_REFERENCE_SQL = """
SELECT ip_start, ip_end, string_split(region_path, '|')[3] AS region, string_split(region_path, '|')[4] AS city
FROM ip_region
"""

IP_REGION_LOOKUP_REFERENCE_SQL = f"""
WITH ips AS (SELECT ip, {_IP_NUM_REFERENCE} AS ip_num FROM (SELECT DISTINCT ip FROM ad_events WHERE ip IS NOT NULL))
SELECT ip, ip_num, r.region_path, string_split(r.region_path, '|')[3] AS region,
       string_split(r.region_path, '|')[4] AS city
FROM ips LEFT JOIN ip_region r ON ip_num BETWEEN r.ip_start AND r.ip_end
"""

IP_GEO_LOOKUP_REFERENCE_SQL = f"""
WITH ips AS (SELECT ip, {_IP_NUM_REFERENCE} AS ip_num FROM (SELECT DISTINCT ip FROM ad_events WHERE ip IS NOT NULL))
SELECT ip, ip_num, CAST(g.longitude AS DOUBLE) AS longitude, CAST(g.latitude AS DOUBLE) AS latitude
FROM ips LEFT JOIN ip_geo g ON ip_num BETWEEN g.ip_start AND g.ip_end
"""

IP_ENRICH_REFERENCE_SQL = f"""
WITH e AS (SELECT ingest_seq, batch_day, uuid, ip, {_IP_NUM_REFERENCE} AS ip_num FROM ad_events)
SELECT ingest_seq, batch_day, uuid, ip,
       string_split(r.region_path, '|')[3] AS region, string_split(r.region_path, '|')[4] AS city,
       CAST(g.longitude AS DOUBLE) AS longitude, CAST(g.latitude AS DOUBLE) AS latitude
FROM e LEFT JOIN ip_region r ON ip_num BETWEEN r.ip_start AND r.ip_end
       LEFT JOIN ip_geo g ON ip_num BETWEEN g.ip_start AND g.ip_end
"""


def _range_issue_reference(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, ip_start, issue, gap_size FROM (
  SELECT ip_start, 'inverted' AS issue, CAST(NULL AS BIGINT) AS gap_size, ip_end, prev_end FROM o WHERE ip_start > ip_end
  UNION ALL SELECT ip_start, 'overlap', NULL, ip_end, prev_end FROM o WHERE prev_end IS NOT NULL AND ip_start <= prev_end
  UNION ALL SELECT ip_start, 'gap', ip_start - prev_end - 1, ip_end, prev_end FROM o WHERE prev_end IS NOT NULL AND ip_start > prev_end + 1
  UNION ALL SELECT ip_start, 'gap', ip_start, ip_end, prev_end FROM o WHERE prev_end IS NULL AND ip_start > 0
  UNION ALL SELECT ip_start, 'gap', 4294967295 - ip_end, ip_end, prev_end FROM o WHERE rn_desc = 1 AND ip_end < 4294967295
)"""


IP_RANGE_VALIDATION_REFERENCE_SQL = (
    "WITH o AS (SELECT ip_start, ip_end, lag(ip_end) OVER (ORDER BY ip_start, ip_end) AS prev_end, "
    "row_number() OVER (ORDER BY ip_start DESC, ip_end DESC) AS rn_desc FROM ip_region) "
    + _range_issue_reference("ip_region")
    + " UNION ALL SELECT * FROM (WITH o AS (SELECT ip_start, ip_end, lag(ip_end) OVER (ORDER BY ip_start, ip_end) AS prev_end, "
    "row_number() OVER (ORDER BY ip_start DESC, ip_end DESC) AS rn_desc FROM ip_geo) "
    + _range_issue_reference("ip_geo")
    + ")"
)

IP_REGION_COMPACT_REFERENCE_SQL = """
WITH r AS (SELECT ip_start, ip_end, string_split(region_path, '|')[3] AS region,
                  string_split(region_path, '|')[4] AS city FROM ip_region),
p AS (SELECT *, lag(ip_end) OVER w AS pe, lag(region) OVER w AS pr, lag(city) OVER w AS pc
      FROM r WINDOW w AS (ORDER BY ip_start, ip_end)),
s AS (SELECT *, sum(CASE WHEN pe IS NOT NULL AND ip_start = pe + 1 AND region IS NOT DISTINCT FROM pr
                          AND city IS NOT DISTINCT FROM pc THEN 0 ELSE 1 END)
                 OVER (ORDER BY ip_start, ip_end ROWS UNBOUNDED PRECEDING) AS run FROM p)
SELECT min(ip_start) AS ip_start, max(ip_end) AS ip_end, first(region) AS region, first(city) AS city,
       count(*) AS ranges
FROM s GROUP BY run
"""

UNMATCHED_IP_REPORT_REFERENCE_SQL = f"""
WITH e AS (SELECT ip, count(*) AS rows FROM ad_events GROUP BY ip),
n AS (SELECT *, {_IP_NUM_REFERENCE} AS ip_num FROM e),
l AS (SELECT n.ip, n.rows, n.ip_num IS NOT NULL AS valid,
             string_split(r.region_path, '|')[3] IS NULL AS no_region,
             (g.longitude IS NULL OR g.latitude IS NULL) AS no_geo
      FROM n LEFT JOIN ip_region r ON n.ip_num BETWEEN r.ip_start AND r.ip_end
             LEFT JOIN ip_geo g ON n.ip_num BETWEEN g.ip_start AND g.ip_end)
SELECT * FROM l WHERE no_region OR no_geo
"""

IP_QUALITY_AUDIT_REFERENCE_SQL = f"""
WITH t AS (SELECT batch_day, ip, regexp_replace(ip, '^\\s+|\\s+$', '', 'g') AS tr FROM ad_events),
c AS (SELECT batch_day,
        CASE WHEN ip IS NULL THEN 'null'
             WHEN length(ip) = 0 THEN 'empty'
             WHEN tr <> ip AND ({_ip_num_reference('tr')}) IS NOT NULL THEN 'padded'
             WHEN contains(ip, ':') THEN 'ipv6'
             WHEN ({_IP_NUM_REFERENCE}) IS NOT NULL THEN 'valid'
             ELSE 'malformed' END AS ip_class FROM t)
SELECT batch_day, ip_class, count(*) AS rows FROM c GROUP BY batch_day, ip_class
"""
