"""IP enrichment: region and city from the IP-region ranges, coordinates from
the IP-coordinates ranges.  Two independent range joins keyed on the IPv4
number; one row out per row in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ip import city_of, ipv4_to_long, region_of
from adlens.operators.range_join import range_join
from adlens.schemas import ENRICH_COLUMNS


def region_ranges(ip_region: DataFrame, keep_path: bool = False) -> DataFrame:
    """IP-region ranges with the record split into region and city."""
    cols = [F.col("ip_start"), F.col("ip_end"), region_of("region_path").alias("region"), city_of("region_path").alias("city")]
    if keep_path:
        cols.append(F.col("region_path"))
    return ip_region.select(*cols)


def geo_ranges(ip_geo: DataFrame) -> DataFrame:
    """IP-coordinate ranges with float coordinates widened to double, unrounded."""
    return ip_geo.select(
        "ip_start",
        "ip_end",
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    )


def ip_enrich(
    df: DataFrame,
    ip_region: DataFrame,
    ip_geo: DataFrame,
    ip_col: str = "ip",
    keep_ip_num: bool = False,
    keep_path: bool = False,
) -> DataFrame:
    """Append region, city, longitude and latitude looked up from ``ip_col``.

    Any region/city/longitude/latitude already in ``df`` is replaced by the
    looked-up value.  An invalid or NULL ip gives NULL for all four; an ip in
    a coordinate gap gives NULL coordinates.
    """
    base = df.drop(*[c for c in ENRICH_COLUMNS + ["region_path"] if c in df.columns])
    keyed = base.withColumn("ip_num", ipv4_to_long(ip_col))
    payload = ["region", "city"] + (["region_path"] if keep_path else [])
    out = range_join(keyed, "ip_num", region_ranges(ip_region, keep_path), payload)
    out = range_join(out, "ip_num", geo_ranges(ip_geo), ["longitude", "latitude"])
    return out if keep_ip_num else out.drop("ip_num")
