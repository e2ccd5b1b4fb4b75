"""Table layouts of the ad log and of the ODS detail table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 87 raw fields of one ad log record, in landing order, with their types.
RAW_LOG_DDL = """
uuid string, sessionid string, advertisersid bigint, adorderid bigint,
adcreativeid bigint, adplatformproviderid bigint, sdkversion string,
adplatformkey string, putinmodeltype bigint, requestmode bigint, adprice double,
adppprice double, requestdate string, ip string, appid string, appname string,
device string, client bigint, osversion string, density string, pw bigint,
ph bigint, ispid bigint, ispname string, networkmannerid bigint,
networkmannername string, iseffective bigint, isbilling bigint,
adspacetype bigint, adspacetypename string, devicetype bigint,
processnode bigint, apptype bigint, district string, paymode bigint,
isbid bigint, bidprice double, winprice double, iswin bigint, cur string,
rate double, cnywinprice double, imei string, mac string, idfa string,
openudid string, androidid string, rtbprovince string, rtbcity string,
rtbdistrict string, rtbstreet string, storeurl string, realip string,
isqualityapp bigint, bidfloor double, aw bigint, ah bigint, imeimd5 string,
macmd5 string, idfamd5 string, openudidmd5 string, androididmd5 string,
imeisha1 string, macsha1 string, idfasha1 string, openudidsha1 string,
androididsha1 string, uuidunknow string, userid string, reqdate string,
reqhour bigint, iptype bigint, initbidprice double, adpayment double,
agentrate double, lomarkrate double, adxrate double, title string,
keywords string, tagid string, callbackdate string, channelid string,
mediatype bigint, email string, tel string, age string, sex string
"""

# The four columns the IP lookups add; the ODS stores them right after ``ph``.
ENRICH_DDL = "longitude double, latitude double, region string, city string"
ENRICH_AFTER = "ph"

_SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
}


def parse_ddl(ddl: str) -> list[tuple[str, str]]:
    """Split a flat ``name type, name type`` list into (name, type) pairs."""
    pairs = []
    for item in ddl.replace("\n", " ").split(","):
        item = item.strip()
        if item:
            name, typ = item.split()
            pairs.append((name, typ))
    return pairs


RAW_FIELDS: list[tuple[str, str]] = parse_ddl(RAW_LOG_DDL)
RAW_COLUMNS: list[str] = [n for n, _ in RAW_FIELDS]
RAW_TYPES: dict[str, str] = dict(RAW_FIELDS)

ENRICH_FIELDS: list[tuple[str, str]] = parse_ddl(ENRICH_DDL)
ENRICH_COLUMNS: list[str] = [n for n, _ in ENRICH_FIELDS]


def _ods_fields() -> list[tuple[str, str]]:
    out: list[tuple[str, str]] = []
    for name, typ in RAW_FIELDS:
        out.append((name, typ))
        if name == ENRICH_AFTER:
            out.extend(ENRICH_FIELDS)
    return out


# The 91 ODS columns: the raw fields with the enrichment columns after ``ph``.
ODS_FIELDS: list[tuple[str, str]] = _ods_fields()
ODS_COLUMNS: list[str] = [n for n, _ in ODS_FIELDS]
ODS_TYPES: dict[str, str] = dict(ODS_FIELDS)

# Lineage columns kept beside the ODS columns: which landed row or line won.
LINEAGE_FIELDS: list[tuple[str, str]] = [("ingest_seq", "bigint"), ("line_id", "bigint")]

# Columns of device identifiers, in the order a device key is chosen.
DEVICE_ID_COLUMNS = ["imei", "idfa", "androidid", "mac", "openudid"]

# Region and KPI report columns.
REGION_REPORT_FIELDS = [("region", "string"), ("city", "string"), ("count", "bigint")]


def struct_type(fields: list[tuple[str, str]], nullable: bool = True) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], nullable) for n, t in fields])


def ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in fields)


RAW_LOG_SCHEMA = struct_type(RAW_FIELDS)
ODS_SCHEMA = struct_type(ODS_FIELDS)
