"""Personal data in stored tables: masking during ingest, and erasure on request."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.device import is_real_id
from adlens.operators.dedupe import without_keys
from adlens.plans.identity import identity_groups, row_identifiers
from adlens.plans.jobs import build_ods_table, read_ods_table
from adlens.plans.ods import ods_reference_sql
from adlens.session import new_work_dir
from adlens.sources import landed, tables

#: Fields that tell who or where someone is; "line" is a raw log line, which holds all of them.
MASKED_FIELDS = ["email", "tel", "userid", "imei", "mac", "idfa", "openudid", "androidid", "ip", "realip", "line"]
#: Digests that producers send along, made without a key and so easy to trace back.
KEYLESS_DIGESTS = [f"{field}{kind}" for kind in ("md5", "sha1") for field in ("imei", "mac", "idfa", "openudid", "androidid")]


def mask_personal_data(df: DataFrame, key: str) -> DataFrame:
    """Replace personal fields by digests made with ``key``, so that equal values stay equal.

    NULL, empty and placeholder values stay as they are; digests made without a key become NULL.
    """
    masked = {}
    for name in set(df.columns) & set(MASKED_FIELDS):
        masked[name] = F.when(is_real_id(name), F.sha2(F.concat(F.lit(f"{key}:"), F.col(name)), 256)).otherwise(F.col(name))
    for name in set(df.columns) & set(KEYLESS_DIGESTS):
        masked[name] = F.lit(None).cast("string")
    return df.withColumns(masked)


def masked_ingest_job(spark: SparkSession, data_dir: str, key: str = "k1") -> DataFrame:
    """Store the ODS of the typed log with personal data masked after the IP lookups."""
    path = new_work_dir(spark, "ods-masked")
    sources = (read(spark, data_dir) for read in (landed.ad_events, landed.ip_region, landed.ip_geo))
    build_ods_table(spark, *sources, path, rejects_path=f"{path}-rejects", transform=partial(mask_personal_data, key=key))
    places = ["region", "city", "longitude", "latitude"]
    return read_ods_table(spark, path).select("dt", "uuid", "ingest_seq", *places, *MASKED_FIELDS[:-1])


# ---------------------------------------------------------------- erasure


def erase_people(spark: SparkSession, users: DataFrame, events: DataFrame, paths: dict[str, str], log_path: str) -> None:
    """Erase the rows of ``users`` (``userid``) from the tables at ``paths``.

    A person is a whole identity group of ``events``: all devices and user ids that occur
    together, over any number of rows. All identifiers of a row are in one group, so a row is
    erased if its first one is. ``paths`` gives each table its partition column.

    The identifiers to erase are worked out once, from ``events``, and each table is then replaced
    in one step. A run that stopped is run again with the same arguments; what is erased already
    isn't found again. The table at ``log_path`` gets the number of rows erased per table and day,
    and no personal data; a rerun that finds nothing leaves it as it is. The files with the old
    rows remain until someone deletes what ``tables.stale_folders`` lists.
    """
    groups = identity_groups(events).select(F.concat_ws(":", "id_kind", "id_value").alias("id"), "id_kind", "id_value", "group_id")
    asked = users.select(F.col("userid").alias("id_value")).distinct()
    found = groups.where("id_kind = 'userid'").join(asked, "id_value").select("group_id").distinct()
    erased = groups.join(found, "group_id").select("id")
    work = new_work_dir(spark, "erased-identifiers")
    erased.write.parquet(work)
    erased = spark.read.parquet(work)
    for path, partition in paths.items():
        rows = tables.read_table(spark, path)
        first = F.array_min(row_identifiers(rows))
        gone = rows.select(F.col(partition).alias("day"), first.alias("id")).join(erased, "id", "left_semi")
        counts = gone.groupBy("day").count().collect()
        if not counts:
            continue
        days = [r["day"] for r in counts]
        kept = without_keys(tables.read_table(spark, path, only=days).withColumn("id", first), erased, ["id"]).drop("id")
        tables.replace_days(kept, path, days, partition=partition)
        name = path.rstrip("/").rsplit("/", 1)[-1]
        entry = f"{work.rsplit('-', 1)[-1]}-{name}"
        log = spark.createDataFrame([(name, r["day"], r["count"], entry) for r in counts], "table string, day string, rows long, entry string")
        tables.replace_days(log, log_path, [entry], partition="entry")


MASKED_INGEST_REFERENCE_SQL = ods_reference_sql("""
SELECT dt, uuid, ingest_seq, region, city, longitude, latitude, """ + ", ".join(
    f"""CASE WHEN {c} IS NULL OR translate({c}, '0:-', '') = '' OR {c} = '02:00:00:00:00:00' THEN {c}
        ELSE sha256('k1:' || {c}) END AS {c}"""
    for c in MASKED_FIELDS[:-1]
) + " FROM ods")
