"""Content-addressed web archive: payloads once, record headers apart.

An archive is two tables under one folder. ``payloads`` holds each distinct payload once,
under its SHA-256 digest. ``headers`` holds the exact WARC and HTTP header of every record
with the digest of its payload. Records come back by joining the two, and each payload is
checked against both of its digests on the way. ``export_files`` writes the records as
plain WARC files for other tools.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_END = "\r\n\r\n"
#: Digits of base 32 as ``conv`` writes them, and as RFC 4648 does.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a payload in base 32: 40 hexadecimal digits, five of them as four characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def _header(date: str) -> Column:
    """WARC and HTTP header of a record, up to the first byte of its payload."""
    revisit = F.col("record_type") == "revisit"
    length = F.lit(len(HTTP_HEADER)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n" + HTTP_HEADER))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) under the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    least page_id is a response and the others revisit it; smaller ones are all responses.
    Payloads are the UTF-8 bytes of html, none for null. A null url leaves its header field
    out. Repeated rows with the least page_id are all responses. ``date`` is the date of
    capture. Other columns are left out.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html")).withColumns(
        {"sha256": F.sha2("html", 256), "payload_bytes": F.octet_length("html").cast("long")}
    )
    payloads = keyed.groupBy("sha256").agg(F.first("html").alias("html"))
    payloads.write.parquet(f"{path}/payloads")
    firsts = keyed.groupBy("sha256").agg(F.min("page_id").alias("first_id"))
    records = keyed.select("page_id", "url", "sha256", "payload_bytes", sha1_base32(F.col("html")).alias("payload_digest"))
    revisit = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    typed = (
        records.join(firsts, "sha256")
        .withColumn("record_type", F.when(revisit & F.col("first_id").isNotNull(), "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(F.col("record_type") == "revisit", F.col("first_id")))
    )
    typed.select("page_id", "sha256", _header(date).alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its full payload, also where it revisits another.

    Returns page_id, record_type, refers_to, payload_digest, header and html. Fails when a
    payload doesn't have the digests under which it was stored.
    """
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("actual_digest", sha1_base32(F.col("html")))
    sound = F.sha2("html", 256) == F.col("sha256")
    payloads = payloads.withColumn("html", F.when(sound, F.col("html")).otherwise(F.raise_error("damaged payload")))
    headers = spark.read.parquet(f"{path}/headers")

    def field(name: str, value: str = r"([^\r]*)") -> Column:
        found = F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
        return F.when(found != "", found)

    digest = field("WARC-Payload-Digest", r"sha1:([^\r]*)")
    return headers.join(payloads, "sha256").select(
        field("WARC-Record-ID", "<urn:page:([^>]*)>").try_cast("long").alias("page_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:([^>]*)>").try_cast("long").alias("refers_to"),
        F.when(digest == F.col("actual_digest"), digest).otherwise(F.raise_error("wrong digest")).alias("payload_digest"),
        "header",
        "html",
    )


def export_files(spark: SparkSession, path: str, out: str, compression: str = "gzip") -> None:
    """Write an archive's records as WARC files to the new folder ``out``."""
    records = read_archive(spark, path)
    payload = F.when(F.col("record_type") == "response", F.col("html")).otherwise(F.lit(""))
    lines = records.select(F.concat("header", payload).alias("record"))
    lines.write.option("lineSep", RECORD_END).option("compression", compression).text(out)
