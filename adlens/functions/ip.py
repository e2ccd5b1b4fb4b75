"""IPv4 parsing and IP-region record splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated groups of 1 to 3 ASCII digits and nothing else.
# ``\z`` (not ``$``) so a trailing line break does not pass.
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# Field separator of an IP-region record ``country|area|province|city|isp``.
REGION_PATH_SEPARATOR = r"\|"
REGION_FIELD = 2  # zero-based position of the province
CITY_FIELD = 3  # zero-based position of the city


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_to_long(ip: str | Column) -> Column:
    """The 32-bit number of a dotted IPv4 text, NULL when the text is not one.

    A valid text is four groups of 1-3 ASCII digits, each at most 255, with no
    spaces, signs or other characters.  Pure column arithmetic, no UDF.
    """
    ip = _col(ip)
    parts = F.split(ip, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = F.lit(True)
    for o in octets:
        in_range = in_range & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ip.rlike(IPV4_PATTERN) & in_range, number)


def ipv4_is_valid(ip: str | Column) -> Column:
    """True when ``ipv4_to_long`` gives a number, false otherwise (NULL ip too)."""
    return F.coalesce(ipv4_to_long(ip).isNotNull(), F.lit(False))


def region_path_field(path: str | Column, index: int) -> Column:
    """Zero-based field of a pipe-separated region record, NULL past the end.

    The text is returned exactly as stored: no trimming or case folding.
    """
    return F.get(F.split(_col(path), REGION_PATH_SEPARATOR, -1), index)


def region_of(path: str | Column) -> Column:
    return region_path_field(path, REGION_FIELD)


def city_of(path: str | Column) -> Column:
    return region_path_field(path, CITY_FIELD)
