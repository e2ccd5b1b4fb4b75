"""Inclusive range lookup (``start <= key <= end``) as an equi-join.

Spark plans a bare ``BETWEEN`` join as a nested loop.  Here every range is
exploded over the fixed-width key buckets it touches (``key >> bucket_bits``),
so the join becomes an equality on the bucket plus the ``BETWEEN`` filter.  A
key lies in exactly one bucket, so no deduplication follows; with disjoint
ranges each key matches at most one range.

Strategy, chosen from the size of the exploded range table:

* up to ``broadcast_row_limit`` rows: broadcast the ranges and join map-side;
  the large side is never shuffled, so hot keys (a gateway IP carrying a third
  of the log) cost nothing extra.
* above it: look up only the distinct keys of the large side (a hash aggregate
  with map-side combine collapses hot keys before the shuffle), join those to
  the ranges on the bucket with a shuffle, and join the answers back on the
  key, where adaptive skew handling splits a hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16
# Exploded range rows we are willing to broadcast.  A row is a bucket, two
# bounds and a short payload (about 100 bytes), so the bound keeps the
# broadcast near 50 MB.  A 40,000-range table covering IPv4 explodes to about
# 105,000 rows at /16 buckets.
DEFAULT_BROADCAST_ROW_LIMIT = 500_000


def explode_ranges(
    ranges: DataFrame,
    start: str,
    end: str,
    payload: list[str],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """One row per (bucket, range) for every bucket a range touches.

    Inverted ranges (start > end) match nothing and are dropped here.
    """
    return ranges.where(F.col(start) <= F.col(end)).select(
        F.explode(
            F.sequence(F.shiftright(F.col(start), bucket_bits), F.shiftright(F.col(end), bucket_bits))
        ).alias("_bucket"),
        F.col(start).alias("_range_start"),
        F.col(end).alias("_range_end"),
        *payload,
    )


# Exploded sizes already measured, keyed by the range plan and the identity
# (path, length, modification time) of the files it reads.
_measured: dict[tuple, int] = {}


def _file_identity(df: DataFrame) -> tuple | None:
    files = df.inputFiles()
    if not files:
        return None
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    ident = []
    for f in sorted(files):
        p = jvm.org.apache.hadoop.fs.Path(f)
        st = p.getFileSystem(conf).getFileStatus(p)
        ident.append((f, st.getLen(), st.getModificationTime()))
    return tuple(ident)


def exploded_row_count(ranges: DataFrame, start: str, end: str, bucket_bits: int = DEFAULT_BUCKET_BITS) -> int:
    """Rows ``explode_ranges`` would produce; a tiny job over the range table.

    For ranges read from files the answer is remembered per plan and file
    identity, so a range table checked once is not scanned again until its
    files or the plan over them change.
    """
    files = _file_identity(ranges)
    key = None if files is None else (ranges.semanticHash(), files, start, end, bucket_bits)
    if key is not None and key in _measured:
        return _measured[key]
    n = (
        ranges.where(F.col(start) <= F.col(end))
        .select(F.sum(F.shiftright(F.col(end), bucket_bits) - F.shiftright(F.col(start), bucket_bits) + 1))
        .first()[0]
    )
    n = int(n or 0)
    if key is not None:
        _measured[key] = n
    return n


def range_join(
    left: DataFrame,
    key: str | Column,
    ranges: DataFrame,
    payload: list[str],
    *,
    start: str = "ip_start",
    end: str = "ip_end",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_row_limit: int = DEFAULT_BROADCAST_ROW_LIMIT,
    exploded_rows: int | None = None,
) -> DataFrame:
    """Left join adding ``payload`` columns of the range containing ``key``.

    One output row per input row; payload is NULL for a NULL key or a key in a
    gap.  ``key`` must be a bigint column (or expression) of ``left``.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    exploded = explode_ranges(ranges, start, end, payload, bucket_bits)
    if exploded_rows is None:
        exploded_rows = exploded_row_count(ranges, start, end, bucket_bits)

    if exploded_rows <= broadcast_row_limit:
        keyed = left.withColumn("_range_key", key_col)
        joined = keyed.join(
            F.broadcast(exploded),
            (F.shiftright(keyed["_range_key"], bucket_bits) == exploded["_bucket"])
            & keyed["_range_key"].between(exploded["_range_start"], exploded["_range_end"]),
            "left",
        )
        return joined.drop("_range_key", "_bucket", "_range_start", "_range_end")

    # Large range table: resolve each distinct key once, then join back on it.
    keyed = left.withColumn("_range_key", key_col)
    keys = keyed.select("_range_key").where(F.col("_range_key").isNotNull()).distinct()
    answers = keys.join(
        exploded,
        (F.shiftright(keys["_range_key"], bucket_bits) == exploded["_bucket"])
        & keys["_range_key"].between(exploded["_range_start"], exploded["_range_end"]),
        "inner",
    ).select("_range_key", *payload)
    return keyed.join(answers, "_range_key", "left").drop("_range_key")
