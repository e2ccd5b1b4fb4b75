"""Keep the latest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], *order_cols: str) -> DataFrame:
    """The row with the highest ``order_cols`` for each key, whole.

    ``row_number() == 1`` is planned with a partial window-group limit before
    the shuffle, so each map task sends at most one row per key: a key holding
    a large share of the rows does not land whole in one task.  Rows that tie
    on ``order_cols`` must be identical copies (as landed records are).
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_cols])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Slots that mark keys: 64 to a row, so at most 2^20 short rows (about 50 MB) are broadcast.
SLOT_BITS = 26


def _split_by_keys(df: DataFrame, keys: list[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of ``df`` whose key may be among ``hashes``, rows whose key surely isn't), unshuffled.

    Each hash (column ``h``, the ``xxhash64`` of a key) marks a slot of a bitmap of fixed size.
    """
    slots = hashes.select(F.pmod("h", F.lit(1 << SLOT_BITS)).alias("slot"))
    marks = slots.groupBy(F.expr("shiftright(slot, 6)").alias("_row")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("_marks"))
    placed = df.withColumn("_slot", F.pmod(F.xxhash64(*keys), F.lit(1 << SLOT_BITS))).withColumn("_row", F.shiftright("_slot", 6))
    placed = placed.join(F.broadcast(marks), "_row", "left")
    marked = F.expr("coalesce(getbit(_marks, int(_slot & 63)) = 1, false)")
    return placed.where(marked).select(*df.columns), placed.where(~marked).select(*df.columns)


def latest_per_key_of_wide_rows(df: DataFrame, keys: list[str], *order_cols: str) -> DataFrame:
    """As ``latest_per_key``, but nearly all rows whose key occurs once stay where they are.

    Only the hashes of all keys are shuffled, to find those that repeat, and then the rows with
    such keys. ``df`` is read again for each of these steps.
    """
    repeated = df.select(F.xxhash64(*keys).alias("h")).groupBy("h").count().where("count > 1")
    several, once = _split_by_keys(df, keys, repeated)
    return once.unionByName(latest_per_key(several, keys, *order_cols))


def without_keys(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose key isn't in ``other``; few others than those that are get shuffled."""
    maybe, never = _split_by_keys(df, keys, other.select(F.xxhash64(*keys).alias("h")))
    return never.unionByName(maybe.join(other.select(*keys), keys, "left_anti").select(*df.columns))
