"""Order-dependent steps (previous row, running sums) over a global order
without a single-partition window.

Rows are split into ordered buckets (a monotone function of the order key).
Each bucket is sorted and scanned on its own; the value carried in from the
buckets before it comes from one summary row per bucket, a table bounded by the
number of buckets and therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, order_cols: list[str], cols: list[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the previous row in the global order.

    ``bucket`` must not decrease along ``order_cols``.  The first row overall
    gets NULLs.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    local = b.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols}).withColumn(
        "_first_in_bucket", F.row_number().over(w) == 1
    )
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    last = b.groupBy("_bucket").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_last"))
    carry = last.select("_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_bucket", "left")
    return joined.withColumns(
        {f"{prefix}{c}": F.when(F.col("_first_in_bucket"), F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}{c}")) for c in cols}
    ).drop("_bucket", "_first_in_bucket", "_carry")


def with_running_sum(df: DataFrame, order_cols: list[str], value: Column, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the running sum of ``value`` over the global order, inclusive."""
    b = df.withColumn("_bucket", bucket).withColumn("_v", value)
    w = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn("_local", F.sum("_v").over(w))
    totals = b.groupBy("_bucket").agg(F.sum("_v").alias("_total"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = local.join(F.broadcast(offsets), "_bucket", "left")
    return joined.withColumn(name, F.col("_local") + F.col("_offset")).drop("_bucket", "_v", "_local", "_offset")
