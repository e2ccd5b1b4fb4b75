"""Running sums over the latest version of each record, kept in stored tables.

A record key (batch day and uuid) may arrive several times; only its highest version counts.
``store_batch`` keeps what every version contributes, and per micro-batch the change of each group's
sums: a newer version takes back what the one before it had added. Summing the changes gives the
measures over the latest versions, whatever the split into micro-batches.

A micro-batch compares its rows with the stored versions of its own batch days only. All that it
stores carries its id, and it never reads versions of its own or later ids as earlier ones, so
running it again after a failure replaces the same rows by the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators.dedupe import latest_per_key
from adlens.sources import tables

KEY = ["batch_day", "uuid"]
ORDER = "ingest_seq"
PART = "part"


def versions_path(path: str) -> str:
    return f"{path}-versions"


def _part(part: str) -> tuple[str, int]:
    """The batch day and the micro-batch id of a part of the versions table."""
    day, batch_id = part.rsplit("-", 1)
    return day, int(batch_id)


def _within_watermark(spark: SparkSession, batch: DataFrame, earlier: list[str], path: str, time_col: str, delay: str) -> DataFrame:
    """The rows of ``batch`` at most ``delay`` behind the latest time of ``earlier`` parts.

    Versions as far behind the watermark again can't be replaced any more and leave the table.
    """
    latest = F.max(F.col(time_col))
    times = tables.read_table(spark, path, only=earlier).groupBy(PART).agg(latest.alias("latest"))
    mark = F.max("latest").over(Window.partitionBy()) - F.expr(f"INTERVAL {delay}")
    found = times.select(PART, mark.alias("mark"), (F.col("latest") < mark - F.expr(f"INTERVAL {delay}")).alias("old")).collect()
    tables.drop_days(spark, path, [r[PART] for r in found if r["old"]])
    marks = [r["mark"] for r in found if r["mark"] is not None]
    return batch.where(F.col(time_col) >= F.lit(marks[0])) if marks else batch


def store_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    path: str,
    groups: list[str],
    measures: list[str],
    time_col: str | None = None,
    delay: str | None = None,
) -> None:
    """Store the versions of a micro-batch, and at ``path`` how they change the sums per group.

    ``batch`` has the key, ``ingest_seq``, ``groups`` and the bigint ``measures``. The changes are
    ``d_rows``, and for each measure its sum ``d_<m>`` and its count of values ``n_<m>``. With
    ``time_col`` and ``delay``, rows that far behind the latest time stored are left out.
    """
    versions = versions_path(path)
    days = {r[0] for r in batch.select("batch_day").distinct().collect()}
    earlier = [p for p in tables.stored_days(spark, versions) if _part(p)[1] < batch_id]
    if time_col and earlier:
        batch = _within_watermark(spark, batch, earlier, versions, time_col, delay)
    own = [f"{day}-{batch_id}" for day in days]
    columns = list(dict.fromkeys([*KEY, ORDER, *([time_col] if time_col else []), *groups, *measures]))
    rows = batch.select(*columns, F.concat("batch_day", F.lit(f"-{batch_id}")).alias(PART))
    tables.replace_days(rows, versions, own, partition=PART)

    changes = _changes(spark, versions, own, [p for p in tables.stored_days(spark, versions) if p in earlier and _part(p)[0] in days])
    sums = [F.sum("sign").alias("d_rows")]
    for m in measures:
        sums.append(F.sum(F.col("sign") * F.coalesce(m, F.lit(0))).alias(f"d_{m}"))
        sums.append(F.sum(F.when(F.col(m).isNotNull(), F.col("sign")).otherwise(0)).alias(f"n_{m}"))
    deltas = changes.groupBy(*groups).agg(*sums).withColumn("batch_id", F.lit(str(batch_id)))
    tables.replace_days(deltas, path, [str(batch_id)], partition="batch_id")


def _changes(spark: SparkSession, path: str, own: list[str], earlier: list[str]) -> DataFrame:
    """Versions that come into force (``sign`` 1) and those that they replace (-1)."""
    new = latest_per_key(tables.read_table(spark, path, only=own), KEY, ORDER).withColumn("sign", F.lit(1))
    if not earlier:
        return new
    old = latest_per_key(tables.read_table(spark, path, only=earlier), KEY, ORDER).withColumn("sign", F.lit(-1))
    per_key = Window.partitionBy(*KEY)
    newest, replaced = (F.max(F.when(F.col("sign") == sign, F.col(ORDER))).over(per_key) for sign in (1, -1))
    both = new.unionByName(old).withColumns({"newest": newest, "replaced": replaced})
    return both.where(F.col("replaced").isNull() | (F.col("newest") > F.col("replaced")))
