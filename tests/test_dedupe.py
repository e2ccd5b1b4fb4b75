"""Rows kept by key: the wide variants give the rows of the plain ones and shuffle few of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.operators import dedupe


def made_up_rows(spark):
    """2,000 keys made up for the test; every hundredth has two versions, the newer one twice."""
    rows = spark.range(2000).select((F.col("id") % 7).alias("day"), F.col("id").cast("string").alias("uuid"), F.lit(1).alias("seq"))
    newer = rows.where(F.col("uuid").cast("int") % 100 == 0).withColumn("seq", F.lit(2))
    return rows.unionByName(newer).unionByName(newer)


def test_wide_rows_keep_the_latest_version(spark):
    rows = made_up_rows(spark)
    got = dedupe.latest_per_key_of_wide_rows(rows, ["day", "uuid"], "seq")
    assert sorted(got.collect()) == sorted(dedupe.latest_per_key(rows, ["day", "uuid"], "seq").collect())


def test_only_rows_of_repeated_keys_are_compared(spark, monkeypatch):
    compared = []
    plain = dedupe.latest_per_key
    monkeypatch.setattr(dedupe, "latest_per_key", lambda df, *args: compared.append(df.count()) or plain(df, *args))
    assert dedupe.latest_per_key_of_wide_rows(made_up_rows(spark), ["day", "uuid"], "seq").count() == 2000
    assert 60 <= compared[0] < 100


def test_without_keys_is_an_anti_join(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "SLOT_BITS", 8)  # so that many keys share a slot
    rows = made_up_rows(spark)
    other = rows.where("seq = 2").select("day", "uuid")
    got = dedupe.without_keys(rows, other, ["day", "uuid"])
    assert sorted(got.collect()) == sorted(rows.join(other, ["day", "uuid"], "left_anti").collect())
