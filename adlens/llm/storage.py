"""Tables in the shared work folder, for results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder under ``spark.checkpoint.dir`` and read again.

    Later steps read the files, so a lost executor costs no recomputation of ``df``.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
