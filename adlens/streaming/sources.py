"""Streaming readers of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.tables import is_folder


def landed_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder``.

    The table is a folder ``<table>.parquet`` of part files, or files named
    ``<table>*.parquet`` in ``folder`` itself. Either is picked up as it grows;
    the schema is taken from the files already landed.
    """
    path, options = f"{folder.rstrip('/')}/{table}.parquet", {}
    if not is_folder(spark, path):
        path, options = folder, {"pathGlobFilter": f"{table}*.parquet"}
    schema = spark.read.options(**options).parquet(path).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
