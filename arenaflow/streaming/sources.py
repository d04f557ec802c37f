"""Streaming readers of the pipeline tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``.

    Files named ``<name>*.parquet``, and the files in folders of such names, are
    picked up in the order they arrive; ``files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{name}*.parquet")
