"""Declared schemas and readers of the pipeline tables.

Schemas are declared, never inferred: the readers hand them to the Parquet
scan so column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "api_sources": "priority int, table_name string, url string",
    "field_mappings": (
        "table_name_source string, source_field string, target_field string, "
        "table_name_dwh string, unique_field string, transformation string"
    ),
    "etl_jobs": "id bigint, uid string, load_date timestamp_ntz",
    "api_responses": (
        "job_uid string, table_name string, parent_id bigint, url string, ok boolean, body string, "
        "attempts array<struct<status:int,error:string>>, start_time timestamp_ntz, end_time timestamp_ntz"
    ),
    "stored_packages": (
        "uid string, job_id bigint, package string, load_date timestamp_ntz, table_name string, "
        "package_number bigint, packages_total bigint, load_day date"
    ),
    "envelope_lines": "seq bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """The pipeline tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
