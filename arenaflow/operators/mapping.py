"""Apply field mappings: typed warehouse columns from JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.functions.time import epoch_to_ntz
from arenaflow.specs import Field, SourceLoad


def convert(rec: Column, f: Field, tz: str = "UTC") -> Column:
    value = J.field(rec, f.source)
    if f.kind == "epoch":
        return epoch_to_ntz(J.to_bigint(value), tz)
    return J.CONVERTERS[f.kind](value)


def typed_columns(rec: Column, spec: SourceLoad, tz: str = "UTC") -> list[Column]:
    return [convert(rec, f, tz).alias(f.target) for f in spec.fields]


def object_records(df: DataFrame, rec_col: str = "rec") -> DataFrame:
    """Keep records that are JSON objects; other elements are rejects of the load."""
    return df.filter(J.is_object(F.col(rec_col)))


def map_fields(records: DataFrame, mappings: DataFrame, keep: list[str], rec_col: str | None = None) -> DataFrame:
    """One row per record and mapped field of its source: ``target_field`` and the value's JSON text.

    ``records`` carries ``table_name``, ``parent_id`` and the record, either
    as JSON text in ``record`` or, with ``rec_col``, as an already parsed
    VARIANT (which saves printing and reparsing every record). The mapping
    table is joined by source name (it is a small configuration table);
    source field ``<id>`` takes the parent id.
    """
    from arenaflow.operators.broadcast import bounded_broadcast

    # Repeated mapping rows are copies of one rule and must not repeat output rows.
    maps = bounded_broadcast(
        mappings.select(
            F.col("table_name_source").alias("table_name"), "source_field", "target_field", "table_name_dwh"
        ).distinct()
    )
    parsed = F.col(rec_col) if rec_col else J.parse(F.col("record"))
    fields = records.withColumn("_fields", J.as_map(parsed))
    value = J.to_json_text(F.try_element_at(F.col("_fields"), F.col("source_field")))
    joined = fields.join(maps, "table_name")
    return joined.select(
        *keep,
        "table_name_dwh",
        "target_field",
        F.when(F.col("source_field") == "<id>", F.col("parent_id").cast("string")).otherwise(value).alias("value"),
    )


def validate_field_mappings_from(mappings: DataFrame, sources: DataFrame) -> DataFrame:
    per = mappings.groupBy("table_name_source").agg(
        F.count(F.lit(1)).alias("n_fields"),
        F.count_distinct("unique_field").alias("n_unique_values"),
        F.min("unique_field").alias("_unique"),
        F.count_distinct("table_name_dwh").alias("_n_dwh"),
        F.min("table_name_dwh").alias("_dwh"),
        F.sort_array(F.collect_set("transformation")).alias("transformations"),
    )
    uniques = mappings.select("table_name_source", F.col("unique_field").alias("target_field")).distinct()
    mapped = mappings.select("table_name_source", "target_field").distinct().join(uniques, ["table_name_source", "target_field"]).select(
        "table_name_source"
    ).distinct().withColumn("key_mapped", F.lit(True))
    known = sources.select(F.col("table_name").alias("table_name_source")).distinct().withColumn("known_source", F.lit(True))
    out = per.join(mapped, "table_name_source", "left").join(known, "table_name_source", "left")
    return out.select(
        "table_name_source", "n_fields",
        F.when(F.col("n_unique_values") == 1, F.col("_unique")).alias("unique_field"),
        "n_unique_values",
        F.coalesce("key_mapped", F.lit(False)).alias("key_mapped"),
        F.coalesce("known_source", F.lit(False)).alias("known_source"),
        F.when(F.col("_n_dwh") == 1, F.col("_dwh")).alias("table_name_dwh"),
        "transformations",
    )


def failing_sources(report: DataFrame) -> list[str]:
    """Sources whose mapping would break a load (the report has one row per source)."""
    bad = report.filter(
        (F.col("n_unique_values") != 1) | ~F.col("key_mapped") | ~F.col("known_source") | F.col("table_name_dwh").isNull()
    )
    return [r["table_name_source"] for r in bad.select("table_name_source").collect()]
