"""From response bodies to ordered records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.operators.broadcast import bounded_broadcast
from arenaflow.sources.responses import distinct_responses

ID_FIELD = "<id>"
ID_PLACEHOLDER = "<id>"


def record_count_text(text: Column) -> Column:
    """Records JSON text gives: an array's length, 1 for an object, else 0.

    This is the number of records that :func:`arenaflow.functions.json.records` gives.
    """
    return F.coalesce(J.record_count(text), F.lit(0)).cast("bigint")


def body_shape(ok: Column, body: Column) -> Column:
    """Why a response gives no usable records, or NULL when its body is an array or object.

    Only bodies that are neither are parsed again, to tell why.
    """
    return (
        F.when(~ok, F.lit("fetch_failed"))
        .when(J.record_count(body).isNotNull(), F.lit(None).cast("string"))
        .when(J.parse(body).isNull(), F.lit("bad_json"))
        .otherwise(F.lit("bad_shape"))
    )


def explode_body(df: DataFrame, body_col: str, keep: list[str]) -> DataFrame:
    """One row per record of ``body_col``: ``keep`` columns, ``position`` and the record as VARIANT ``rec``."""
    return explode_elements(df, J.records(F.col(body_col)), keep)


def explode_elements(df: DataFrame, elements: Column, keep: list[str]) -> DataFrame:
    """One row per array element: ``keep`` columns, ``position`` and ``rec``.

    The outer explode plus a filter keeps Spark from inferring a filter that
    would evaluate (and parse) the array expression a second time.
    """
    out = df.select(*keep, F.posexplode_outer(elements).alias("position", "rec"))
    return out.filter(F.col("position").isNotNull()).withColumn("position", F.col("position").cast("bigint"))


def response_records(responses: DataFrame) -> DataFrame:
    """Records of every distinct successful response, in body order, parsed: VARIANT ``rec``.

    Filter ``responses`` (by source, say) before calling: the filter then
    reaches the scan and fewer bodies are deduplicated and parsed.
    """
    ok = distinct_responses(responses.filter(F.col("ok")))
    return explode_body(ok, "body", ["job_uid", "url", "start_time", "table_name", "parent_id"])


def explode_records(responses: DataFrame) -> DataFrame:
    """Records of every successful response, in body order; JSON text in ``record``."""
    return response_records(responses).select(
        "job_uid", "url", "start_time", "position", "table_name", "parent_id", F.to_json("rec").alias("record")
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that give no records, with the reason and the last attempt's status.

    An empty JSON array is a valid answer with no records and is not listed.
    Copies of a response classify alike, so every row is classified where it
    is read and only the few rejects are deduplicated: no body crosses a
    shuffle.
    """
    last_status = F.element_at(F.col("attempts"), -1).getField("status")
    classified = responses.select(
        "job_uid",
        "url",
        "start_time",
        "table_name",
        body_shape(F.col("ok"), F.col("body")).alias("reason"),
        F.when(F.size("attempts") > 0, last_status).alias("last_status"),
    )
    return distinct_responses(classified.filter(F.col("reason").isNotNull()))


def fanout_tables(sources: DataFrame) -> DataFrame:
    """Sources whose url holds the id placeholder, as a checked broadcast side."""
    return bounded_broadcast(
        sources.filter(F.col("url").contains(ID_PLACEHOLDER)).select("table_name").distinct()
    )


def inject_parent_id(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Records of fan-out sources with field ``<id>`` set to the request's parent id.

    Responses of other sources are dropped before their bodies are parsed.
    """
    fan = responses.join(fanout_tables(sources), "table_name", "left_semi")
    return response_records(fan).select(
        "job_uid", "url", "start_time", "position",
        J.with_field(F.col("rec"), ID_FIELD, F.col("parent_id")).alias("record"),
    )
