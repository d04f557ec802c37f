"""Stage envelopes: ``{stage, start_time, end_time, data, logs, meta}`` passed between stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.functions.logs import attempt_message, log_key
from arenaflow.functions.time import ntz_text
from arenaflow.sources.responses import distinct_responses

ENVELOPE_COLUMNS = [
    "seq", "stage", "start_time", "end_time", "data", "logs",
    "table_name", "job_uid", "data_package_size", "parent_id",
]


# What a large line is read for at once; its data is read on its own.
_SMALL_PARTS = "stage variant, start_time variant, end_time variant, logs variant, meta variant"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``env``: the parsed JSON value (NULL when the line is not JSON).

    A line that may be too large for one value leaves out its data, which
    :func:`data_text` and :func:`data_records` read.
    """
    line = F.col("line")
    parts = F.when(J.is_whole(line) & F.json_object_keys(line).isNotNull(), F.parse_json(F.to_json(F.from_json(line, _SMALL_PARTS))))
    return lines.withColumn("env", F.when(J.is_large(line), parts).otherwise(J.parse(line)))


def data_text(line: Column, env: Column) -> Column:
    """JSON text of the envelope's data; NULL when it has none."""
    data = J.field(env, "data")
    return F.when(J.is_large(line), J.member_text(line, "data")).when(data.isNotNull(), F.to_json(data))


def data_records(line: Column, env: Column) -> Column:
    """The envelope's data as records: an array's elements, or an object as the only one; NULL for other data."""
    data, text = J.field(env, "data"), J.member_text(line, "data")
    one = lambda value: F.when(J.is_object(value), F.array(value))
    large = F.coalesce(J.member(line, "data", "array<variant>"), J.elements(text), one(F.try_parse_json(text)))
    return F.when(J.is_large(line), large).otherwise(F.coalesce(J.as_array(data), one(data)))


def object_lines(lines: DataFrame) -> DataFrame:
    return parsed_lines(lines).filter(J.is_object(F.col("env")))


def not_object_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not JSON objects: empty lines, tracebacks, cut-off JSON, other JSON values."""
    return parsed_lines(lines).filter(~J.is_object(F.col("env"))).select("seq", "line")


def unpack(line: Column, env: Column) -> list[Column]:
    """Typed columns of an envelope; every missing or unusable path gives NULL."""
    meta = J.field(env, "meta")
    logs = J.field(env, "logs")
    return [
        J.to_string(J.field(env, "stage")).alias("stage"),
        J.to_string(J.field(env, "start_time")).alias("start_time"),
        J.to_string(J.field(env, "end_time")).alias("end_time"),
        data_text(line, env).alias("data"),
        F.when(logs.isNotNull(), F.to_json(logs)).alias("logs"),
        J.to_string(J.field(meta, "table_name")).alias("table_name"),
        J.to_string(J.field(meta, "job_uid")).alias("job_uid"),
        J.to_bigint(J.field(meta, "data_package_size")).alias("data_package_size"),
        J.to_bigint(J.field(meta, "parent_id")).alias("parent_id"),
    ]


def unpack_envelopes(lines: DataFrame) -> DataFrame:
    """One typed row per line that parses as a JSON object."""
    return object_lines(lines).select("seq", *unpack(F.col("line"), F.col("env")))


def attempt_logs(responses: DataFrame) -> DataFrame:
    """One row per attempt of each distinct response, with its 'Try: k' log entry."""
    distinct = distinct_responses(responses)
    tries = distinct.select("job_uid", "url", "start_time", F.posexplode("attempts").alias("attempt", "a"))
    return tries.select(
        "job_uid", "url", "start_time",
        F.col("attempt").cast("int").alias("attempt"),
        F.col("a.status").alias("status"),
        log_key(F.col("attempt")).alias("log_key"),
        attempt_message(F.col("a.status"), F.col("a.error")).alias("message"),
    )


def log_map(attempts: Column) -> Column:
    """The envelope log: 'Try: k' -> message of attempt k."""
    entries = F.transform(
        attempts, lambda a, i: F.struct(log_key(i).alias("key"), attempt_message(a["status"], a["error"]).alias("value"))
    )
    return F.map_from_entries(entries)


def extract_envelopes(responses: DataFrame, data_package_size: int) -> DataFrame:
    """The extract-stage envelope of each distinct response, as columns."""
    distinct = distinct_responses(responses)
    return distinct.select(
        "job_uid", "url", "start_time",
        F.lit("extract").alias("stage"),
        ntz_text(F.col("start_time")).alias("started"),
        ntz_text(F.col("end_time")).alias("ended"),
        F.when(F.col("ok"), J.normal_text(F.col("body"))).alias("data"),
        log_map(F.col("attempts")).alias("logs"),
        F.col("table_name").alias("meta_table_name"),
        F.lit(data_package_size).cast("bigint").alias("meta_data_package_size"),
        F.col("job_uid").alias("meta_job_uid"),
    )


def extract_envelope_json(envelopes: DataFrame) -> Column:
    """JSON text of an extract envelope built by :func:`extract_envelopes`."""
    meta = F.struct(
        F.col("meta_table_name").alias("table_name"),
        F.col("meta_data_package_size").alias("data_package_size"),
        F.col("meta_job_uid").alias("job_uid"),
    )
    times = F.struct("stage", F.col("started").alias("start_time"), F.col("ended").alias("end_time"))
    return J.object_text(times, "data", F.col("data"), F.struct("logs", meta.alias("meta")))


def job_envelope_json(uid: Column, started: Column) -> Column:
    """The job-stage envelope of a newly registered job."""
    from arenaflow.functions.logs import JOB_MESSAGE

    env = F.struct(
        F.lit("job").alias("stage"),
        ntz_text(started).alias("start_time"),
        ntz_text(started).alias("end_time"),
        F.array().cast("array<string>").alias("data"),
        F.create_map(F.lit("Try: 1"), F.lit(JOB_MESSAGE)).alias("logs"),
        F.struct(uid.alias("job_uid")).alias("meta"),
    )
    return F.to_json(env, {"ignoreNullFields": "false"})


_ENVELOPE = ',"envelope":'


def write_envelopes(lines: DataFrame, path: str) -> None:
    """Write each JSON-object line as one JSON text line ``{"seq": .., "envelope": ..}``.

    The envelope travels as JSON text, so null fields, nesting and the shape of
    ``data`` and ``logs`` are kept exactly, whatever its size.
    """
    seq = F.coalesce(F.col("seq").cast("string"), F.lit("null"))
    envelope = F.translate(J.normal_text(F.col("line")), "\r\n", "  ")  # line breaks may stand between the values of a large one
    object_lines(lines).select(F.concat(F.lit('{"seq":'), seq, F.lit(_ENVELOPE), envelope, F.lit("}")).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def read_envelopes(spark, path: str) -> DataFrame:
    """Read envelope lines written by :func:`write_envelopes`: ``seq`` and the envelope's JSON text."""
    value = F.col("value")
    start = F.locate(_ENVELOPE, value) + len(_ENVELOPE)
    return spark.read.text(path).select(J.member(value, "seq", "bigint").alias("seq"), F.substr(value, start, F.length(value) - start).alias("envelope"))
