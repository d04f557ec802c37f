"""Packages and stage lines above 128 MiB, the most that Spark holds as one parsed JSON value. All are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from arenaflow.operators.envelopes import extract_envelopes, read_envelopes, unpack_envelopes, write_envelopes
from arenaflow.operators.packaging import package_envelopes
from arenaflow.operators.store import package_records, unread_packages
from arenaflow.plans.packaging import extract_line_packages
from arenaflow.session import prepare
from arenaflow.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def package(spark):
    """One row with the text of an array of 140 records of about 1 MB each, read from a file."""
    prepare(spark)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    record = F.concat(F.lit('{"match_id":1,"note":"'), F.repeat(F.lit("ab"), F.col("id").cast("int") + 500_000), F.lit('"}'))
    spark.range(1).select(F.concat(F.lit("["), F.array_join(F.array_repeat(record, 140), ","), F.lit("]")).alias("package")).write.parquet(f"{folder}/package")
    return spark.read.parquet(f"{folder}/package")


def test_a_large_package_keeps_its_data_in_the_envelope(package):
    store = package.select(
        "package", F.lit("u").alias("uid"), F.lit("matches").alias("table_name"), F.lit(0).alias("package_number"),
        F.lit(1).alias("packages_total"), F.lit(dt.datetime(2026, 1, 1)).alias("load_date"),
    )
    got = package_envelopes(store).select(F.json_array_length(F.get_json_object("envelope", "$.data")), F.substring("envelope", 1, 20)).first()
    assert tuple(got) == (140, '{"stage":"package","')


def test_a_large_stage_line_is_unpacked_packaged_and_written(spark, package, scratch_dir):
    line = F.concat(F.lit('{"stage":"extract","logs":{"Try: 0":"ok"},"data":'), F.col("package"),
                    F.lit(',"meta":{"table_name":"matches","data_package_size":100,"job_uid":"j"}}'))
    package.select(F.lit(7).cast("bigint").alias("seq"), line.alias("line")).write.parquet(f"{scratch_dir}/captured")
    lines = spark.read.parquet(f"{scratch_dir}/captured")
    got = unpack_envelopes(lines).select("stage", "logs", "table_name", "data_package_size", F.json_array_length("data").alias("n")).first()
    assert tuple(got) == ("extract", '{"Try: 0":"ok"}', "matches", 100, 140)
    packages, rejects = extract_line_packages(lines, spark.createDataFrame([(4, "J", None)], SCHEMAS["etl_jobs"]))
    rows = packages.select("package_number", "job_id", "packages_total", F.json_array_length("package")).orderBy("package_number").collect()
    assert [tuple(r) for r in rows] == [(0, 4, 2, 100), (1, 4, 2, 40)]
    assert rejects.count() == 0
    write_envelopes(lines, f"{scratch_dir}/lines")
    back = read_envelopes(spark, f"{scratch_dir}/lines").select("seq", F.octet_length("envelope").alias("n")).first()
    assert back.seq == 7 and back.n == lines.select(F.octet_length("line")).first()[0]


def test_a_large_response_keeps_its_data(package):
    when = F.lit(dt.datetime(2026, 1, 1))
    tried = F.array().cast("array<struct<status:int,error:string>>")
    responses = package.select(
        F.lit("j").alias("job_uid"), F.lit("matches").alias("table_name"), F.lit("u").alias("url"), F.lit(True).alias("ok"), F.col("package").alias("body"),
        tried.alias("attempts"), when.alias("start_time"), when.alias("end_time"),
    )
    assert extract_envelopes(responses, 500).select(F.json_array_length("data")).first()[0] == 140


def test_one_record_that_is_too_large_leaves_its_neighbours(spark):
    prepare(spark)
    huge = F.concat(F.lit('{"note":"'), F.repeat(F.lit("a"), F.col("id").cast("int") + (130 << 20)), F.lit('"}'))
    store = spark.range(1).select(
        F.lit("u").alias("uid"), F.lit(1).alias("job_id"), F.lit("matches").alias("table_name"), F.lit(0).alias("package_number"),
        F.current_date().alias("load_date"), F.concat(F.lit('[{"a":1},'), huge, F.lit(',{"a":2},null,"text"]')).alias("package"),
    )
    found = package_records(store, ["uid"]).select("position", F.to_json("rec")).collect()
    assert [tuple(r) for r in found] == [(0, '{"a":1}'), (1, '{"a":2}'), (2, "null"), (3, '"text"')]
    assert unread_packages(store).count() == 1


def test_rejected_lines_name_the_reason(spark):
    prepare(spark)
    meta = '"meta":{"data_package_size":2}'
    lines = ["Traceback", "[1]", '{"stage":"job"}', '{"data":[1]}', f'{{"stage":"extract","data":"x",{meta}}}', '{"stage":"extract","data":[1]}',
             f'{{"stage":"extract","data":[1],{meta}}}', f'{{"stage":"extract","data":[],{meta}}}']
    packages, rejects = extract_line_packages(spark.createDataFrame(list(enumerate(lines)), SCHEMAS["envelope_lines"]),
                                              spark.createDataFrame([], SCHEMAS["etl_jobs"]))
    assert [r.seq for r in packages.collect()] == [6]
    assert {r.seq: r.reason for r in rejects.collect()} == {0: "json", 1: "json", 2: "stage", 3: "stage", 4: "data", 5: "package size"}
