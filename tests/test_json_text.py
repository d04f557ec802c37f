"""Texts that only begin with JSON, values at the limits of their types, and tables stored as folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.functions.time import epoch_to_ntz
from arenaflow.operators.records import body_shape, record_count_text
from arenaflow.operators.store import package_records, unread_packages
from arenaflow.streaming.sources import read_stream


def test_only_whole_json_texts_are_read(spark):
    # Made up for the test.
    texts = {
        "[1,2]": 2, '{"a":1}': 1, " [ ] ": 0, "[1,2] trailing": 0, '{"a":1} {"b":2}': 0, "503 Server Error": 0, "": 0, "[1": 0, "1,2": 0,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", record_count_text(F.col("t")).alias("n"), J.parse(F.col("t")).isNull().alias("none"))
    for row in rows.collect():
        assert row.n == texts[row.t], row
        assert row.none == (row.t not in ("[1,2]", '{"a":1}', " [ ] ")), row


def test_texts_with_records_are_checked_once(spark):
    """The check scans the whole text, which may be long; only texts without records are read again."""
    checks = lambda column: str(column).count("json_object_keys")
    assert checks(record_count_text(F.col("t"))) == 1
    assert checks(body_shape(F.col("ok"), F.col("t"))) == 2


def test_epoch_seconds_at_the_limits(spark):
    ends = [-(2**63), 2**63 - 1, 0, None]
    times = spark.createDataFrame([(x,) for x in ends], "s bigint").select(epoch_to_ntz(F.col("s")).cast("string").alias("t"))
    assert [r.t for r in times.collect()] == [None, None, "1970-01-01 00:00:00", None]


def test_a_table_stored_as_a_folder_is_streamed(spark, sf001, scratch_dir):
    jobs = spark.read.parquet(f"{sf001}/etl_jobs.parquet")
    jobs.repartition(3).write.parquet(f"{scratch_dir}/etl_jobs.parquet")
    query = read_stream(spark, scratch_dir, "etl_jobs").writeStream.format("memory").queryName("jobs_from_folder").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("jobs_from_folder").count() == jobs.count()


def test_arrays_above_the_limit_of_one_value_are_split(spark):
    # Made up for the test: five records of 27 MiB, 135 MiB in all, and two of which each is too large.
    def text(mib: int, n: int):
        record = F.concat(F.lit('{"match_id":1,"note":"'), F.repeat(F.lit("a"), mib << 20), F.lit('"}'))
        return F.concat(F.lit("["), F.array_join(F.array_repeat(record, n), ","), F.lit("]"))

    for package, n in ((text(27, 5), 5), (text(130, 1), None)):
        store = spark.range(1).select(
            F.lit("a").alias("uid"), F.lit(1).alias("job_id"), F.lit("matches").alias("table_name"), F.lit(0).alias("package_number"),
            F.current_date().alias("load_date"), package.alias("package"),
        )
        assert package_records(store, ["uid"]).count() == (n or 0)
        assert unread_packages(store).count() == (n is None)
        assert store.select(record_count_text(F.col("package"))).first()[0] == (n or 0)
