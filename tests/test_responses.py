"""One response of each key, found with and without a shuffle of the bodies."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from arenaflow.sources.responses import distinct_responses, latest_ok_per_url
from arenaflow.sources.tables import SCHEMAS


def _exchanged(df) -> bool:
    """Whether the plan sends bodies to other tasks, as they are or inside an aggregate."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return re.search(r"Exchange\nInput[^\n]*\b(body|first|max)#", text.getvalue()) is not None


def test_tables_of_many_files_keep_their_bodies_in_place(spark, odd, scratch_dir):
    stored = spark.read.schema(SCHEMAS["api_responses"]).parquet(f"{odd}/api_responses.parquet")
    # Copies, fetches of one url at the same moment with other bodies, and missing keys, all made up for the test.
    extra = stored.limit(40)
    rivals = extra.withColumns({"body": F.lit("[1]"), "start_time": F.col("start_time") + F.expr("interval 1 second")})
    unnamed = extra.withColumn("url", F.lit(None).cast("string"))
    stored = stored.unionByName(extra).unionByName(rivals).unionByName(unnamed)
    stored.repartition(16).write.parquet(f"{scratch_dir}/many")
    stored.coalesce(1).write.parquet(f"{scratch_dir}/one")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))  # one task for each file, however small
    try:
        many, one = (spark.read.schema(SCHEMAS["api_responses"]).parquet(f"{scratch_dir}/{name}") for name in ("many", "one"))
        for pick in (distinct_responses, latest_ok_per_url):
            got, want = pick(many), pick(one)
            key = lambda r: str(tuple(r))
            assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
            assert not _exchanged(got)
            assert _exchanged(want)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
