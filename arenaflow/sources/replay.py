"""Answer API requests from responses fetched earlier, to repeat a collection without the API."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.sources.http import DEFAULT_TRIES, RESPONSE_SCHEMA


def answer_from_stored(requests: DataFrame, job_uid: str, stored: DataFrame, now: _dt.datetime, tries: int = DEFAULT_TRIES) -> DataFrame:
    """One response row per request (``table_name, parent_id, url``), as a fetch at the time ``now`` would store it.

    A url answers with status 200 and the body of its latest successful
    response in ``stored``. Others answer 404, as often as they are tried.
    """
    asked = requests.select("url").distinct()
    known = stored.filter("ok").select("url", "end_time", "body").join(asked, "url", "left_semi").groupBy("url").agg(
        F.max(F.struct("end_time", "body")).alias("last")
    )
    found = F.col("last").isNotNull()
    tried = lambda status, n: F.array_repeat(F.struct(F.lit(status).alias("status"), F.lit(None).cast("string").alias("error")), n)
    when = F.lit(now.isoformat(" ")).cast("timestamp_ntz")
    values = {
        "job_uid": F.lit(job_uid), "parent_id": F.col("parent_id").cast("bigint"), "ok": found, "body": F.col("last.body"),
        "attempts": F.when(found, tried(200, 1)).otherwise(tried(404, tries)), "start_time": when, "end_time": when,
    }
    columns = requests.sparkSession.createDataFrame([], RESPONSE_SCHEMA).columns
    return requests.join(known, "url", "left").select(*[values.get(c, F.col(c)).alias(c) for c in columns])
