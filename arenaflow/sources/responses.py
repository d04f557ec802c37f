"""Views over fetched API responses.

Rows that agree on ``(job_uid, start_time, url)`` are copies of one fetch, so
that triple identifies a response.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.operators.broadcast import bounded_broadcast
from arenaflow.session import materialize, shuffle_partitions

RESPONSE_KEY = ["job_uid", "start_time", "url"]
BATCH_KEY = ["job_key", "table_name"]
#: Keys held by several responses that are sent to every task, at about 200 bytes each; more are joined by a shuffle.
MOST_SHARED_KEYS = 1_000_000


def one_of_each(responses: DataFrame, key: list[Column | str], order: list[str] | None = None, spread: bool = False) -> DataFrame | None:
    """Per ``key``, the row with the greatest values of ``order``, or any one.

    Few keys occur more than once. Only these are gathered, with the place of
    the row that stays; all rows are then filtered where they are read, so no
    body is shuffled. None when the rows have no place, because they don't
    come straight from files, or when they lie in fewer pieces than a shuffle
    would give: then a shuffle is what spreads the work on their bodies. With
    ``spread`` the rows that stay are then shuffled once, without sorting them.
    """
    few = responses.rdd.getNumPartitions() < shuffle_partitions(responses.sparkSession)
    if few and not spread:
        return None
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    try:
        placed = responses.withColumns({"_key": F.struct(*key), "_place": place})
    except AnalysisException:
        return None
    if order:  # its columns may be large, so only rows of shared keys are compared by them
        shared = materialize(placed.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_key"))
        rivals = placed.join(bounded_broadcast(shared, MOST_SHARED_KEYS), "_key", "left_semi")
    else:
        rivals = placed
    last = F.max(F.struct(*(order or []), "_place"))["_place"]
    kept = rivals.groupBy("_key").agg(last.alias("_kept"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    kept = bounded_broadcast(materialize(kept), MOST_SHARED_KEYS)
    left = placed.join(kept, "_key", "left").filter("_kept is null or _kept = _place")
    return (left.repartition("_key") if few else left).select(*responses.columns)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per fetch; repeated copies of a row count once.

    Copies agree on every column, so a filter on any column may run before
    this step; callers filter first so the predicate reaches the scan and the
    dedupe sees fewer rows.
    """
    distinct = one_of_each(responses, RESPONSE_KEY)
    return responses.dropDuplicates(RESPONSE_KEY) if distinct is None else distinct


def job_key(col: str = "job_uid"):
    """The job uid as a batch key: case and surrounding blanks do not matter."""
    return F.lower(F.trim(F.col(col)))


def latest_ok_per_url(responses: DataFrame) -> DataFrame:
    """Per batch and url, the ok response that counts: the latest end_time, then greatest body.

    Where responses are not read from files, this is an aggregate with a partial
    (map-side) step: a url fetched many times is reduced before the shuffle.
    """
    columns = ["job_key", "table_name", "url", "parent_id", "body", "end_time", "start_time", "job_uid"]
    ok = responses.filter(F.col("ok"))
    latest = one_of_each(ok, [job_key().alias("job_key"), "table_name", "url"], ["end_time", "body", "start_time", "parent_id", "job_uid"], spread=True)
    if latest is not None:
        return latest.withColumn("job_key", job_key()).select(*columns)
    winner = F.max(F.struct("end_time", "body", "start_time", "parent_id", "job_uid")).alias("w")
    return (
        ok.groupBy(job_key().alias("job_key"), "table_name", "url")
        .agg(winner)
        .select(
            "job_key",
            "table_name",
            "url",
            F.col("w.parent_id").alias("parent_id"),
            F.col("w.body").alias("body"),
            F.col("w.end_time").alias("end_time"),
            F.col("w.start_time").alias("start_time"),
            F.col("w.job_uid").alias("job_uid"),
        )
    )


def batches(responses: DataFrame) -> DataFrame:
    """Every batch that has at least one response row, with its latest end_time."""
    return responses.groupBy(job_key().alias("job_key"), "table_name").agg(
        F.max("end_time").alias("batch_end_time")
    )
