"""The job registry: look up and register jobs by uid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.sources.responses import job_key


def job_ids(jobs: DataFrame) -> DataFrame:
    """``job_key -> job_id``: a uid matches ignoring case and blanks; the smallest id wins."""
    return jobs.filter(F.col("uid").isNotNull()).groupBy(job_key("uid").alias("job_key")).agg(
        F.min("id").alias("job_id")
    )


def resolve_job_id(batches: DataFrame, jobs: DataFrame, uid_col: str = "job_uid") -> DataFrame:
    """Add ``job_id`` to each row by its job uid; an unknown uid gives NULL."""
    keyed = batches.withColumn("_job_key", job_key(uid_col))
    ids = job_ids(jobs).withColumnRenamed("job_key", "_job_key")
    return keyed.join(ids, "_job_key", "left").drop("_job_key")
