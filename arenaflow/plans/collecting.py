"""A whole collection: a registered job for each source, its requests, and their records as packages of that job."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.functions.ids import uuid_from
from arenaflow.plans.operations import fanout_requests, warehouse_parents
from arenaflow.plans.standing import StandingWarehouse
from arenaflow.session import write_table
from arenaflow.sources.http import RESPONSE_SCHEMA, fetch_with_retry
from arenaflow.specs import DEFAULT_PACKAGE_SIZE

#: Takes requests (``table_name, parent_id, url``) and the uid of their job; gives response rows.
Fetch = Callable[[DataFrame, str], DataFrame]


def register_source_jobs(sources: DataFrame, jobs: DataFrame, now: _dt.datetime) -> DataFrame:
    """A new job for each source: ``priority, table_name, id, uid, load_date``, with ids above all registered ones."""
    top = jobs.agg(F.greatest(F.max("id"), F.lit(0)).alias("top"))
    when = F.lit(now.isoformat(" ")).cast("timestamp_ntz")
    # The sources are a configuration table of a few rows, so one window may number them.
    return sources.join(F.broadcast(top)).select(
        "priority", "table_name", (F.col("top") + F.rank().over(Window.orderBy("priority"))).cast("bigint").alias("id"),
        uuid_from(F.lit("collection"), F.col("top"), F.col("priority"), when).alias("uid"), when.alias("load_date"),
    )


def collect_sources(spark: SparkSession, sources: DataFrame, jobs: DataFrame, store: DataFrame, out: str, now: _dt.datetime,
                    fetch: Fetch = fetch_with_retry, size: int = DEFAULT_PACKAGE_SIZE) -> DataFrame:
    """Collect every source once, in the order of their priority; returns what each one gave.

    Sources with an id in their url are asked once for each key known to the
    warehouse that ``store`` loads into. Writes the registry with the new jobs
    (``<out>/etl_jobs``), all responses with their attempts
    (``<out>/api_responses``), and adds the packages to the package store of
    the standing warehouse ``<out>/warehouse``, which sets failed requests and
    unreadable bodies aside.
    """
    new = write_table(register_source_jobs(sources, jobs, now), f"{out}/new_jobs")
    registry = write_table(jobs.unionByName(new.select("id", "uid", "load_date")), f"{out}/etl_jobs")
    requests = write_table(fanout_requests(sources, warehouse_parents(store)), f"{out}/requests")
    for job in new.orderBy("priority").collect():
        own = requests.filter(F.col("priority") == job.priority)
        fetch(own, job.uid).write.parquet(f"{out}/api_responses/priority={job.priority}")
    responses = spark.read.schema(f"{RESPONSE_SCHEMA}, priority int").parquet(f"{out}/api_responses")
    warehouse = StandingWarehouse(spark, f"{out}/warehouse")
    warehouse.add(responses.drop("priority"), sources, registry, now, size)
    answered = responses.groupBy("priority").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum(F.size("attempts")).alias("n_attempts"), F.count(F.when(F.col("ok"), 1)).alias("n_ok")
    )
    packaged = warehouse.packages().groupBy("job_id").agg(F.sum("n_records").alias("n_records"), F.count(F.lit(1)).alias("n_packages"))
    counts = ["n_requests", "n_attempts", "n_ok", "n_records", "n_packages"]
    return new.withColumnRenamed("id", "job_id").join(answered, "priority", "left").join(packaged, "job_id", "left").fillna(0, counts).select(
        "priority", "table_name", "job_id", *counts
    )
