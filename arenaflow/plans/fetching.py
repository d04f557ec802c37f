"""The fetch job: build the requests and fetch them from the remote API."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.operators.envelopes import attempt_logs
from arenaflow.plans.collecting import Fetch
from arenaflow.plans.common import job_context
from arenaflow.plans.operations import fanout_requests, warehouse_parents
from arenaflow.session import write_table
from arenaflow.sources.http import DEFAULT_TRIES, DEFAULT_WAIT_S, WallClock, fetch_with_retry


def fetch_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None, transport=None, clock=None,
                  job_uid: str | None = None, tries: int = DEFAULT_TRIES, wait_s: float = DEFAULT_WAIT_S, fetch: Fetch | None = None) -> DataFrame:
    """Fetch every source url and every fanned-out request, recording responses and attempts.

    Fan-out requests use the keys of the warehouse the package store loads
    into. Responses are written once to ``<out>/api_responses`` and their
    attempt log to ``<out>/attempt_log``. The run is registered as a job before
    it starts (``<out>/etl_jobs``), so packages of its responses find their job.
    ``fetch`` takes the place of requests over HTTP.
    """
    ctx = job_context(spark, data_dir, "fetch_sources", out_dir)
    requests = fanout_requests(ctx.tables.api_sources, warehouse_parents(ctx.tables.stored_packages))
    job_uid = job_uid or str(uuid.uuid4())
    jobs = ctx.tables.etl_jobs
    started = F.lit((clock or WallClock()).now().isoformat(" ")).cast("timestamp_ntz")
    job = jobs.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id")).select("id", F.lit(job_uid).alias("uid"), started.alias("load_date"))
    write_table(jobs.unionByName(job), ctx.path("etl_jobs"))
    responses = fetch(requests, job_uid) if fetch else fetch_with_retry(requests, job_uid, transport, clock, tries, wait_s)
    stored = write_table(responses, ctx.path("api_responses"))
    write_table(attempt_logs(stored), ctx.path("attempt_log"))
    return stored
