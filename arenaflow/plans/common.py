"""Plumbing shared by the jobs: session preparation, inputs and output folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from arenaflow.session import new_run_dir, prepare
from arenaflow.sources.tables import Tables


@dataclass
class JobContext:
    spark: SparkSession
    tables: Tables
    out_dir: str

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"


def job_context(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> JobContext:
    """Prepare the session and pick the job's output folder (a fresh run folder by default)."""
    prepare(spark)
    return JobContext(spark, Tables(spark, data_dir), out_dir or new_run_dir(spark, name))
