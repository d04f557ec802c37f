"""What earlier loads held: the values that loading a dictionary overwrites."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.operators.keys import latest_per_key, non_null_keys
from arenaflow.plans.common import job_context
from arenaflow.plans.loads import typed_source_records
from arenaflow.session import write_table
from arenaflow.specs import LOADS, Field

TEAMS = dataclasses.replace(LOADS["teams"], fields=(*LOADS["teams"].fields, Field("last_match_time", "last_match_time", "epoch")))
VALUES = ["name", "wins", "losses", "rating"]


def teams_history_from(store: DataFrame) -> DataFrame:
    """Each team's values with the period in which they held.

    Neighbouring loads with equal values form one version. Records are first
    reduced to one per team and load date, so the windows over a team hold no
    more rows than there were loads.
    """
    typed = typed_source_records(store.filter(F.col("load_date").isNotNull()), "teams", spec=TEAMS)
    dated = typed.filter(non_null_keys(typed, ["team_id"])).withColumn("load_date", F.col("_order._package_order.load_date"))
    loads = latest_per_key(dated, ["team_id", "load_date"], "_order", [*VALUES, "last_match_time"])
    by_date, values = Window.partitionBy("team_id").orderBy("load_date"), F.struct(*VALUES)
    new = ~values.eqNullSafe(F.lag(values).over(by_date))
    versions = loads.withColumn("new", new.cast("bigint")).withColumn("version", F.sum("new").over(by_date)).groupBy("team_id", "version").agg(
        F.min("load_date").alias("valid_from"), F.max_by(F.struct(*VALUES, "last_match_time"), "load_date").alias("last")
    )
    by_version = Window.partitionBy("team_id").orderBy("version")
    return versions.select(
        "team_id", "version", *[f"last.{c}" for c in VALUES], "valid_from",
        F.lead("valid_from").over(by_version).alias("valid_to"), "last.last_match_time",
    )


def teams_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of every team's values from the stored packages."""
    ctx = job_context(spark, data_dir, "teams_history", out_dir)
    return write_table(teams_history_from(ctx.tables.stored_packages), ctx.path("teams_history"))
