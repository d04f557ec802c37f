"""Matches played as a series (best of 1, 3 or 5)."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.plans.common import job_context
from arenaflow.plans.loads import load_source
from arenaflow.specs import LOADS, Field

SERIES_MATCHES = dataclasses.replace(
    LOADS["pro_matches"], fields=(*LOADS["pro_matches"].fields, Field("series_id", "series_id", "bigint"))
)


def series_results_from(matches: DataFrame) -> DataFrame:
    """One row per series of ``matches`` with both teams' wins and the winner.

    Teams are counted per series before they are compared, so a series id
    shared by many matches never gathers them in one value. Teams, wins and
    winner are NULL unless the matches name exactly two teams; the winner is
    NULL as long as no team has more than half of the planned matches.
    """
    played = matches.filter(F.col("series_id").isNotNull())
    kind = F.when((F.min("series_type") == F.max("series_type")) & F.min("series_type").between(0, 2), F.min("series_type"))
    series = played.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_matches"), F.min("start_time").alias("first_start"), (kind * 2 + 1).cast("int").alias("best_of")
    )
    sides = F.explode(F.array(
        F.struct(F.col("radiant_team_id").alias("team"), F.col("radiant_win").alias("won")),
        F.struct(F.col("dire_team_id").alias("team"), (~F.col("radiant_win")).alias("won")),
    ))
    wins = played.select("series_id", sides.alias("side")).filter(F.col("side.team").isNotNull()).groupBy(
        "series_id", F.col("side.team").alias("team")).agg(F.count_if("side.won").alias("wins"))
    pairs = wins.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_teams"), F.min("team").alias("team_low"), F.max("team").alias("team_high"),
        F.min_by("wins", "team").alias("low_wins"), F.max_by("wins", "team").alias("high_wins"),
    ).filter(F.col("n_teams") == 2).drop("n_teams")
    low, high = (F.col(c) * 2 > F.col("best_of") for c in ("low_wins", "high_wins"))
    return series.join(pairs, "series_id", "left").withColumn(
        "winner_team_id", F.when(low & ~high, F.col("team_low")).when(high & ~low, F.col("team_high"))
    )


def series_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results and winner of every tournament series."""
    ctx = job_context(spark, data_dir, "series_results")
    return series_results_from(load_source(ctx.tables.tournament_packages, "pro_matches", spec=SERIES_MATCHES))
