"""Features of matches as they stood before each match began, for models that predict results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.operators.ordering import exclusive_running_sums
from arenaflow.plans.common import job_context
from arenaflow.plans.refresh import warehouse
from arenaflow.session import materialize, write_table

#: Latest matches that count as a team's recent form.
RECENT = 10


def _record_before(played: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Sums over earlier matches, from rows with ``key``, ``start_time``, ``match_id``, ``decided`` and ``won`` (0 or 1).

    Returns one row per key and start time with the matches ``played`` and
    ``won`` strictly before it, and one per decided match with its ``number``
    in the key's history and the wins before it. The sums run over slices of
    each history, so a busy team's matches are shared out among tasks.
    """
    summed = materialize(exclusive_running_sums(played, key, ["start_time", "match_id"], {"decided": "number", "won": "won_before"}))
    # Matches that start together don't count for each other: the sums before the first of them hold for all.
    moments = summed.groupBy(*key, "start_time").agg(F.min("number").alias("played"), F.min("won_before").alias("won"))
    return moments, summed.filter("decided = 1").select(*key, "number", "start_time", "won_before")


def prematch_features_from(fact: DataFrame) -> DataFrame:
    """Each match with both teams' record before it; see :func:`prematch_features`."""
    matches = fact.filter("start_time is not null and not (radiant_team_id <=> dire_team_id and radiant_team_id is not null)").select(
        "match_id", "start_time", "radiant_win", "radiant_team_id", "dire_team_id"
    )
    decided = F.col("radiant_win").isNotNull().cast("int")
    won = lambda by: F.coalesce(by.cast("int"), F.lit(0))
    side = lambda team, by: matches.select(F.col(team).alias("team"), "start_time", "match_id", decided.alias("decided"), won(by).alias("won"))
    appearances = side("radiant_team_id", F.col("radiant_win")).unionByName(side("dire_team_id", ~F.col("radiant_win"))).filter("team is not null")
    moments, history = _record_before(appearances, ["team"])
    last = history.select("team", (F.col("number") + 1).alias("played"), F.col("start_time").alias("last_start"))
    older = history.select("team", (F.col("number") + RECENT).alias("played"), F.col("won_before").alias("won_older"))
    records = moments.join(last, ["team", "played"], "left").join(older, ["team", "played"], "left").select(
        "team", "start_time", "played", "won", (F.col("won") - F.coalesce("won_older", F.lit(0))).alias("recent_won"),
        F.timestamp_diff("SECOND", F.col("last_start"), F.col("start_time")).alias("rest_s"),
    )
    records = materialize(records)

    both = matches.filter("radiant_team_id is not null and dire_team_id is not null").withColumns({
        "low": F.least("radiant_team_id", "dire_team_id"), "high": F.greatest("radiant_team_id", "dire_team_id"),
    })
    low_won = F.col("radiant_win") == (F.col("radiant_team_id") == F.col("low"))
    met, _ = _record_before(both.select("low", "high", "start_time", "match_id", decided.alias("decided"), won(low_won).alias("won")), ["low", "high"])
    out = both.join(met.withColumnsRenamed({"played": "met", "won": "low_won"}), ["low", "high", "start_time"])
    for name in ("radiant", "dire"):
        renamed = {c: f"{name}_{c}" for c in ("played", "won", "recent_won", "rest_s")}
        out = out.join(records.withColumnsRenamed({"team": f"{name}_team_id", **renamed}), [f"{name}_team_id", "start_time"])
    pairs = [f"{name}_{c}" for c in ("played", "won", "recent_won", "rest_s") for name in ("radiant", "dire")]
    met_won: Column = F.when(F.col("radiant_team_id") == F.col("low"), F.col("low_won")).otherwise(F.col("met") - F.col("low_won"))
    return out.select("match_id", "start_time", "radiant_win", *pairs, "met", met_won.alias("met_won"))


def prematch_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both teams' record before each loaded match: a table to learn predictions from, without knowledge of the future.

    Per side: decided matches played and won earlier, wins among the latest
    ten, and seconds since the latest one; and for the two teams, how often
    they met and how often this match's radiant team won.
    """
    ctx = job_context(spark, data_dir, "prematch_features", out_dir)
    return write_table(prematch_features_from(warehouse(spark, data_dir)["pro_matches_fact"]), ctx.path("prematch_features"))
