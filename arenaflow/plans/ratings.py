"""Team ratings by calendar week (Glicko), each week's computed at once from the last."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.plans.common import job_context
from arenaflow.plans.refresh import warehouse
from arenaflow.session import materialize

START_RATING = 1500.0
START_DEVIATION = 350.0
#: How much a team's deviation grows in a week without a match, as a standard deviation.
WEEKLY_DRIFT = 35.0
_Q = math.log(10) / 400
_STATE = "team_id bigint, week date, n_matches bigint, rating double, deviation double"


def _rate_week(played: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings after a week, from its matches (``team_id, opponent, won, week``, a row for each side) and each team's last ratings."""
    weeks = F.datediff("week", "last_week") / 7
    teams = played.select("team_id", "week").distinct().join(
        ratings.select("team_id", F.col("week").alias("last_week"), "rating", "deviation"), "team_id", "left"
    ).select(
        "team_id", F.coalesce("rating", F.lit(START_RATING)).alias("r"),
        F.coalesce(F.least(F.lit(START_DEVIATION), F.sqrt(F.pow("deviation", F.lit(2)) + WEEKLY_DRIFT**2 * weeks)), F.lit(START_DEVIATION)).alias("rd"),
    )
    other = teams.select(F.col("team_id").alias("opponent"), F.col("r").alias("rj"), F.col("rd").alias("rdj"))
    g = 1 / F.sqrt(1 + 3 * _Q**2 * F.pow("rdj", F.lit(2)) / math.pi**2)
    chance = 1 / (1 + F.pow(F.lit(10.0), F.col("g") * (F.col("rj") - F.col("r")) / 400))
    games = played.join(teams, "team_id").join(other, "opponent").withColumn("g", g).withColumn("e", chance)
    summed = games.groupBy("team_id", "week", "r", "rd").agg(
        F.count(F.lit(1)).alias("n_matches"), F.sum(F.col("g") * (F.col("won") - F.col("e"))).alias("gain"),
        F.sum(F.pow("g", F.lit(2)) * F.col("e") * (1 - F.col("e"))).alias("information"),
    )
    v = 1 / F.pow("rd", F.lit(2)) + _Q**2 * F.col("information")
    return summed.select("team_id", "week", "n_matches", (F.col("r") + _Q * F.col("gain") / v).alias("rating"), (1 / F.sqrt(v)).alias("deviation"))


def team_weekly_ratings_from(fact: DataFrame, path: str) -> DataFrame:
    """Write each week's ratings below ``path`` and return all of them.

    Weeks follow each other, so there is one step for each week with matches.
    Within a step, matches and ratings meet by joins, however many there are.
    """
    spark = fact.sparkSession
    used = fact.filter("radiant_team_id != dire_team_id and radiant_win is not null and start_time is not null").select(
        F.to_date(F.date_trunc("week", "start_time")).alias("week"), "radiant_team_id", "dire_team_id", F.col("radiant_win").cast("int").alias("won")
    )
    sides = used.select("week", F.col("radiant_team_id").alias("team_id"), F.col("dire_team_id").alias("opponent"), "won").unionByName(
        used.select("week", F.col("dire_team_id").alias("team_id"), F.col("radiant_team_id").alias("opponent"), (1 - F.col("won")).alias("won"))
    )
    sides = materialize(sides.repartitionByRange("week"))
    ratings = spark.createDataFrame([], _STATE)
    ratings.write.parquet(path)
    for row in sides.select("week").distinct().orderBy("week").collect():
        rated = _rate_week(sides.filter(F.col("week") == F.lit(row.week)), ratings)
        ratings = materialize(ratings.join(rated.select("team_id"), "team_id", "left_anti").unionByName(rated))
        ratings.filter(F.col("week") == F.lit(row.week)).write.mode("append").parquet(path)
    return spark.read.schema(_STATE).parquet(path)


def team_weekly_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rating and deviation of each team after every week in which it played.

    A match can be given the ratings of the weeks before it, since later
    matches change none of them.
    """
    ctx = job_context(spark, data_dir, "team_weekly_ratings", out_dir)
    return team_weekly_ratings_from(warehouse(spark, data_dir)["pro_matches_fact"], ctx.path("team_weekly_ratings"))
