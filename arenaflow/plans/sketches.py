"""Approximate reports with bounded memory: distinct counts, quantiles and top picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.plans.analytics import draft_entries
from arenaflow.plans.common import job_context
from arenaflow.plans.refresh import warehouse

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players_per_hero_from(player_heroes: DataFrame) -> DataFrame:
    rows = player_heroes.filter((F.col("games") > 0) & F.col("hero_id").isNotNull() & F.col("account_id").isNotNull())
    return rows.groupBy("hero_id").agg(F.approx_count_distinct("account_id", DISTINCT_RSD).cast("bigint").alias("approx_players"))


def approx_distinct_players_per_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per hero (HyperLogLog++)."""
    job_context(spark, data_dir, "approx_distinct_players_per_hero")
    return approx_distinct_players_per_hero_from(warehouse(spark, data_dir)["pro_players_heroes_dim"])


def approx_duration_quantiles_from(fact: DataFrame) -> DataFrame:
    rows = fact.filter(F.col("league_id").isNotNull() & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("league_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "league_id", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile match duration per league."""
    job_context(spark, data_dir, "approx_duration_quantiles")
    return approx_duration_quantiles_from(warehouse(spark, data_dir)["pro_matches_fact"])


def top_picked_heroes_from(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most picked heroes with their pick counts.

    Counting is a partially aggregated group-by, so the counts are exact at the
    cost of one row per hero; only the ``k`` winners are ranked.
    """
    picks = draft_entries(matches, ["match_id"]).filter(F.col("is_pick") & F.col("hero_id").isNotNull())
    counts = picks.groupBy("hero_id").agg(F.count(F.lit(1)).alias("approx_picks"))
    top = counts.orderBy(F.col("approx_picks").desc(), F.col("hero_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("approx_picks").desc(), F.col("hero_id").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "hero_id", "approx_picks")


def approx_top_picked_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most picked heroes across all drafts."""
    job_context(spark, data_dir, "approx_top_picked_heroes")
    return top_picked_heroes_from(warehouse(spark, data_dir)["matches_dim"])
