"""Team graph: connected circuits of teams and Elo ratings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.operators.ordering import dense_rank_by_order
from arenaflow.plans.common import job_context
from arenaflow.plans.refresh import warehouse
from arenaflow.session import checkpoint_dir, ship_with_tasks

# Lineage is cut with a reliable checkpoint every this many rounds of label propagation.
CHECKPOINT_EVERY = 4


def match_edges(fact: DataFrame) -> DataFrame:
    """Undirected team pairs that met, both directions: ``src``, ``dst``."""
    pairs = fact.filter(
        F.col("radiant_team_id").isNotNull() & F.col("dire_team_id").isNotNull()
        & (F.col("radiant_team_id") != F.col("dire_team_id"))
    ).select(F.col("radiant_team_id").alias("src"), F.col("dire_team_id").alias("dst"))
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, fallback_checkpoint: str) -> DataFrame:
    """``node, component`` (the smallest node id of its component) by min-label propagation.

    Each round every node takes the smallest label among itself and its
    neighbours: one join and one partially aggregated ``min`` per round. The
    rounds needed grow with the graph's diameter, not its size.
    """
    checkpoint_dir(edges.sparkSession, fallback_checkpoint)
    labels = edges.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    rounds = 0
    while True:
        offers = edges.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("label")
        )
        updated = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            updated = updated.checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = updated
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def team_match_components_from(fact: DataFrame, fallback_checkpoint: str) -> DataFrame:
    edges = match_edges(fact).persist()
    comps = connected_components(edges, fallback_checkpoint)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    degree = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("n_opponents"))
    out = comps.join(sizes, "component").join(degree, "node")
    return out.select(F.col("node").alias("team_id"), F.col("component").alias("component_id"), "component_size", "n_opponents")


def team_match_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams grouped into circuits linked by chains of matches."""
    ctx = job_context(spark, data_dir, "team_match_components")
    fact = warehouse(spark, data_dir)["pro_matches_fact"]
    return team_match_components_from(fact, ctx.path("checkpoints"))


ELO_START = 1500.0
ELO_K = 32.0
ELO_SCALE = 400.0
ELO_SCHEMA = "team_id bigint, rating double, n_matches bigint, peak_rating double"


def _play_elo(batches):
    """Play sorted matches through the Elo rule; yields each team's final state at the end.

    Only one rating per team is kept, so memory grows with teams, not matches.
    """
    rating: dict[int, float] = {}
    games: dict[int, int] = {}
    peak: dict[int, float] = {}
    for pdf in batches:
        for r, d, won in zip(pdf["radiant"].to_numpy(), pdf["dire"].to_numpy(), pdf["radiant_win"].to_numpy()):
            r, d = int(r), int(d)
            rr, rd = rating.get(r, ELO_START), rating.get(d, ELO_START)
            expected = 1.0 / (1.0 + 10.0 ** ((rd - rr) / ELO_SCALE))
            delta = ELO_K * ((1.0 if won else 0.0) - expected)
            rating[r], rating[d] = rr + delta, rd - delta
            for team in (r, d):
                games[team] = games.get(team, 0) + 1
                peak[team] = max(peak.get(team, float("-inf")), rating[team])
    if rating:
        yield pd.DataFrame({
            "team_id": list(rating), "rating": list(rating.values()),
            "n_matches": [games[t] for t in rating], "peak_rating": [peak[t] for t in rating],
        })


def team_elo_ratings_from(fact: DataFrame, fallback_checkpoint: str) -> DataFrame:
    """Elo ratings by playing all matches in (start_time, match_id) order.

    Elo is a sequential recurrence, but teams of different connected circuits
    never affect each other: matches are partitioned by circuit and each
    partition plays its circuits' matches in order, keeping one rating per team.
    """
    used = fact.filter(
        F.col("radiant_team_id").isNotNull() & F.col("dire_team_id").isNotNull()
        & (F.col("radiant_team_id") != F.col("dire_team_id"))
        & F.col("radiant_win").isNotNull() & F.col("start_time").isNotNull()
    )
    comps = connected_components(match_edges(used), fallback_checkpoint)
    keyed = used.join(comps.withColumnRenamed("node", "radiant_team_id"), "radiant_team_id")
    ordered = keyed.select(
        "component", "start_time", "match_id",
        F.col("radiant_team_id").alias("radiant"), F.col("dire_team_id").alias("dire"), "radiant_win",
    ).repartition("component").sortWithinPartitions("component", "start_time", "match_id")
    ship_with_tasks(__name__)
    return ordered.select("radiant", "dire", "radiant_win").mapInPandas(_play_elo, ELO_SCHEMA)


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo rating, matches played and peak rating of every team."""
    ctx = job_context(spark, data_dir, "team_elo_ratings")
    return team_elo_ratings_from(warehouse(spark, data_dir)["pro_matches_fact"], ctx.path("checkpoints"))


def rating_agreement_from(teams: DataFrame, elo: DataFrame) -> DataFrame:
    """Each team's API rating beside its Elo rating from played matches, with both ranks.

    Teams need a non-NULL rating in teams_dict and at least one rated match.
    Rank 1 is the highest rating, ties to the smaller team id; ranks come from
    a distributed rank, so no single task orders all teams.
    ``rank_correlation`` is the Pearson correlation of the two ranks over all
    these teams (the same on every row; NULL with fewer than two teams).
    """
    both = teams.filter(F.col("rating").isNotNull()).select("team_id", "name", F.col("rating").alias("api_rating")).join(
        elo.select("team_id", F.col("rating").alias("elo_rating")), "team_id"
    ).withColumn("_all", F.lit(0))
    ranked = dense_rank_by_order(both, ["_all"], [(-F.col("api_rating")).alias("_a"), "team_id"], "api_rank")
    ranked = dense_rank_by_order(ranked, ["_all"], [(-F.col("elo_rating")).alias("_e"), "team_id"], "elo_rank")
    corr = ranked.groupBy("_all").agg(F.corr("api_rank", "elo_rank").alias("rank_correlation"))
    out = ranked.join(F.broadcast(corr), "_all")
    return out.select(
        "team_id", "name", "api_rating", "elo_rating", "api_rank", "elo_rank",
        (F.col("api_rank") - F.col("elo_rank")).alias("rank_gap"), "rank_correlation",
    )


def rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the API's team ratings agree with Elo ratings earned in the loaded matches."""
    ctx = job_context(spark, data_dir, "rating_agreement")
    wh = warehouse(spark, data_dir)
    elo = team_elo_ratings_from(wh["pro_matches_fact"], ctx.path("checkpoints"))
    return rating_agreement_from(wh["teams_dict"], elo)
