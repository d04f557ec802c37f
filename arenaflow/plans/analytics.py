"""Reports over the warehouse tables as the refresh leaves them.

Each report is a function of warehouse DataFrames (``*_from``) plus a job
``name(spark, data_dir)`` that reads the refreshed warehouse of a data folder.
Aggregations run with map-side partial steps; no report
funnels a whole group through one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.operators.broadcast import bounded_broadcast
from arenaflow.operators.records import ID_PLACEHOLDER, explode_elements
from arenaflow.plans.common import job_context
from arenaflow.plans.refresh import warehouse

REPORT_DATE = _dt.date(2026, 9, 1)


def _wh(spark: SparkSession, data_dir: str, name: str) -> dict[str, DataFrame]:
    job_context(spark, data_dir, name)
    return warehouse(spark, data_dir)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def team_sides(fact: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (match, side) a team held, with the side's result ('won', 'lost' or NULL) and ``keep`` columns."""
    radiant = fact.select(
        "match_id", *keep, F.col("radiant_team_id").alias("team_id"),
        F.when(F.col("radiant_win"), "won").when(~F.col("radiant_win"), "lost").alias("result"),
    )
    dire = fact.select(
        "match_id", *keep, F.col("dire_team_id").alias("team_id"),
        F.when(~F.col("radiant_win"), "won").when(F.col("radiant_win"), "lost").alias("result"),
    )
    return radiant.unionByName(dire).filter(F.col("team_id").isNotNull())


def team_standings_from(fact: DataFrame, teams: DataFrame) -> DataFrame:
    sides = team_sides(fact).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("result") == "won", 1)).alias("wins"),
        F.count(F.when(F.col("result") == "lost", 1)).alias("losses"),
        F.count(F.when(F.col("result").isNull(), 1)).alias("undecided"),
    )
    out = sides.join(teams.select("team_id", "name"), "team_id", "left")
    return out.select(
        "team_id", "name", "matches", "wins", "losses", "undecided",
        _ratio(F.col("wins"), F.col("wins") + F.col("losses")).alias("win_rate"),
    )


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win-loss record of every team over all loaded professional matches."""
    wh = _wh(spark, data_dir, "team_standings")
    return team_standings_from(wh["pro_matches_fact"], wh["teams_dict"])


def league_tier_standings_from(fact: DataFrame, leagues: DataFrame, teams: DataFrame) -> DataFrame:
    """Win-loss record of every team per league tier.

    A match's tier is its league's tier in leagues_dict; matches of unknown
    leagues, or leagues without a tier, form the NULL tier. Sides are counted
    as in :func:`team_standings_from`.
    """
    tiers = leagues.select("league_id", "tier")
    tiered = team_sides(fact, ("league_id",)).join(tiers, "league_id", "left")
    per = tiered.groupBy("tier", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("result") == "won", 1)).alias("wins"),
        F.count(F.when(F.col("result") == "lost", 1)).alias("losses"),
        F.count(F.when(F.col("result").isNull(), 1)).alias("undecided"),
    )
    out = per.join(teams.select("team_id", "name"), "team_id", "left")
    return out.select(
        "tier", "team_id", "name", "matches", "wins", "losses", "undecided",
        _ratio(F.col("wins"), F.col("wins") + F.col("losses")).alias("win_rate"),
    )


def league_tier_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win-loss record of every team at each league tier."""
    wh = _wh(spark, data_dir, "league_tier_standings")
    return league_tier_standings_from(wh["pro_matches_fact"], wh["leagues_dict"], wh["teams_dict"])


def league_match_summary_from(fact: DataFrame, leagues: DataFrame) -> DataFrame:
    per = fact.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count(F.when(F.col("radiant_win"), 1)).alias("radiant_wins"),
        F.avg("duration").alias("avg_duration"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    out = per.join(leagues.select("league_id", "name", "tier"), "league_id", "left")
    return out.select("league_id", "name", "tier", "n_matches", "radiant_wins", "avg_duration", "first_start", "last_start")


def league_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, radiant wins, mean duration and date range per league."""
    wh = _wh(spark, data_dir, "league_match_summary")
    return league_match_summary_from(wh["pro_matches_fact"], wh["leagues_dict"])


def draft_entries(matches: DataFrame, keep: list[str]) -> DataFrame:
    """Objects of the picks_bans arrays: ``hero_id`` (a JSON integer), ``is_pick`` and ``team`` (as sent)."""
    entries = explode_elements(matches, J.as_array(J.parse(F.col("picks_bans"))), keep).withColumnRenamed("rec", "e")
    e = F.col("e")
    hero = J.field(e, "hero_id")
    pick = J.field(e, "is_pick")
    team = J.field(e, "team")
    return entries.filter(J.is_object(e)).select(
        *keep,
        F.when(J.kind(hero) == "BIGINT", F.try_variant_get(hero, "$", "bigint")).alias("hero_id"),
        F.when(J.kind(pick) == "BOOLEAN", F.try_variant_get(pick, "$", "boolean")).alias("is_pick"),
        F.when(J.kind(team) == "BIGINT", F.try_variant_get(team, "$", "bigint")).alias("team"),
    )


def hero_pick_ban_rates_from(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Picks and bans per hero, with rates over the drafted matches.

    The number of drafts is a one-row aggregate joined to every hero row as a
    broadcast, so nothing is read back to the driver.
    """
    drafts = F.size(J.as_array(J.parse(F.col("picks_bans"))))
    n_drafts = matches.agg(F.count(F.when(drafts > 0, 1)).alias("n_drafts")).withColumn("_one", F.lit(1))
    entries = draft_entries(matches, ["match_id"]).filter(F.col("hero_id").isNotNull() & F.col("is_pick").isNotNull())
    per_match = entries.groupBy("hero_id", "match_id").agg(
        F.count(F.when(F.col("is_pick"), 1)).alias("p"), F.count(F.when(~F.col("is_pick"), 1)).alias("b")
    )
    per_hero = per_match.groupBy("hero_id").agg(
        F.sum("p").alias("picks"), F.sum("b").alias("bans"), F.count(F.lit(1)).alias("matches_seen")
    )
    out = (
        per_hero.withColumn("_one", F.lit(1)).join(F.broadcast(n_drafts), "_one")
        .join(heroes.select("hero_id", "localized_name"), "hero_id", "left")
    )
    n = F.col("n_drafts").cast("double")
    return out.select(
        "hero_id", "localized_name", F.col("picks").cast("bigint").alias("picks"), F.col("bans").cast("bigint").alias("bans"),
        "matches_seen",
        F.when(n > 0, F.col("picks") / n).alias("pick_rate"), F.when(n > 0, F.col("bans") / n).alias("ban_rate"),
    )


def hero_pick_ban_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each hero is picked and banned in drafted matches."""
    wh = _wh(spark, data_dir, "hero_pick_ban_rates")
    return hero_pick_ban_rates_from(wh["matches_dim"], wh["heroes_dict"])


def hero_meta_by_patch_from(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Per game patch and hero: picks, bans and their rates among that patch's drafts.

    A patch's drafts are its matches whose picks_bans is a non-empty array.
    Entries are counted like in :func:`hero_pick_ban_rates_from`; a NULL
    patch forms its own group.
    """
    drafted = matches.filter(F.size(J.as_array(J.parse(F.col("picks_bans")))) > 0)
    n_drafts = drafted.groupBy("patch").agg(F.count(F.lit(1)).alias("n_drafts"))
    entries = draft_entries(drafted, ["match_id", "patch"]).filter(
        F.col("hero_id").isNotNull() & F.col("is_pick").isNotNull()
    )
    per = entries.groupBy("patch", "hero_id").agg(
        F.count(F.when(F.col("is_pick"), 1)).alias("picks"), F.count(F.when(~F.col("is_pick"), 1)).alias("bans")
    )
    out = per.join(n_drafts, per["patch"].eqNullSafe(n_drafts["patch"])).drop(n_drafts["patch"])
    out = out.join(heroes.select("hero_id", "localized_name"), "hero_id", "left")
    return out.select(
        "patch", "hero_id", "localized_name", "picks", "bans", "n_drafts",
        (F.col("picks") / F.col("n_drafts")).alias("pick_rate"), (F.col("bans") / F.col("n_drafts")).alias("ban_rate"),
    )


def hero_meta_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each hero's pick and ban rates move from one game patch to the next."""
    wh = _wh(spark, data_dir, "hero_meta_by_patch")
    return hero_meta_by_patch_from(wh["matches_dim"], wh["heroes_dict"])


def decided_matches(matches: DataFrame, fact: DataFrame) -> DataFrame:
    """Matches present in both match tables with a known result."""
    return matches.join(fact.filter(F.col("radiant_win").isNotNull()).select("match_id", "radiant_win", "league_id"), "match_id")


def decided_picks(matches: DataFrame, fact: DataFrame) -> DataFrame:
    """Hero picks in decided matches, and whether the picking side ``won``."""
    both = decided_matches(matches.select("match_id", "picks_bans"), fact)
    picks = draft_entries(both, ["match_id", "radiant_win"]).filter(
        F.col("is_pick") & F.col("hero_id").isNotNull() & F.col("team").isin(0, 1)
    )
    return picks.withColumn("won", (F.col("team") == 0) == F.col("radiant_win"))


def hero_win_rates_from(matches: DataFrame, fact: DataFrame, heroes: DataFrame) -> DataFrame:
    per = decided_picks(matches, fact).groupBy("hero_id").agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    out = per.join(heroes.select("hero_id", "localized_name"), "hero_id", "left")
    return out.select("hero_id", "localized_name", "games", "wins", _ratio(F.col("wins"), F.col("games")).alias("win_rate"))


def hero_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of each hero when picked."""
    wh = _wh(spark, data_dir, "hero_win_rates")
    return hero_win_rates_from(wh["matches_dim"], wh["pro_matches_fact"], wh["heroes_dict"])


def hero_pair_synergy_from(matches: DataFrame, fact: DataFrame, heroes: DataFrame) -> DataFrame:
    """Results of every two heroes picked by the same side, beside the mean of their own win rates.

    A side picks a handful of heroes, so joining them with each other stays
    in proportion to the matches.
    """
    picks = decided_picks(matches, fact).select("match_id", "team", "won", "hero_id").distinct()
    low = picks.withColumnRenamed("hero_id", "hero_low")
    high = picks.select("match_id", "team", F.col("hero_id").alias("hero_high"))
    pairs = low.join(high, ["match_id", "team"]).filter(F.col("hero_low") < F.col("hero_high")).groupBy("hero_low", "hero_high").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    rates = hero_win_rates_from(matches, fact, heroes)
    for side in ("low", "high"):
        pairs = pairs.join(rates.select(F.col("hero_id").alias(f"hero_{side}"), F.col("win_rate").alias(f"{side}_rate")), f"hero_{side}")
    return pairs.select(
        "hero_low", "hero_high", "games", "wins", _ratio(F.col("wins"), F.col("games")).alias("win_rate"),
        ((F.col("low_rate") + F.col("high_rate")) / 2).alias("expected_win_rate"),
    )


def hero_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which heroes win more together than apart."""
    wh = _wh(spark, data_dir, "hero_pair_synergy")
    return hero_pair_synergy_from(wh["matches_dim"], wh["pro_matches_fact"], wh["heroes_dict"])


def player_hero_pool_from(player_heroes: DataFrame, players: DataFrame) -> DataFrame:
    played = player_heroes.filter(F.col("games") > 0)
    top_order = F.when(F.col("hero_id").isNotNull(), F.struct(F.col("games"), -F.col("hero_id")))
    per = played.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_heroes"),
        F.sum("games").alias("total_games"),
        F.sum(F.coalesce(F.col("wins"), F.lit(0))).alias("total_wins"),
        F.max_by(F.struct("hero_id", "games"), top_order).alias("top"),
    )
    out = per.join(players.select("account_id", "nick"), "account_id", "left")
    return out.select(
        "account_id", "nick", "n_heroes", F.col("total_games").cast("bigint").alias("total_games"),
        F.col("total_wins").cast("bigint").alias("total_wins"),
        F.col("top.hero_id").alias("top_hero_id"), F.col("top.games").alias("top_hero_games"),
    )


def player_hero_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: heroes played, total games and wins, and the most played hero."""
    wh = _wh(spark, data_dir, "player_hero_pool")
    return player_hero_pool_from(wh["pro_players_heroes_dim"], wh["pro_players_dict"])


def hero_counter_picks_from(matchups: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` opponents each hero fares worst against.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so at most ``k`` rows per hero leave each task.
    """
    rows = matchups.filter(
        F.col("parent_hero_id").isNotNull() & F.col("hero_id").isNotNull()
        & (F.col("games_played") >= 20) & F.col("wins").isNotNull()
    ).withColumn("win_rate", F.col("wins").cast("double") / F.col("games_played").cast("double"))
    w = Window.partitionBy("parent_hero_id").orderBy(F.col("win_rate").asc(), F.col("hero_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("parent_hero_id", F.col("rank").cast("int").alias("rank"), "hero_id", "games_played", "wins", "win_rate")


def hero_counter_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hero, the three opponents it fares worst against."""
    return hero_counter_picks_from(_wh(spark, data_dir, "hero_counter_picks")["heroes_matchups_dim"])


def first_blood_by_patch_from(matches: DataFrame) -> DataFrame:
    return matches.groupBy("patch", "region").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count("first_blood_time").alias("n_with_first_blood"),
        F.avg("first_blood_time").alias("avg_first_blood"),
        F.min("first_blood_time").alias("min_first_blood"),
        F.max("first_blood_time").alias("max_first_blood"),
    )


def first_blood_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-blood timing per patch and region."""
    return first_blood_by_patch_from(_wh(spark, data_dir, "first_blood_by_patch")["matches_dim"])


def gold_advantage_curve_from(matches: DataFrame) -> DataFrame:
    gold = matches.select(F.posexplode("radiant_gold_adv").alias("minute", "gold")).withColumn("xp", F.lit(None).cast("bigint"))
    xp = matches.select(F.posexplode("radiant_xp_adv").alias("minute", "xp")).withColumn("gold", F.lit(None).cast("bigint"))
    both = gold.unionByName(xp).filter(F.col("gold").isNotNull() | F.col("xp").isNotNull())
    return both.groupBy("minute").agg(
        F.count("gold").alias("n_gold"), F.avg("gold").alias("avg_gold_adv"),
        F.count("xp").alias("n_xp"), F.avg("xp").alias("avg_xp_adv"),
    ).select(F.col("minute").cast("int").alias("minute"), "n_gold", "avg_gold_adv", "n_xp", "avg_xp_adv")


def gold_advantage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average radiant gold and experience advantage at each minute."""
    return gold_advantage_curve_from(_wh(spark, data_dir, "gold_advantage_curve")["matches_dim"])


def comeback_matches_from(matches: DataFrame, fact: DataFrame, threshold: int = 10000) -> DataFrame:
    both = decided_matches(matches.select("match_id", "radiant_gold_adv").filter(F.col("radiant_gold_adv").isNotNull()), fact)
    sign = F.when(F.col("radiant_win"), F.lit(-1)).otherwise(F.lit(1))
    deficits = F.filter(
        F.transform("radiant_gold_adv", lambda x, i: F.struct((x * sign).alias("d"), i.alias("m"))),
        lambda s: s["d"].isNotNull(),
    )
    with_d = both.select("match_id", "radiant_win", "league_id", deficits.alias("ds"))
    with_max = with_d.withColumn("max_deficit", F.array_max(F.transform("ds", lambda s: s["d"])))
    first = F.array_min(F.transform(F.filter("ds", lambda s: s["d"] == F.col("max_deficit")), lambda s: s["m"]))
    return with_max.filter(F.col("max_deficit") >= threshold).select(
        "match_id",
        F.when(F.col("radiant_win"), "radiant").otherwise("dire").alias("winner"),
        F.col("max_deficit").cast("bigint").alias("max_deficit"),
        first.cast("int").alias("minute"),
        "league_id",
    )


def comeback_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches won by the side that trailed by at least 10,000 gold."""
    wh = _wh(spark, data_dir, "comeback_matches")
    return comeback_matches_from(wh["matches_dim"], wh["pro_matches_fact"])


def daily_match_counts_from(fact: DataFrame) -> DataFrame:
    dated = fact.filter(F.col("start_time").isNotNull()).withColumn("day", F.to_date("start_time"))
    per = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count_distinct("league_id").alias("n_leagues"),
        F.avg("duration").alias("avg_duration"),
    )
    teams = dated.select("day", F.explode(F.array("radiant_team_id", "dire_team_id")).alias("team_id")).filter(
        F.col("team_id").isNotNull()
    ).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("n_teams"))
    out = per.join(teams, "day", "left")
    return out.select("day", "n_matches", "n_leagues", F.coalesce("n_teams", F.lit(0)).alias("n_teams"), "avg_duration")


def daily_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, active leagues, active teams and mean duration per day."""
    return daily_match_counts_from(_wh(spark, data_dir, "daily_match_counts")["pro_matches_fact"])


def team_head_to_head_from(fact: DataFrame) -> DataFrame:
    pairs = fact.filter(
        F.col("radiant_team_id").isNotNull() & F.col("dire_team_id").isNotNull()
        & (F.col("radiant_team_id") != F.col("dire_team_id"))
    )
    low = F.least("radiant_team_id", "dire_team_id")
    winner = F.when(F.col("radiant_win"), F.col("radiant_team_id")).when(~F.col("radiant_win"), F.col("dire_team_id"))
    return pairs.select(
        low.alias("team_low"), F.greatest("radiant_team_id", "dire_team_id").alias("team_high"),
        winner.alias("winner"), "start_time",
    ).groupBy("team_low", "team_high").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count(F.when(F.col("winner") == F.col("team_low"), 1)).alias("low_wins"),
        F.count(F.when(F.col("winner") == F.col("team_high"), 1)).alias("high_wins"),
        F.max("start_time").alias("last_start"),
    )


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results between each pair of teams that met."""
    return team_head_to_head_from(_wh(spark, data_dir, "team_head_to_head")["pro_matches_fact"])


def roster_by_team_from(teams: DataFrame, players: DataFrame) -> DataFrame:
    rosters = players.filter(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_players"), F.sort_array(F.collect_list("account_id")).alias("account_ids")
    )
    out = teams.select("team_id", "name").join(rosters, "team_id", "left")
    return out.select(
        "team_id", "name", F.coalesce("n_players", F.lit(0)).alias("n_players"),
        F.coalesce("account_ids", F.array().cast("array<bigint>")).alias("account_ids"),
    )


def roster_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The players registered to each team."""
    wh = _wh(spark, data_dir, "roster_by_team")
    return roster_by_team_from(wh["teams_dict"], wh["pro_players_dict"])


def missing_match_detail_requests_from(fact: DataFrame, matches: DataFrame, sources: DataFrame,
                                       as_of: _dt.date = REPORT_DATE) -> DataFrame:
    template = bounded_broadcast(
        sources.filter(F.col("table_name") == "matches").select("table_name", F.col("url").alias("template"))
    )
    missing = fact.select("match_id", "start_time").join(matches.select("match_id"), "match_id", "left_anti")
    with_url = missing.withColumn("table_name", F.lit("matches")).join(template, "table_name", "left")
    return with_url.select(
        "match_id",
        F.replace(F.col("template"), F.lit(ID_PLACEHOLDER), F.col("match_id").cast("string")).alias("url"),
        "start_time",
        F.datediff(F.lit(as_of.isoformat()).cast("date"), F.to_date("start_time")).cast("int").alias("age_days"),
    )


def missing_match_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill plan: a detail request for every loaded match summary without a detail row."""
    ctx = job_context(spark, data_dir, "missing_match_detail_requests")
    wh = warehouse(spark, data_dir)
    return missing_match_detail_requests_from(wh["pro_matches_fact"], wh["matches_dim"], ctx.tables.api_sources)
