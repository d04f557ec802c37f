"""Series results, team history and hero pairs over small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from arenaflow.plans.analytics import hero_pair_synergy_from
from arenaflow.plans.history import teams_history_from
from arenaflow.plans.loads import load_source
from arenaflow.plans.series import SERIES_MATCHES, series_results_from
from arenaflow.sources.tables import SCHEMAS


def _store(spark, source: str, *loads: tuple[int | None, list[dict]]):
    """One package per load; the day of January it was stored, or None."""
    rows = [
        (f"{n}", 1, json.dumps(records), day and dt.datetime(2026, 1, day), source, n, len(loads), day and dt.date(2026, 1, day))
        for n, (day, records) in enumerate(loads)
    ]
    return spark.createDataFrame(rows, SCHEMAS["stored_packages"])


def test_series_results(spark):
    def match(number: int, series, kind, radiant, dire, won):
        return {"match_id": number, "series_id": series, "series_type": kind, "radiant_team_id": radiant, "dire_team_id": dire,
                "radiant_win": won, "start_time": number}

    store = _store(spark, "pro_matches", (1, [match(2, "7", 1, 20, 10, None)]), (2, [
        match(1, 7, 1, 10, 20, True), match(2, 7, None, 20, 10, False), match(3, 7, 1, None, 20, True),
        match(4, 8, 2, 10, 20, True), match(5, 8, 2, 20, 10, True), match(6, None, 0, 10, 20, True),
        match(7, 9, 0, 10, 20, True), match(8, 9, 0, 10, 30, True), match(9, 11, 3, 10, 20, True), match(10, 12, 0, 10, 20, False),
    ]))
    rows = series_results_from(load_source(store, "pro_matches", spec=SERIES_MATCHES)).drop("first_start").collect()
    assert {r.series_id: tuple(r)[1:] for r in rows} == {
        7: (3, 3, 10, 20, 2, 0, 10),
        8: (2, 5, 10, 20, 1, 1, None),
        9: (2, 1, None, None, None, None, None),
        11: (1, None, 10, 20, 1, 0, None),
        12: (1, 1, 10, 20, 0, 1, 20),
    }


def test_teams_history(spark):
    def team(number: int, wins, last: int):
        return {"team_id": number, "name": "A", "wins": wins, "losses": None, "rating": 1.5, "last_match_time": last}

    store = _store(spark, "teams", (None, [team(1, 9, 0)]), (1, [team(1, 0, 0), team(1, 1, 0)]), (2, [team(1, 1, 60)]), (3, [team(1, 2, 120)]),
                   (4, [team(1, 1, 180), team(2, None, 0)]), (5, [team(2, None, 60), {"name": "no id"}]))
    got = {(r.team_id, r.version): (r.wins, r.valid_from.day, r.valid_to and r.valid_to.day, r.last_match_time.minute) for r in teams_history_from(store).collect()}
    assert got == {(1, 1): (1, 1, 3, 1), (1, 2): (2, 3, 4, 2), (1, 3): (1, 4, None, 3), (2, 1): (None, 4, None, 1)}


def test_hero_pair_synergy(spark):
    def draft(*picks: tuple[int, int]) -> str:
        return json.dumps([{"hero_id": hero, "team": team, "is_pick": True} for hero, team in picks])

    matches = spark.createDataFrame([(1, draft((3, 0), (1, 0), (1, 0), (2, 1))), (2, draft((1, 1), (3, 1), (2, 0)))], "match_id bigint, picks_bans string")
    fact = spark.createDataFrame([(1, True, 1), (2, True, 1)], "match_id bigint, radiant_win boolean, league_id bigint")
    heroes = spark.createDataFrame([], "hero_id bigint, localized_name string")
    rows = [tuple(r) for r in hero_pair_synergy_from(matches, fact, heroes).collect()]
    assert rows == [(1, 3, 2, 1, 0.5, (2 / 3 + 1 / 2) / 2)]
