"""Features before a match, weekly ratings and package sizes, against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest

from arenaflow.plans.features import prematch_features_from
from arenaflow.plans.ratings import team_weekly_ratings_from
from arenaflow.plans.sizes import package_size_advice_from, record_bytes
from arenaflow.session import prepare
from arenaflow.sources.tables import SCHEMAS

FACT = "match_id bigint, start_time timestamp_ntz, radiant_win boolean, radiant_team_id bigint, dire_team_id bigint, duration bigint"


def _matches(n: int) -> list[tuple]:
    rng = random.Random(6)
    start = dt.datetime(2026, 1, 30)
    rows = []
    for i in range(n):
        when = start + dt.timedelta(hours=rng.randrange(n)) if rng.random() > 0.03 else None
        teams = [rng.choice([1, 1, 1, 2, 3, 4, 5, None]) for _ in range(2)]  # team 1 plays most matches
        rows.append((1000 - i, when, rng.choice([True, False, False, None]), *teams, 1))
    return rows


def _record(earlier: list[tuple], team: int, now: dt.datetime) -> tuple:
    own = sorted((m[1], m[0], m[2] == (m[3] == team)) for m in earlier if team in m[3:5])
    return len(own), sum(w for *_, w in own), sum(w for *_, w in own[-10:]), int((now - own[-1][0]).total_seconds()) if own else None


def test_features_count_earlier_matches_only(spark):
    rows = _matches(300)
    used = [m for m in rows if m[1] and not (m[3] == m[4] and m[3] is not None)]
    want = set()
    for match_id, when, win, a, b, _ in used:
        if a is None or b is None:
            continue
        earlier = [m for m in used if m[1] < when and m[2] is not None]
        met = [m for m in earlier if {m[3], m[4]} == {a, b}]
        sides = [x for pair in zip(_record(earlier, a, when), _record(earlier, b, when)) for x in pair]
        want.add((match_id, when, win, *sides, len(met), sum(m[2] == (m[3] == a) for m in met)))
    got = prematch_features_from(spark.createDataFrame(rows, FACT)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert prematch_features_from(spark.createDataFrame([], FACT)).count() == 0


def test_weekly_ratings_equal_a_plain_version(spark, scratch_dir):
    rows = _matches(700)[::-1]
    weeks = defaultdict(list)
    for _, when, win, a, b, _ in rows:
        if when and win is not None and a and b and a != b:
            weeks[(when - dt.timedelta(days=when.weekday())).date()].append((a, b, win))
    q, last, want = math.log(10) / 400, {}, {}
    for week in sorted(weeks):
        start = {}
        for team in {t for m in weeks[week] for t in m[:2]}:
            r, rd, before = last.get(team, (1500.0, 350.0, week))
            start[team] = r, min(350.0, math.sqrt(rd**2 + 35**2 * (week - before).days / 7))
        for team, (r, rd) in start.items():
            gain = information = n = 0
            for a, b, win in weeks[week]:
                if team in (a, b):
                    rj, rdj = start[b if team == a else a]
                    g = 1 / math.sqrt(1 + 3 * q**2 * rdj**2 / math.pi**2)
                    e = 1 / (1 + 10 ** (g * (rj - r) / 400))
                    gain, information, n = gain + g * ((win == (team == a)) - e), information + g * g * e * (1 - e), n + 1
            v = 1 / rd**2 + q**2 * information
            last[team] = r + q * gain / v, 1 / math.sqrt(v), week
            want[team, week] = n, *last[team][:2]
    assert len(weeks) > 3
    got = {(r.team_id, r.week): (r.n_matches, r.rating, r.deviation) for r in team_weekly_ratings_from(spark.createDataFrame(rows, FACT), f"{scratch_dir}/r").collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9)


def test_record_sizes_are_those_of_the_shortest_text():
    assert record_bytes('[ {"a" : 1.50, "b":[ -0 , 1e5 ]} , "\\u00e9\\n\\/", "\\u0001", null,{} ]') == [
        len('{"a":1.50,"b":[-0,1e5]}'), len('"é\\n/"'.encode()), len('"\\u0001"'), 4, 2]
    assert record_bytes('["\\ud83d", "\\ud83d\\ude00"]') == [8, 6]


def test_advised_packages_stay_below_the_limit(spark):
    prepare(spark)
    texts = {"teams": ['[{"name":"é"}, {"name":"longer"}]', "[]", "cut [", None], "heroes": ['["' + "x" * 200 + '"]'], "leagues": ["[]"]}
    rows = [(f"{t}{i}", 1, text, None, t, i, 1, None) for t, packages in texts.items() for i, text in enumerate(packages)]
    advice = package_size_advice_from(spark.createDataFrame(rows, SCHEMAS["stored_packages"]), limit=100)
    got = {r.table_name: tuple(r)[1:] for r in advice.collect()}
    assert got == {"teams": (2, 13 + 17, 17, 5), "heroes": (1, 202, 202, None)}
    assert len(json.dumps([{"name": "longer"}] * 5, separators=(",", ":"))) <= 100 < len(json.dumps([{"name": "longer"}] * 6, separators=(",", ":")))
