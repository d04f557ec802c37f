"""Warehouse loads against a brute-force reading of the package store."""

from __future__ import annotations

import json

import pytest

from arenaflow.plans import loads
from arenaflow.specs import LOADS
from tests import brute


def _spark_rows(df, key):
    out = {}
    for r in df.collect():
        d = r.asDict()
        if "start_time" in d and d["start_time"] is not None and hasattr(d["start_time"], "strftime"):
            d["start_time"] = d["start_time"].strftime("%Y-%m-%d %H:%M:%S")
        out[tuple(d[k] for k in key)] = d
    return out


def _same(expected: dict, actual: dict, spec_fields):
    assert set(expected) == set(actual)
    for k, row in expected.items():
        got = actual[k]
        for target, _, kind in spec_fields:
            e, a = row[target], got[target]
            if kind == "json":
                assert (None if e is None else json.loads(e)) == (None if a is None else json.loads(a)), (k, target)
            else:
                assert brute.approx_equal(e, a), (k, target, e, a)


JOBS = {
    "teams": loads.load_teams_dict,
    "pro_players": loads.load_pro_players_dict,
    "leagues": loads.load_leagues_dict,
    "heroes": loads.load_heroes,
    "hero_stats": loads.load_hero_stats,
    "pro_matches": loads.load_pro_matches_fact,
    "matches": loads.load_matches_dim,
    "pro_players_heroes": loads.load_pro_players_heroes_dim,
    "heroes_matchups": loads.load_heroes_matchups_dim,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("source", sorted(JOBS))
def test_load_matches_brute_force(spark, folder, source, scratch_dir):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    spec = LOADS[source]
    fields = [(f.target, f.source, f.kind) for f in spec.fields]
    expected = brute.load(data_dir, source, fields, list(spec.key))
    actual = _spark_rows(JOBS[source](spark, data_dir, out_dir=scratch_dir), list(spec.key))
    _same(expected, actual, fields)


def test_heroes_dict_feeds_commute(spark, sf001, scratch_dir):
    from arenaflow.operators.keys import merge_partial_columns
    from arenaflow.plans.loads import load_source
    from arenaflow.sources.tables import read_table
    from arenaflow.specs import HEROES_DICT_COLUMNS

    store = read_table(spark, sf001, "stored_packages")
    empty = spark.createDataFrame([], ", ".join(f"{c} {'string' if c in ('primary_attr', 'localized_name') else 'bigint'}" for c in HEROES_DICT_COLUMNS))
    heroes, stats = load_source(store, "heroes"), load_source(store, "hero_stats")
    a = merge_partial_columns(merge_partial_columns(empty, heroes, ["hero_id"], ["primary_attr", "localized_name"], HEROES_DICT_COLUMNS),
                              stats, ["hero_id"], ["pro_ban", "pro_win", "pro_pick"], HEROES_DICT_COLUMNS)
    b = merge_partial_columns(merge_partial_columns(empty, stats, ["hero_id"], ["pro_ban", "pro_win", "pro_pick"], HEROES_DICT_COLUMNS),
                              heroes, ["hero_id"], ["primary_attr", "localized_name"], HEROES_DICT_COLUMNS)
    combined = loads.load_heroes_dict(spark, sf001, out_dir=scratch_dir)
    rows = lambda df: sorted(tuple(r) for r in df.select(*HEROES_DICT_COLUMNS).collect())
    assert rows(a) == rows(b) == rows(combined)


@pytest.mark.parametrize("source", sorted(JOBS))
def test_load_sets_keyless_records_aside(spark, odd, source, scratch_dir):
    spec = LOADS[source]
    fields = [(f.target, f.source, f.kind) for f in spec.fields]
    JOBS[source](spark, odd, out_dir=scratch_dir)
    table = spec.table if source not in ("heroes", "hero_stats") else {"heroes": "heroes_dict_heroes",
                                                                      "hero_stats": "heroes_dict_stats"}[source]
    rejects = spark.read.parquet(f"{scratch_dir}/{table}_rejects")
    assert rejects.count() == brute.keyless(odd, source, fields, list(spec.key))
