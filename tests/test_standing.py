"""A warehouse kept up to date run by run. The responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json

from arenaflow.plans.standing import StandingWarehouse
from arenaflow.sources.tables import SCHEMAS
from arenaflow.specs import LOADS


class Feed:
    """Responses of one job that grow from run to run."""

    def __init__(self, spark, folder):
        self.spark, self.rows = spark, []
        self.sources = spark.createDataFrame([(1, "pro_matches", "https://example.test/m"), (2, "heroes", "https://example.test/h")], SCHEMAS["api_sources"])
        self.jobs = spark.createDataFrame([(5, "J1", None)], SCHEMAS["etl_jobs"])
        self.warehouse = StandingWarehouse(spark, folder)

    def run(self, now, *bodies, source="pro_matches"):
        for body in bodies:
            when = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=len(self.rows))
            text = body if isinstance(body, str) else json.dumps(body)
            self.rows.append(("j1", source, None, f"u{len(self.rows)}", True, text, [], when, when))
        fetched = self.spark.createDataFrame(self.rows, SCHEMAS["api_responses"])
        return self.warehouse.add(fetched, self.sources, self.jobs, now, size=2, specs=LOADS)

    def packages(self):
        return sorted((r.run, r.package_number, r.job_id, r.package) for r in self.warehouse.packages().collect())

    def wins(self):
        return {r.match_id: r.radiant_win for r in self.warehouse.table("pro_matches_fact").collect()}


def test_a_run_adds_only_what_is_new(spark, scratch_dir):
    feed, day = Feed(spark, scratch_dir), dt.datetime(2026, 3, 1)
    assert feed.packages() == [] and feed.wins() == {}
    assert feed.run(day, [{"match_id": 1}, {"match_id": 2}, {"match_id": 300_000_000}], "not json", [{"radiant_win": True}]) == 0
    first = feed.packages()
    assert [p[:3] for p in first] == [(0, 0, 5), (0, 1, 5)]
    files = set(glob.glob(f"{scratch_dir}/**/*", recursive=True))
    assert feed.run(day) is None and feed.run(day + dt.timedelta(days=0, hours=3)) is None
    assert set(glob.glob(f"{scratch_dir}/**/*", recursive=True)) == files  # nothing new, nothing written
    assert feed.run(day + dt.timedelta(days=1), [{"match_id": 2, "radiant_win": True}, {"match_id": 3}]) == 1
    assert [p for p in feed.packages() if p[0] == 0] == first and len(feed.packages()) == 3
    assert feed.wins() == {1: None, 2: True, 3: None, 300_000_000: None}
    table = next(t for t in feed.warehouse.runs[-1].tables if t.name == "pro_matches_fact")
    assert (table.buckets, table.inserted, table.updated, table.n_rows) == ([0], 1, 1, 4)  # the other range of ids is left alone


def test_rows_outlive_expired_packages_which_never_return(spark, scratch_dir):
    feed = Feed(spark, scratch_dir)
    feed.run(dt.datetime(2026, 3, 1), [{"match_id": 1}])
    assert feed.run(dt.datetime(2026, 4, 30)) is None or len(feed.packages()) == 1  # 60 days later it is still kept
    feed.run(dt.datetime(2026, 5, 1), [{"match_id": 2}])
    assert [p[0] for p in feed.packages()] == [max(p[0] for p in feed.packages())] and feed.wins() == {1: None, 2: None}
    feed.run(dt.datetime(2026, 5, 1))
    feed.run(dt.datetime(2026, 3, 2), [{"match_id": 3}])  # a clock set back brings nothing back
    assert '[{"match_id":1}]' not in [p[3] for p in feed.packages()]


def test_a_stopped_run_leaves_nothing_that_counts(spark, scratch_dir, monkeypatch):
    feed, day = Feed(spark, scratch_dir), dt.datetime(2026, 3, 1)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(StandingWarehouse, "_finish", stop)
        try:
            feed.run(day, [{"match_id": 1}])
        except RuntimeError:
            pass
    assert feed.packages() == [] and feed.wins() == {}
    assert feed.run(day) == 0 and feed.wins() == {1: None} and len(feed.packages()) == 1


def test_each_hero_feed_replaces_its_own_columns(spark, scratch_dir):
    feed = Feed(spark, scratch_dir)
    heroes = [(1, "agi", "Anna", 4, 5, 6), (2, "str", "Bo", 7, 8, 9)]
    rows = spark.createDataFrame(heroes, "hero_id bigint, primary_attr string, localized_name string, pro_ban bigint, pro_win bigint, pro_pick bigint")
    feed.warehouse.start(spark.createDataFrame([], SCHEMAS["stored_packages"]), {"heroes_dict": rows})
    feed.run(dt.datetime(2026, 3, 1), [{"id": 2, "primary_attr": "int"}, {"id": 3}], source="heroes")
    table = feed.warehouse.table("heroes_dict").select(*rows.columns).orderBy("hero_id").collect()
    assert [tuple(r) for r in table] == [heroes[0], (2, "int", None, 7, 8, 9), (3, None, None, None, None, None)]
