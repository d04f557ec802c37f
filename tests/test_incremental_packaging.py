"""Packaging run after run over a growing table of responses."""

from __future__ import annotations

import datetime as dt
import json

from arenaflow.plans.packaging import package_responses_into
from arenaflow.sources.tables import SCHEMAS

SOURCES = [(1, "pro_matches", "https://example.test/matches")]


def _response(job: str, url: str, day: int, *match_ids: int):
    """A fetch made up for the test."""
    when = dt.datetime(2026, 1, day)
    return (job, "pro_matches", None, url, True, json.dumps([{"match_id": m} for m in match_ids]), [], when, when)


class Runs:
    """Packages the responses fetched so far, each run continuing from the last."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.responses, self.previous, self.count = spark, folder, [], None, 0
        self.sources = spark.createDataFrame(SOURCES, SCHEMAS["api_sources"])
        self.jobs = spark.createDataFrame([], SCHEMAS["etl_jobs"])
        self.store = spark.createDataFrame([], SCHEMAS["stored_packages"])

    def run(self, now: dt.datetime, *new) -> tuple[int, dict]:
        """Packages built, and the stored match ids by job and package number."""
        self.responses += new
        out = f"{self.folder}/run{self.count}"
        fetched = self.spark.createDataFrame(self.responses, SCHEMAS["api_responses"])
        built = package_responses_into(fetched, self.sources, self.jobs, self.store, out, 2, now, previous=self.previous)
        self.previous, self.count = out, self.count + 1
        rows = self.spark.read.parquet(f"{out}/package_store").collect()
        self.dates = {(r.job_uid, r.package_number): r.load_date for r in rows}
        self.totals = {(r.job_uid, r.packages_total) for r in rows}
        return built.count(), {(r.job_uid, r.package_number): [m["match_id"] for m in json.loads(r.package)] for r in rows}


def test_late_responses_replace_what_they_change(spark, scratch_dir):
    runs, first, second = Runs(spark, scratch_dir), dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 11)
    assert runs.run(first, _response("a", "u1", 1, 1, 2, 3), _response("b", "u1", 1, 9)) == (3, {("a", 0): [1, 2], ("a", 1): [3], ("b", 0): [9]})
    assert runs.run(second, _response("a", "u2", 2, 4, 5)) == (3, {("a", 0): [1, 2], ("a", 1): [3, 4], ("a", 2): [5], ("b", 0): [9]})
    assert runs.dates == {("a", 0): first, ("a", 1): second, ("a", 2): second, ("b", 0): first}
    assert runs.totals == {("a", 3), ("b", 1)}
    # Fetched again, both urls of the job give less.
    assert runs.run(second, _response("a", "u1", 3, 1), _response("a", "u2", 3)) == (1, {("a", 0): [1], ("b", 0): [9]})
    assert runs.run(second, _response("b", "u1", 3)) == (0, {("a", 0): [1]})


def test_purged_packages_do_not_return(spark, scratch_dir):
    runs = Runs(spark, scratch_dir)
    assert runs.run(dt.datetime(2026, 1, 10), _response("a", "u1", 1, 1)) == (1, {("a", 0): [1]})
    assert runs.run(dt.datetime(2026, 1, 12)) == (0, {("a", 0): [1]})
    assert runs.run(dt.datetime(2026, 4, 1), _response("b", "u1", 2, 2)) == (1, {("b", 0): [2]})
    # The same matches once more, under a later end time.
    assert runs.run(dt.datetime(2026, 4, 2), _response("a", "u1", 3, 1)) == (1, {("b", 0): [2]})
