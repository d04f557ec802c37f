"""Order in large tables: running sums over any number of slices, ranks of packages, and what is neither sorted nor shuffled."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from arenaflow.operators.ordering import dense_rank_by_order, exclusive_running_sum
from arenaflow.operators.packaging import package_pieces
from arenaflow.operators.store import with_package_rank
from arenaflow.plans.loads import load_source
from arenaflow.plans.packaging import package_log, replace_changed


def _rows(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    # Group "hot" holds most rows; order keys repeat across groups and some are NULL.
    for i in range(400):
        group = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        first = None if rnd.random() < 0.1 else rnd.randint(0, 20)
        rows.append((group, first, f"u{i:04d}", rnd.randint(0, 9)))
    return rows


def _expected(rows):
    out = {}
    for group in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == group), key=lambda r: ((0,) if r[1] is None else (1, r[1]), r[2]))
        total = 0
        for r in members:
            out[r[2]] = total
            total += r[3]
    return out


@pytest.mark.parametrize("slices", [1, 3, 8, 29])
def test_running_sum_matches_sequential(spark, slices):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "grp string, k bigint, u string, n bigint")
    got = {r["u"]: r["before"] for r in exclusive_running_sum(df, ["grp"], ["k", "u"], "n", "before", slices).collect()}
    assert got == _expected(rows)


def test_rank_counts_from_one(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "grp string, k bigint, u string, n bigint")
    got = {r["u"]: r["rank"] for r in dense_rank_by_order(df, ["grp"], ["k", "u"], "rank", slices=5).collect()}
    ones = [(g, k, u, 1) for g, k, u, _ in rows]
    assert got == {u: before + 1 for u, before in _expected(ones).items()}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbers_are_loaded_without_sorting_their_records(spark):
    """The last record of a key wins, as with packages that are not ranked."""
    text = '[{"<id>":1,"hero_id":%d,"games":%d,"wins":null},{"<id>":1,"hero_id":2,"games":%d}]'
    # Made up for the test.
    rows = [(f"u{i}", 9 - i, text % (i % 3, i, 10 * i), None if i == 4 else dt.datetime(2026, 1, 1 + i % 3), "pro_players_heroes", i % 2) for i in range(9)]
    store = spark.createDataFrame(rows, "uid string, job_id bigint, package string, load_date timestamp_ntz, table_name string, package_number bigint")
    ranked, plain = (load_source(s, "pro_players_heroes") for s in (with_package_rank(store), store))
    assert sorted(map(str, ranked.collect())) == sorted(map(str, plain.collect())) and ranked.count() == 3
    assert "SortAggregate" not in _plan(ranked) and "SortAggregate" in _plan(plain)


def test_stored_packages_are_replaced_without_shuffling_their_text(spark):
    columns = "uid string, package string"
    store = spark.createDataFrame([("kept", "[1]"), ("same", "[2]"), ("changed", "[3]")], columns)
    rows = spark.createDataFrame([("same", "[2]"), ("changed", "[4]"), ("new", "[5]")], columns)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = replace_changed(store, rows, None, package_log(store))
        plan = _plan(got)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, got.collect())) == [("changed", "[4]"), ("kept", "[1]"), ("new", "[5]"), ("same", "[2]")]
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_records_meet_their_package_in_one_piece_per_response(spark):
    texts = F.array(*[F.lit(t) for t in "abcdefg"])
    df = spark.range(1).select(F.explode(package_pieces(texts, F.lit(5).cast("bigint"), 3)).alias("p")).select("p.*")
    assert sorted(map(tuple, df.collect())) == [(1, 5, 1, "a"), (2, 6, 3, "b,c,d"), (3, 9, 3, "e,f,g")]
    assert spark.range(1).select(F.explode(package_pieces(F.slice(texts, 1, 0), F.lit(5).cast("bigint"), 3))).count() == 0
