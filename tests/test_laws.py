"""Laws of the jobs whose results are not a fixed table: reruns, restarts, round trips and models."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from arenaflow.operators.packaging import build_packages, split_packages
from arenaflow.operators.retention import expire_packages
from arenaflow.plans import analytics, graph, models, operations, sketches
from arenaflow.plans.common import job_context
from arenaflow.plans.packaging import PACKAGE_COLUMNS, package_responses_into, resume_packaging_into
from arenaflow.plans.refresh import warehouse
from arenaflow.session import write_table
from arenaflow.sources.http import fetch_with_retry
from arenaflow.sources.tables import read_table


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return job_context(spark, odd, "laws").tables


def test_resume_completes_any_partial_store(spark, odd_tables, scratch_dir):
    t = odd_tables
    full = build_packages(t.api_responses, t.api_sources, t.etl_jobs, 50).select(*PACKAGE_COLUMNS)
    full = write_table(full, f"{scratch_dir}/full")
    for name, keep in [("odd_numbers", F.col("package_number") % 2 == 1), ("none", F.lit(False)), ("all", F.lit(True))]:
        partial = write_table(full.filter(keep), f"{scratch_dir}/partial_{name}")
        done = resume_packaging_into(t.api_responses, t.api_sources, t.etl_jobs, partial, f"{scratch_dir}/resume_{name}", 50)
        assert _rows(done, PACKAGE_COLUMNS) == _rows(full, PACKAGE_COLUMNS), name
        again = resume_packaging_into(t.api_responses, t.api_sources, t.etl_jobs, done, f"{scratch_dir}/again_{name}", 50)
        assert _rows(again, PACKAGE_COLUMNS) == _rows(full, PACKAGE_COLUMNS), name


def test_bodies_are_not_sorted_to_be_packaged(spark, odd_tables):
    """Joins sort only narrow tables, and numbering records carries no bodies."""
    t = odd_tables
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        packages, split = plan(build_packages(t.api_responses, t.api_sources, t.etl_jobs, 50)), plan(split_packages(t.api_responses, 7))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "body" in packages and "body" not in split
    sorts = [line for line in packages.splitlines() if "SortMergeJoin" in line]
    assert sorts and not any("url" in line for line in sorts)
    assert packages.index("ObjectHashAggregate") < packages.index("Join")  # packages meet no other table


def test_packages_are_full_ordered_slices(spark, odd_tables):
    t = odd_tables
    size = 7
    packages = build_packages(t.api_responses, t.api_sources, t.etl_jobs, size).collect()
    batches: dict[tuple, list] = {}
    for p in packages:
        batches.setdefault((p["job_uid"], p["table_name"]), []).append(p)
    split = split_packages(t.api_responses, size).collect()
    per_batch_records: dict[tuple, int] = {}
    for r in split:
        per_batch_records[(r["job_uid"], r["table_name"])] = per_batch_records.get((r["job_uid"], r["table_name"]), 0) + 1
    assert set(batches) == set(per_batch_records)
    for key, rows in batches.items():
        rows.sort(key=lambda r: r["package_number"])
        n = per_batch_records[key]
        assert [r["package_number"] for r in rows] == list(range(len(rows)))
        assert all(r["packages_total"] == len(rows) == -(-n // size) for r in rows)
        sizes = [len(json.loads(r["package"])) for r in rows]
        assert sizes == [r["n_records"] for r in rows]
        assert all(s == size for s in sizes[:-1]) and 1 <= sizes[-1] <= size
        assert sum(sizes) == n
    assert len({p["uid"] for p in packages}) == len(packages)


def test_packaging_rerun_stores_nothing_twice(spark, odd_tables, scratch_dir):
    t = odd_tables
    now = dt.datetime(2026, 9, 1)
    package_responses_into(t.api_responses, t.api_sources, t.etl_jobs, t.stored_packages, f"{scratch_dir}/first", now=now)
    store = spark.read.parquet(f"{scratch_dir}/first/package_store")
    package_responses_into(t.api_responses, t.api_sources, t.etl_jobs, store, f"{scratch_dir}/second", now=now)
    again = spark.read.parquet(f"{scratch_dir}/second/package_store")
    assert again.count() == store.count() == again.select("uid").distinct().count()


def test_retention_boundary(spark):
    rows = [
        ("kept_at_cutoff", dt.datetime(2026, 7, 3, 0, 0, 0)),
        ("dropped_just_before", dt.datetime(2026, 7, 2, 23, 59, 59, 999999)),
        ("kept_without_date", None),
        ("kept_recent", dt.datetime(2026, 8, 31, 12, 0, 0)),
    ]
    store = spark.createDataFrame(rows, "uid string, load_date timestamp_ntz")
    kept = {r["uid"] for r in expire_packages(store, dt.date(2026, 9, 1), 60).collect()}
    assert kept == {"kept_at_cutoff", "kept_without_date", "kept_recent"}


def test_envelope_round_trip_keeps_values(spark, odd):
    lines = {r["seq"]: r["line"] for r in read_table(spark, odd, "envelope_lines").collect()}
    back = operations.envelope_json_roundtrip(spark, odd).collect()
    assert back
    for r in back:
        assert json.loads(r["envelope"]) == json.loads(lines[r["seq"]])


def test_registering_jobs_twice_adds_nothing(spark, odd, scratch_dir):
    first = operations.register_etl_jobs(spark, odd, out_dir=f"{scratch_dir}/register")
    registry = read_table(spark, odd, "etl_jobs")
    ids = [r["id"] for r in first.collect()]
    known = {r["id"] for r in registry.collect()}
    assert len(ids) == len(set(ids)) and not set(ids) & known
    appended = spark.read.parquet(f"{scratch_dir}/register/etl_jobs")
    again = operations.new_jobs(read_table(spark, odd, "envelope_lines"), appended)
    assert again.count() == 0


class FlakyTransport:
    """Made-up API for the test: one url fails once, one always answers 404, one raises, the rest answer []."""

    def __call__(self, url: str, attempt: int):
        if url.endswith("/flaky") and attempt == 0:
            return 503, '{"error":"busy"}'
        if url.endswith("/missing"):
            return 404, '{"error":"Not Found"}'
        if url.endswith("/down"):
            raise ConnectionError("refused")
        return 200, "[]"


class StepClock:
    """Virtual time: each reading advances 1 s and waits advance by their length."""

    def __init__(self):
        self.t = dt.datetime(2026, 9, 1)

    def now(self):
        self.t += dt.timedelta(seconds=1)
        return self.t

    def sleep(self, seconds):
        self.t += dt.timedelta(seconds=seconds)


def test_fetch_retries_and_records_attempts(spark):
    urls = ["http://api.test/ok", "http://api.test/flaky", "http://api.test/missing", "http://api.test/down"]
    requests = spark.createDataFrame([(u, "teams", None) for u in urls], "url string, table_name string, parent_id bigint")
    got = {r["url"].rsplit("/", 1)[1]: r for r in fetch_with_retry(requests, "job-1", FlakyTransport(), StepClock(), 3, 5.0).collect()}
    assert got["ok"]["ok"] and [a["status"] for a in got["ok"]["attempts"]] == [200]
    assert got["flaky"]["ok"] and [a["status"] for a in got["flaky"]["attempts"]] == [503, 200]
    assert not got["missing"]["ok"] and [a["status"] for a in got["missing"]["attempts"]] == [404, 404, 404]
    assert got["down"]["body"] is None and [a["status"] for a in got["down"]["attempts"]] == [None, None, None]
    assert got["down"]["attempts"][0]["error"].startswith("ConnectionError")
    # Two waits of 5 s between three attempts, none after the last.
    assert got["missing"]["end_time"] - got["missing"]["start_time"] == dt.timedelta(seconds=11)
    assert got["flaky"]["end_time"] - got["flaky"]["start_time"] == dt.timedelta(seconds=6)


def _used_matches(spark, sf001):
    fact = warehouse(spark, sf001)["pro_matches_fact"]
    return fact.filter(
        F.col("radiant_team_id").isNotNull() & F.col("dire_team_id").isNotNull()
        & (F.col("radiant_team_id") != F.col("dire_team_id"))
    )


def _sequential_elo(spark, sf001):
    matches = _used_matches(spark, sf001).filter(F.col("radiant_win").isNotNull() & F.col("start_time").isNotNull())
    rating, games, peak = {}, {}, {}
    for m in sorted(matches.collect(), key=lambda m: (m["start_time"], m["match_id"])):
        r, d = m["radiant_team_id"], m["dire_team_id"]
        rr, rd = rating.get(r, 1500.0), rating.get(d, 1500.0)
        delta = 32.0 * ((1.0 if m["radiant_win"] else 0.0) - 1.0 / (1.0 + 10.0 ** ((rd - rr) / 400.0)))
        rating[r], rating[d] = rr + delta, rd - delta
        for team in (r, d):
            games[team] = games.get(team, 0) + 1
            peak[team] = max(peak.get(team, float("-inf")), rating[team])
    return rating, games, peak


def test_rating_agreement_ranks_and_correlation(spark, sf001):
    elo, _, _ = _sequential_elo(spark, sf001)
    api = {r["team_id"]: (r["name"], r["rating"]) for r in warehouse(spark, sf001)["teams_dict"].collect()
           if r["rating"] is not None and r["team_id"] in elo}
    api_rank = {t: i + 1 for i, t in enumerate(sorted(api, key=lambda t: (-api[t][1], t)))}
    elo_rank = {t: i + 1 for i, t in enumerate(sorted(api, key=lambda t: (-elo[t], t)))}
    n = len(api)
    xs, ys = [api_rank[t] for t in api], [elo_rank[t] for t in api]
    mx, my = sum(xs) / n, sum(ys) / n
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    corr = cov / (sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys)) ** 0.5
    got = {r["team_id"]: r for r in graph.rating_agreement(spark, sf001).collect()}
    assert set(got) == set(api)
    for t, r in got.items():
        assert (r["api_rank"], r["elo_rank"], r["rank_gap"]) == (api_rank[t], elo_rank[t], api_rank[t] - elo_rank[t])
        assert r["elo_rating"] == pytest.approx(elo[t], abs=1e-9) and r["name"] == api[t][0]
        assert r["rank_correlation"] == pytest.approx(corr, abs=1e-12)


def test_elo_equals_sequential_play(spark, sf001):
    rating, games, peak = _sequential_elo(spark, sf001)
    got = {r["team_id"]: r for r in graph.team_elo_ratings(spark, sf001).collect()}
    assert set(got) == set(rating)
    for team, value in rating.items():
        assert got[team]["rating"] == pytest.approx(value, abs=1e-9)
        assert got[team]["peak_rating"] == pytest.approx(peak[team], abs=1e-9)
        assert got[team]["n_matches"] == games[team]


def test_components_equal_union_find(spark, sf001):
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    opponents: dict[int, set] = {}
    for m in _used_matches(spark, sf001).collect():
        a, b = m["radiant_team_id"], m["dire_team_id"]
        opponents.setdefault(a, set()).add(b)
        opponents.setdefault(b, set()).add(a)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list] = {}
    for team in opponents:
        members.setdefault(find(team), []).append(team)
    expected = {t: (min(ms), len(ms), len(opponents[t])) for ms in members.values() for t in ms}
    got = {r["team_id"]: (r["component_id"], r["component_size"], r["n_opponents"])
           for r in graph.team_match_components(spark, sf001).collect()}
    assert got == expected


def test_sketches_within_their_error_bounds(spark, sf001):
    wh = warehouse(spark, sf001)
    rows = wh["pro_players_heroes_dim"].filter(
        (F.col("games") > 0) & F.col("hero_id").isNotNull() & F.col("account_id").isNotNull()
    )
    exact = {r["hero_id"]: r["n"] for r in rows.groupBy("hero_id").agg(F.count_distinct("account_id").alias("n")).collect()}
    approx = {r["hero_id"]: r["approx_players"] for r in sketches.approx_distinct_players_per_hero(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[h] - n) <= 0.15 * n for h, n in exact.items())

    fact = wh["pro_matches_fact"].filter(F.col("league_id").isNotNull() & F.col("duration").isNotNull())
    durations: dict[int, list] = {}
    for r in fact.select("league_id", "duration").collect():
        durations.setdefault(r["league_id"], []).append(r["duration"])
    for r in sketches.approx_duration_quantiles(spark, sf001).collect():
        values = sorted(durations[r["league_id"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)

    picks = analytics.draft_entries(wh["matches_dim"], ["match_id"]).filter(F.col("is_pick") & F.col("hero_id").isNotNull())
    counts = sorted((r["c"] for r in picks.groupBy("hero_id").agg(F.count(F.lit(1)).alias("c")).collect()), reverse=True)
    top = sketches.approx_top_picked_heroes(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, min(10, len(counts)) + 1))
    assert [r["approx_picks"] for r in top] == counts[: len(top)]


def test_advantage_model_scores_only_held_out_matches(spark, sf001):
    scored = models.win_probability_from_advantage(spark, sf001).collect()
    assert scored and all(r["match_id"] % 5 == 0 for r in scored)
    assert all(0.0 <= r["p_radiant_win"] <= 1.0 for r in scored)


@pytest.mark.parametrize("folder,size", [("odd", 500), ("sf0.01", 37)])
def test_packages_equal_brute_force(spark, folder, size):
    from tests import brute
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    t = job_context(spark, data_dir, "brute").tables
    got = {
        (r["job_uid"], r["table_name"], r["package_number"]): {
            "job_id": r["job_id"], "packages_total": r["packages_total"], "n_records": r["n_records"],
            "package": json.loads(r["package"]),
        }
        for r in build_packages(t.api_responses, t.api_sources, t.etl_jobs, size).collect()
    }
    assert got == brute.packages(data_dir, size)


def test_times_do_not_depend_on_the_session_zone(spark):
    from arenaflow.functions.time import epoch_to_ntz, ntz_text, text_to_ntz

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([("2026-03-29 02:30:00", 1774747800)], "t string, e bigint")
        row = df.select(
            ntz_text(text_to_ntz(F.col("t"))).alias("read"),
            ntz_text(epoch_to_ntz(F.col("e"))).alias("utc"),
            ntz_text(epoch_to_ntz(F.col("e"), "Europe/Berlin")).alias("berlin"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 02:30 on 2026-03-29 falls in Berlin's spring-forward gap; as wall-clock text it must read unchanged.
    assert row["read"] == "2026-03-29 02:30:00"
    assert row["utc"] == "2026-03-29 01:30:00" and row["berlin"] == "2026-03-29 03:30:00"


@pytest.mark.parametrize("mark", [dt.datetime(2026, 6, 1), dt.datetime(2026, 3, 15)])
def test_incremental_load_equals_a_full_load(spark, odd, scratch_dir, mark):
    from arenaflow.plans.increments import incremental_load, packages_before
    from arenaflow.plans.loads import load_source
    from arenaflow.specs import LOADS

    store = read_table(spark, odd, "stored_packages")
    previous = write_table(load_source(packages_before(store, mark), "pro_matches"), f"{scratch_dir}/previous")
    got = incremental_load(spark, odd, previous, mark, out_dir=f"{scratch_dir}/run")
    cols = LOADS["pro_matches"].columns
    assert _rows(got, cols) == _rows(load_source(store, "pro_matches"), cols)
    recorded = json.loads(spark.read.text(f"{scratch_dir}/run/high_water_mark").first()["value"])
    latest = store.filter((F.col("table_name") == "pro_matches") & (F.col("load_date") >= F.lit(mark))).agg(
        F.max("load_date")
    ).first()[0]
    assert recorded == {"source": "pro_matches", "high_water_mark": (latest or mark).strftime("%Y-%m-%d %H:%M:%S")}
