"""Streaming jobs stopped after part of their input and restarted from their checkpoint end where a batch run ends."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from arenaflow.operators import envelopes as E
from arenaflow.operators.packaging import build_packages
from arenaflow.plans.common import job_context
from arenaflow.plans.loads import load_source
from arenaflow.plans.packaging import PACKAGE_COLUMNS
from arenaflow.specs import LOADS
from arenaflow.streaming.jobs import STORE_SCHEMA, package_stream, route_envelopes, streamed_packages, upsert_stream
from arenaflow.streaming.sources import read_stream


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _arrive(table, folder: str, name: str, part: int) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}_{part}.parquet")


def test_package_stream_restart_equals_batch(spark, odd, scratch_dir):
    t = job_context(spark, odd, "stream_test").tables
    table = pq.read_table(f"{odd}/api_responses.parquet")
    cut = table.num_rows * 6 // 10
    incoming, out, checkpoint = f"{scratch_dir}/incoming", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    _arrive(table.slice(0, cut), incoming, "api_responses", 0)
    package_stream(read_stream(spark, incoming, "api_responses"), t.api_sources, t.etl_jobs, out, checkpoint)
    # The rest arrives after the stop, late rows of already packaged batches included.
    _arrive(table.slice(cut), incoming, "api_responses", 1)
    package_stream(read_stream(spark, incoming, "api_responses"), t.api_sources, t.etl_jobs, out, checkpoint)
    got = spark.read.schema(STORE_SCHEMA).parquet(f"{out}/package_store")
    expected = build_packages(t.api_responses, t.api_sources, t.etl_jobs, 500)
    assert _rows(got, PACKAGE_COLUMNS) == _rows(expected, PACKAGE_COLUMNS)


def test_upsert_stream_follows_load_order_not_arrival(spark, odd, scratch_dir):
    t = job_context(spark, odd, "stream_test").tables
    table = pq.read_table(f"{odd}/stored_packages.parquet")
    # Later packages arrive first: sort by load date descending (NULL dates last) and split in two.
    order = pc.sort_indices(table, sort_keys=[("load_date", "descending"), ("package_number", "descending")],
                            null_placement="at_end")
    table = table.take(order)
    cut = table.num_rows // 2
    incoming, out = f"{scratch_dir}/incoming", f"{scratch_dir}/out"
    _arrive(table.slice(0, cut), incoming, "stored_packages", 0)
    upsert_stream(read_stream(spark, incoming, "stored_packages"), out, f"{scratch_dir}/checkpoint", f"{scratch_dir}/cp")
    _arrive(table.slice(cut), incoming, "stored_packages", 1)
    upsert_stream(read_stream(spark, incoming, "stored_packages"), out, f"{scratch_dir}/checkpoint", f"{scratch_dir}/cp")
    cols = LOADS["pro_matches"].columns
    got = spark.read.parquet(f"{out}/pro_matches_fact")
    assert _rows(got, cols) == _rows(load_source(t.stored_packages, "pro_matches"), cols)


def test_route_envelopes_restart_sets_rejects_aside(spark, odd, scratch_dir):
    t = job_context(spark, odd, "stream_test").tables
    table = pq.read_table(f"{odd}/envelope_lines.parquet")
    cut = table.num_rows // 3
    incoming, out, checkpoint = f"{scratch_dir}/incoming", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    _arrive(table.slice(0, cut), incoming, "envelope_lines", 0)
    route_envelopes(read_stream(spark, incoming, "envelope_lines"), out, checkpoint)
    _arrive(table.slice(cut), incoming, "envelope_lines", 1)
    route_envelopes(read_stream(spark, incoming, "envelope_lines"), out, checkpoint)
    got = spark.read.parquet(f"{out}/envelopes").select(*E.ENVELOPE_COLUMNS)
    assert _rows(got, E.ENVELOPE_COLUMNS) == _rows(E.unpack_envelopes(t.envelope_lines), E.ENVELOPE_COLUMNS)
    rejects = {r["seq"] for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {r["seq"] for r in E.not_object_lines(t.envelope_lines).collect()}


def test_a_refetch_without_records_empties_its_batch(spark, odd, scratch_dir):
    t = job_context(spark, odd, "stream_test").tables
    # Made up for the test: the same url first gives a match, later an empty array.
    row = {"job_uid": "j", "table_name": "pro_matches", "parent_id": None, "url": "u", "ok": True, "attempts": []}
    schema = pq.read_schema(f"{odd}/api_responses.parquet")
    out, stores = f"{scratch_dir}/out", []
    for day, body in ((1, '[{"match_id":1}]'), (2, "[]")):
        when = datetime.datetime(2026, 1, day)
        rows = pa.Table.from_pylist([row | {"body": body, "start_time": when, "end_time": when}], schema=schema)
        _arrive(rows, f"{scratch_dir}/incoming", "api_responses", day)
        package_stream(read_stream(spark, f"{scratch_dir}/incoming", "api_responses"), t.api_sources, t.etl_jobs, out, f"{scratch_dir}/checkpoint")
        stores.append(streamed_packages(spark, out).count())
    assert stores == [1, 0]


def test_upsert_stream_may_begin_without_matches(spark, odd, scratch_dir):
    t = job_context(spark, odd, "stream_test").tables
    table = pq.read_table(f"{odd}/stored_packages.parquet")
    matches = pc.fill_null(pc.equal(table["table_name"], "pro_matches"), False)
    for part, rows in enumerate((table.filter(pc.invert(matches)), table.filter(matches))):
        _arrive(rows, f"{scratch_dir}/incoming", "stored_packages", part)
        upsert_stream(read_stream(spark, f"{scratch_dir}/incoming", "stored_packages"), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", f"{scratch_dir}/cp")
    cols = LOADS["pro_matches"].columns
    assert _rows(spark.read.parquet(f"{scratch_dir}/out/pro_matches_fact"), cols) == _rows(load_source(t.stored_packages, "pro_matches"), cols)
