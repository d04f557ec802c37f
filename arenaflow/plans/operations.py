"""Jobs that expose single steps of the load: fetch logs, records, envelopes, mappings, keys and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.functions.time import epoch_to_ntz, ntz_text, text_to_ntz
from arenaflow.operators import envelopes as E
from arenaflow.operators import records as R
from arenaflow.operators.broadcast import bounded_broadcast
from arenaflow.operators.jobs import resolve_job_id as resolve
from arenaflow.operators.keys import latest_per_key, merge_partial_columns as merge_partial, non_null_keys, upsert_by_key as upsert
from arenaflow.operators.mapping import map_fields as apply_mappings, typed_columns
from arenaflow.operators.ordering import dense_rank_by_order
from arenaflow.plans.common import job_context
from arenaflow.plans.loads import load_heroes_dict_from, load_source
from arenaflow.session import write_table
from arenaflow.sources.responses import distinct_responses, job_key
from arenaflow.specs import HEROES_DICT_COLUMNS, LOADS

RECORD_KEY = ["job_uid", "url", "start_time", "position"]


def fetch_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'Try: k' log entry per attempt of every fetched response."""
    return E.attempt_logs(job_context(spark, data_dir, "fetch_attempt_log").tables.api_responses)


def explode_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records of every successful response, in body order; unusable bodies are written aside as rejects."""
    ctx = job_context(spark, data_dir, "explode_records", out_dir)
    unusable = R.rejected_responses(ctx.tables.api_responses).filter(F.col("reason") != "fetch_failed")
    write_table(unusable, ctx.path("rejects"))
    return R.explode_records(ctx.tables.api_responses)


def unpack_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Captured envelope lines as typed columns; lines that are not JSON objects are written aside."""
    ctx = job_context(spark, data_dir, "unpack_envelopes", out_dir)
    write_table(E.not_object_lines(ctx.tables.envelope_lines), ctx.path("rejected_lines"))
    return E.unpack_envelopes(ctx.tables.envelope_lines)


def extract_envelopes(spark: SparkSession, data_dir: str, data_package_size: int = 500) -> DataFrame:
    """The extract-stage envelope of every fetched response."""
    ctx = job_context(spark, data_dir, "extract_envelopes")
    return E.extract_envelopes(ctx.tables.api_responses, data_package_size)


def envelope_json_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write envelope lines as JSON lines and read them back from the written files."""
    ctx = job_context(spark, data_dir, "envelope_json_roundtrip", out_dir)
    path = ctx.path("envelopes_json")
    E.write_envelopes(ctx.tables.envelope_lines, path)
    return E.read_envelopes(spark, path)


def map_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped fields of every response record, one row per record and mapping row."""
    ctx = job_context(spark, data_dir, "map_fields")
    recs = R.response_records(ctx.tables.api_responses)
    return apply_mappings(recs, ctx.tables.field_mappings, RECORD_KEY, rec_col="rec")


def epoch_to_text(spark: SparkSession, data_dir: str, tz: str = "Europe/Berlin") -> DataFrame:
    """Match start epochs as 'YYYY-MM-DD HH:MM:SS' text in UTC and in time zone ``tz``."""
    ctx = job_context(spark, data_dir, "epoch_to_text")
    recs = R.response_records(ctx.tables.api_responses.filter(F.col("table_name") == "pro_matches"))
    epoch = J.to_bigint(J.field(F.col("rec"), "start_time"))
    out = recs.select(*RECORD_KEY, epoch.alias("epoch"))
    return out.select(
        *RECORD_KEY, "epoch",
        ntz_text(epoch_to_ntz(F.col("epoch"), "UTC")).alias("utc_text"),
        ntz_text(epoch_to_ntz(F.col("epoch"), tz)).alias("berlin_text"),
    )


def inject_parent_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of fan-out sources with the request id exposed as field '<id>'."""
    ctx = job_context(spark, data_dir, "inject_parent_id")
    return R.inject_parent_id(ctx.tables.api_responses, ctx.tables.api_sources)


def resolve_job_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered job id of each (job_uid, table_name) batch; unknown uids give NULL."""
    ctx = job_context(spark, data_dir, "resolve_job_id")
    pairs = ctx.tables.api_responses.select("job_uid", "table_name").distinct()
    return resolve(pairs, ctx.tables.etl_jobs)


def response_record_order() -> F.Column:
    """Order of fetched records: end_time, start_time, lower-cased job uid, url, position."""
    return F.struct("end_time", "start_time", F.lower(F.col("job_uid")), "url", "position")


def fetched_records(responses: DataFrame, source: str) -> DataFrame:
    """Object records of ``source`` from distinct successful responses, with their ``_order``."""
    ok = distinct_responses(responses.filter((F.col("table_name") == source) & F.col("ok")))
    recs = R.explode_body(ok, "body", ["job_uid", "url", "start_time", "end_time", "parent_id"])
    return recs.withColumn("_order", response_record_order())


def latest_fetched_rows(responses: DataFrame, source: str, tz: str = "UTC") -> DataFrame:
    """Typed rows of ``source`` from fetched responses, one per key, the last fetched winning."""
    spec = LOADS[source]
    recs = fetched_records(responses, source).filter(J.is_object(F.col("rec")))
    typed = recs.select(*typed_columns(F.col("rec"), spec, tz), "_order")
    keyed = typed.filter(non_null_keys(typed, list(spec.key)))
    values = [c for c in spec.columns if c not in spec.key]
    return latest_per_key(keyed, list(spec.key), "_order", values).select(*spec.columns)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fetched record of every player, keyed by account id."""
    ctx = job_context(spark, data_dir, "dedupe_by_key")
    recs = fetched_records(ctx.tables.api_responses, "pro_players")
    keyed = recs.select(
        J.to_bigint(J.field(F.col("rec"), "account_id")).alias("account_id"),
        F.to_json("rec").alias("record"), "end_time", "position", "_order",
    ).filter(F.col("account_id").isNotNull())
    return latest_per_key(keyed, ["account_id"], "_order", ["record", "end_time", "position"])


def upsert_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge freshly fetched teams into teams_dict by team id; written to a new location."""
    ctx = job_context(spark, data_dir, "upsert_by_key", out_dir)
    target = load_source(ctx.tables.stored_packages, "teams")
    incoming = latest_fetched_rows(ctx.tables.api_responses, "teams")
    return write_table(upsert(target, incoming, ["team_id"], change_col="change"), ctx.path("teams_dict"))


def merge_partial_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply fetched hero statistics to heroes_dict, replacing only the statistics columns."""
    ctx = job_context(spark, data_dir, "merge_partial_columns", out_dir)
    target = load_heroes_dict_from(ctx.tables.stored_packages)
    incoming = latest_fetched_rows(ctx.tables.api_responses, "hero_stats")
    merged = merge_partial(target, incoming, ["hero_id"], ["pro_ban", "pro_win", "pro_pick"], HEROES_DICT_COLUMNS)
    return write_table(merged, ctx.path("heroes_dict"))


def announced_jobs(lines: DataFrame) -> DataFrame:
    """Job uids announced by job-stage envelopes: ``job_key`` and the earliest start time."""
    env = F.col("env")
    jobs = E.object_lines(lines).filter(J.to_string(J.field(env, "stage")) == "job").select(
        J.to_string(J.field(J.field(env, "meta"), "job_uid")).alias("uid"),
        text_to_ntz(J.to_string(J.field(env, "start_time"))).alias("started"),
    ).filter(F.col("uid").isNotNull())
    return jobs.groupBy(job_key("uid").alias("job_key")).agg(F.min("started").alias("load_date"))


def new_jobs(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Announced jobs the registry does not hold, each with a new id above every registered id.

    Ids are the largest registered id plus the rank of the uid, computed with
    a distributed rank, so no single task sees all new jobs. The largest id
    is a one-row aggregate joined as a broadcast.
    """
    known = registry.filter(F.col("uid").isNotNull()).select(job_key("uid").alias("job_key"))
    fresh = announced_jobs(lines).join(known, "job_key", "left_anti").withColumn("_all", F.lit(0))
    top = registry.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top")).withColumn("_all", F.lit(0))
    ranked = dense_rank_by_order(fresh, ["_all"], ["job_key"], "_rank").join(F.broadcast(top), "_all")
    return ranked.select(
        F.col("job_key").alias("uid"), (F.col("_top") + F.col("_rank")).cast("bigint").alias("id"), "load_date"
    )


def register_etl_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register announced but unknown job uids: append them to the registry and build their job envelopes."""
    ctx = job_context(spark, data_dir, "register_etl_jobs", out_dir)
    jobs = write_table(new_jobs(ctx.tables.envelope_lines, ctx.tables.etl_jobs), ctx.path("new_jobs"))
    registry = ctx.tables.etl_jobs.unionByName(jobs.select("id", "uid", "load_date"))
    write_table(registry, ctx.path("etl_jobs"))
    write_table(jobs.select("uid", E.job_envelope_json(F.col("uid"), F.col("load_date")).alias("envelope")),
                ctx.path("job_envelopes"))
    return jobs.select("uid", "id", "load_date")


# Which warehouse key each fan-out source is requested for.
FANOUT_PARENTS = {
    "matches": ("pro_matches", "match_id"),
    "pro_players_heroes": ("pro_players", "account_id"),
    "heroes_matchups": ("heroes_dict", "hero_id"),
}


def fanout_requests(sources: DataFrame, parents: DataFrame) -> DataFrame:
    """Requests for the sources: one per fixed url, one per (fan-out source, parent key).

    ``parents`` holds ``table_name`` (the fan-out source) and ``parent_id``.
    """
    fixed = sources.filter(~F.col("url").contains(R.ID_PLACEHOLDER)).select(
        "url", "priority", "table_name", F.lit(None).cast("bigint").alias("parent_id")
    )
    keys = parents.filter(F.col("parent_id").isNotNull()).distinct()
    fan = bounded_broadcast(sources.filter(F.col("url").contains(R.ID_PLACEHOLDER)).select("table_name", "priority", "url"))
    expanded = keys.join(fan, "table_name")
    return fixed.unionByName(
        expanded.select(
            F.replace(F.col("url"), F.lit(R.ID_PLACEHOLDER), F.col("parent_id").cast("string")).alias("url"),
            "priority", "table_name", "parent_id",
        )
    )


def warehouse_parents(store: DataFrame) -> DataFrame:
    """Parent keys for the fan-out sources, from the warehouse the store loads into."""
    matches = load_source(store, "pro_matches").select(F.lit("matches").alias("table_name"), F.col("match_id").alias("parent_id"))
    players = load_source(store, "pro_players").select(F.lit("pro_players_heroes").alias("table_name"), F.col("account_id").alias("parent_id"))
    heroes = load_heroes_dict_from(store).select(F.lit("heroes_matchups").alias("table_name"), F.col("hero_id").alias("parent_id"))
    return matches.unionByName(players).unionByName(heroes)


def build_fanout_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the source list into requests, fanning out over the warehouse's known keys."""
    ctx = job_context(spark, data_dir, "build_fanout_requests")
    return fanout_requests(ctx.tables.api_sources, warehouse_parents(ctx.tables.stored_packages))


def refetch_plan_from(sources: DataFrame, store: DataFrame, responses: DataFrame) -> DataFrame:
    """Fan-out requests that no successful response covers yet, with their failed fetches so far.

    A url counts as covered when some ok response of its source fetched it,
    in any job. Requests never tried have ``n_failed`` 0.
    """
    requests = fanout_requests(sources, warehouse_parents(store)).filter(F.col("parent_id").isNotNull())
    distinct = distinct_responses(responses)
    covered = distinct.filter(F.col("ok")).select("table_name", "url").distinct()
    failures = distinct.filter(~F.col("ok")).groupBy("table_name", "url").agg(
        F.count(F.lit(1)).alias("n_failed"), F.max("end_time").alias("last_failed_end")
    )
    missing = requests.join(covered, ["table_name", "url"], "left_anti").join(failures, ["table_name", "url"], "left")
    return missing.select(
        "table_name", "parent_id", "url", "priority",
        F.coalesce("n_failed", F.lit(0)).alias("n_failed"), "last_failed_end",
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill plan for the fan-out sources: requests for known parent keys without a successful response."""
    t = job_context(spark, data_dir, "refetch_plan").tables
    return refetch_plan_from(t.api_sources, t.stored_packages, t.api_responses)


def fetch_backlog_by_job_from(sources: DataFrame, store: DataFrame, responses: DataFrame) -> DataFrame:
    """Per job and fan-out source: parent keys known, requested, fetched ok, failed and still pending.

    Known keys are those of the warehouse the stored packages load into. A
    key counts as requested by a job when one of its responses names it, as
    ok when one of them succeeded, and as failed when none did; pending keys
    are known keys the job never requested. Counts come from per-job
    aggregates joined to one count per source, so no job is paired with
    every key.
    """
    fan = R.fanout_tables(sources)
    known = warehouse_parents(store).filter(F.col("parent_id").isNotNull()).distinct()
    n_known = known.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_known"))
    asked = (
        responses.join(fan, "table_name", "left_semi").filter(F.col("parent_id").isNotNull())
        .groupBy(job_key().alias("job_uid"), "table_name", "parent_id")
        .agg(F.max(F.col("ok").cast("int")).alias("ok"))
    )
    flagged = asked.join(known.withColumn("_known", F.lit(1)), ["table_name", "parent_id"], "left")
    per_job = flagged.groupBy("job_uid", "table_name").agg(
        F.count(F.lit(1)).alias("n_requested"),
        F.count(F.when(F.col("ok") == 1, 1)).alias("n_ok"),
        F.count(F.when(F.col("ok") == 0, 1)).alias("n_failed"),
        F.count(F.col("_known")).alias("n_requested_known"),
    )
    out = per_job.join(n_known, "table_name", "left").withColumn("n_known", F.coalesce("n_known", F.lit(0)))
    return out.select(
        "job_uid", "table_name", "n_known", "n_requested", "n_ok", "n_failed",
        (F.col("n_known") - F.col("n_requested_known")).alias("n_pending"),
    )


def fetch_backlog_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fan-out backfills each job left incomplete: keys requested, fetched, failed and pending."""
    t = job_context(spark, data_dir, "fetch_backlog_by_job").tables
    return fetch_backlog_by_job_from(t.api_sources, t.stored_packages, t.api_responses)
