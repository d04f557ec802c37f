"""Packaging jobs: responses and extract envelopes into the package store."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.functions.ids import uuid_from
from arenaflow.operators import packaging as P
from arenaflow.operators.broadcast import bounded_broadcast
from arenaflow.operators.envelopes import data_records, parsed_lines
from arenaflow.operators.jobs import job_ids
from arenaflow.operators.records import explode_elements, rejected_responses
from arenaflow.operators.retention import expire_packages as expire
from arenaflow.operators.store import STORE_COLUMNS, stored_package_records as store_records, write_store
from arenaflow.plans.common import job_context
from arenaflow.session import materialize, write_table
from arenaflow.sources.responses import MOST_SHARED_KEYS, batches, job_key
from arenaflow.specs import DEFAULT_PACKAGE_SIZE, RETENTION_DAYS

PACKAGE_COLUMNS = ["job_uid", "table_name", "package_number", "job_id", "packages_total", "n_records", "package", "uid"]


def batch_of_response() -> Column:
    """A response's job and source as one value; missing ones are equal to each other, as parts of a struct."""
    return F.struct(job_key().alias("job_key"), F.col("table_name"))


def wall_clock_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def as_store_rows(packages: DataFrame, load_date: _dt.datetime) -> DataFrame:
    """New packages in the package store's shape, stamped with ``load_date``.

    Besides the store's columns they keep ``job_uid`` and ``batch_end_time``,
    which order packages added in one run among themselves.
    """
    stamp = F.lit(load_date.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return packages.select(
        "uid", "job_id", "package", stamp.alias("load_date"), "table_name", "package_number",
        "packages_total", stamp.cast("date").alias("load_day"), "job_uid", "batch_end_time",
    )


def batch_states(responses: DataFrame) -> DataFrame:
    """Each batch with a checksum of the fetches it holds, which changes when a response arrives; reads no bodies."""
    fetch = F.xxhash64("url", "start_time", "end_time", "ok")
    return responses.groupBy(batch_of_response().alias("batch")).agg(F.count(F.lit(1)).alias("n_rows"), F.bit_xor(fetch).alias("checksum"))


def package_log(packages: DataFrame) -> DataFrame:
    """Uid and content digest of packages: what a later run has to know of them, even after they were purged."""
    return packages.select("uid", F.sha2("package", 256).alias("digest"))


def replace_changed(store: DataFrame, rows: DataFrame, totals: DataFrame, log: DataFrame) -> DataFrame:
    """The store after adding ``rows``, the packages of rebuilt batches.

    A package in ``log`` with the same content is not added again, so it keeps
    its load date and does not return once purged. One with other content
    replaces its predecessor. ``totals`` (``job_uid, table_name, total``) gives
    the packages each rebuilt batch has now; stored ones beyond go.

    Which packages go is found by uid and digest alone, so that their texts are filtered where they are read.
    """
    built = materialize(package_log(rows))
    same = materialize(built.join(log, ["uid", "digest"], "left_semi").distinct())
    gone = materialize(store.select("uid").join(built.join(same, ["uid", "digest"], "left_anti"), "uid", "left_semi").distinct())
    fresh = rows.withColumn("digest", F.sha2("package", 256)).join(
        bounded_broadcast(same, MOST_SHARED_KEYS), ["uid", "digest"], "left_anti").drop("digest")
    kept = store.join(bounded_broadcast(gone, MOST_SHARED_KEYS), "uid", "left_anti")
    if "job_uid" in store.columns:
        total = F.col("total")
        kept = kept.join(totals, ["job_uid", "table_name"], "left").filter(total.isNull() | (F.col("package_number") < total))
        kept = kept.withColumn("packages_total", F.coalesce(total, "packages_total")).select(*store.columns)
    return kept.unionByName(fresh, allowMissingColumns=True)


def append_new(store: DataFrame, rows: DataFrame) -> DataFrame:
    """The store plus the rows whose uid it does not hold yet, so a rerun stores nothing twice."""
    fresh = rows.join(store.select("uid"), "uid", "left_anti")
    return store.unionByName(fresh, allowMissingColumns=True)


def update_store(
    responses: DataFrame, sources: DataFrame, jobs: DataFrame, store: DataFrame, out: str, size: int, now: _dt.datetime,
    days: int = RETENTION_DAYS, previous: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Package what is new in ``responses``; returns the packages built and the package store, both written.

    ``previous`` is the output folder of an earlier run over the same, by now
    longer, table of responses. Its package store then takes the place of
    ``store``, and only batches that have received responses since are built
    again. Without it all batches are built.

    Writes ``<out>/rejects`` (of the batches built), ``packages``, ``package_store``,
    and for the next run ``package_log`` and ``batch_states``.
    """
    spark = responses.sparkSession
    states = write_table(batch_states(responses), f"{out}/batch_states")
    if previous:
        store = spark.read.parquet(f"{previous}/package_store")
        known = spark.read.parquet(f"{previous}/batch_states")
        changed = states.join(known, states.columns, "left_anti").select("batch")
        responses = responses.withColumn("batch", batch_of_response()).join(changed, "batch", "left_semi").drop("batch")
    write_table(rejected_responses(responses), f"{out}/rejects")
    packages = write_table(P.build_packages(responses, sources, jobs, size), f"{out}/packages")
    log = spark.read.parquet(f"{previous}/package_log") if previous else package_log(store)
    built = packages.groupBy("job_uid", "table_name").agg(F.max("packages_total").alias("total"))
    totals = batches(responses).select(F.col("job_key").alias("job_uid"), "table_name").join(
        built, ["job_uid", "table_name"], "left").fillna(0, "total")
    stored = expire(replace_changed(store, as_store_rows(packages, now), totals, log), now.date(), days)
    stored = write_store(stored, f"{out}/package_store")
    write_table(log.join(packages.select("uid"), "uid", "left_anti").unionByName(package_log(packages)), f"{out}/package_log")
    return packages, stored


def package_responses_into(
    responses: DataFrame, sources: DataFrame, jobs: DataFrame, store: DataFrame, out: str,
    size: int = DEFAULT_PACKAGE_SIZE, now: _dt.datetime | None = None, days: int = RETENTION_DAYS,
    previous: str | None = None,
) -> DataFrame:
    """Package responses, store the new packages, purge expired ones and write rejects and envelopes.

    Writes what :func:`update_store` does and ``<out>/package_envelopes``; returns the packages built in this run.
    """
    packages, stored = update_store(responses, sources, jobs, store, out, size, now or wall_clock_now(), days, previous)
    write_table(P.package_envelopes(stored.join(packages.select("uid"), "uid", "left_semi")), f"{out}/package_envelopes")
    return packages.select(*PACKAGE_COLUMNS)


def package_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = DEFAULT_PACKAGE_SIZE,
                      now: _dt.datetime | None = None, previous: str | None = None) -> DataFrame:
    """Cut the records of fetched responses into ordered packages of ``size`` per batch and store them.

    With ``previous``, the output folder of the last run, only batches with new responses are packaged.
    """
    ctx = job_context(spark, data_dir, "package_responses", out_dir)
    t = ctx.tables
    return package_responses_into(t.api_responses, t.api_sources, t.etl_jobs, t.stored_packages, ctx.out_dir, size, now, previous=previous)


def resume_packaging_into(
    responses: DataFrame, sources: DataFrame, jobs: DataFrame, partial_store: DataFrame, out: str,
    size: int = DEFAULT_PACKAGE_SIZE,
) -> DataFrame:
    """Complete a package store left by a stopped packaging run.

    Package uids are derived from (job, source, package number), so packages
    the stopped run already wrote are recognised and only the missing ones are
    written. The completed store is the progress a later restart resumes from.
    """
    packages = P.build_packages(responses, sources, jobs, size).select(*PACKAGE_COLUMNS)
    have = partial_store.select("uid")
    missing = packages.join(have, "uid", "left_anti")
    complete = partial_store.select(*PACKAGE_COLUMNS).unionByName(missing)
    return write_table(complete, f"{out}/package_store")


def count_packages(spark: SparkSession, data_dir: str, size: int = DEFAULT_PACKAGE_SIZE) -> DataFrame:
    """Records and packages needed per batch, batches without records included."""
    ctx = job_context(spark, data_dir, "count_packages")
    return P.count_packages(ctx.tables.api_responses, size)


def split_packages(spark: SparkSession, data_dir: str, size: int = 7) -> DataFrame:
    """Package number and slot of every record of every batch."""
    ctx = job_context(spark, data_dir, "split_packages")
    return P.split_packages(ctx.tables.api_responses, size)


def collect_package_envelopes(spark: SparkSession, data_dir: str, size: int = DEFAULT_PACKAGE_SIZE) -> DataFrame:
    """Each batch's package envelopes as one JSON array, ``[]`` for a batch without records."""
    ctx = job_context(spark, data_dir, "collect_package_envelopes")
    t = ctx.tables
    return P.collect_package_envelopes(t.api_responses, t.api_sources, t.etl_jobs, size)


def package_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The package-stage envelope of every stored package."""
    ctx = job_context(spark, data_dir, "package_envelope")
    return P.package_envelopes(ctx.tables.stored_packages)


def stored_package_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored packages unpacked into records, with their rank in load order."""
    ctx = job_context(spark, data_dir, "stored_package_records")
    return store_records(ctx.tables.stored_packages)


def expire_packages(spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2026, 9, 1),
                    days: int = RETENTION_DAYS, out_dir: str | None = None) -> DataFrame:
    """Apply the retention to the package store and write the kept rows as the new store."""
    ctx = job_context(spark, data_dir, "expire_packages", out_dir)
    kept = expire(ctx.tables.stored_packages, as_of, days).select(*STORE_COLUMNS)
    return write_store(kept, ctx.path("package_store"))


def reject_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetched responses packaging cannot use, with the reason; written to their own table."""
    ctx = job_context(spark, data_dir, "reject_quarantine", out_dir)
    return write_table(rejected_responses(ctx.tables.api_responses), ctx.path("rejects"))


def extract_line_packages(lines: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Packages of extract-stage envelope lines, and the lines rejected, with the reason.

    Identical lines count once, at their lowest seq. The package size is
    ``meta.data_package_size`` (a JSON integer or a string holding one, at
    least 1); ``data`` as an array gives its elements, as an object one record.
    """
    first = lines.groupBy("line").agg(F.min("seq").alias("seq"))
    env = F.col("env")
    meta = J.field(env, "meta")
    shaped = parsed_lines(first).select(
        "seq", "line", J.is_object(env).alias("is_object"), J.to_string(J.field(env, "stage")).alias("stage"),
        J.to_bigint(J.field(meta, "data_package_size")).alias("size"),
        J.to_string(J.field(meta, "table_name")).alias("table_name"),
        J.to_string(J.field(meta, "job_uid")).alias("job_uid"),
        data_records(F.col("line"), env).alias("elements"),
    )
    reason = (
        F.when(~F.col("is_object"), "json").when(~F.col("stage").eqNullSafe(F.lit("extract")), "stage")
        .when(F.col("elements").isNull(), "data").when(~F.coalesce(F.col("size") >= 1, F.lit(False)), "package size")
    )
    shaped = shaped.withColumn("reason", reason)
    rejects = shaped.filter(F.col("reason").isNotNull()).select("seq", "line", "reason")
    usable = shaped.filter(F.col("reason").isNull()).withColumn("line_digest", F.sha2("line", 256))
    recs = explode_elements(
        usable.withColumn("n", F.size("elements").cast("bigint")), F.col("elements"),
        ["seq", "line_digest", "size", "table_name", "job_uid", "n"],
    )
    grouped = recs.groupBy(
        "seq", "line_digest", "table_name", "job_uid", "size", "n", F.floor(F.col("position") / F.col("size")).cast("bigint").alias("package_number")
    ).agg(F.sort_array(F.collect_list(F.struct("position", F.to_json("rec").alias("text")))).alias("items"))
    ids = job_ids(jobs)
    packages = grouped.join(ids, F.lower(F.trim(grouped["job_uid"])) == ids["job_key"], "left").select(
        "seq", "line_digest", "package_number", "table_name", "job_id",
        F.expr("(n - 1) div size + 1").alias("packages_total"),
        F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["text"]), ","), F.lit("]")).alias("package"),
    )
    return packages, rejects


def package_extract_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              now: _dt.datetime | None = None, days: int = RETENTION_DAYS) -> DataFrame:
    """The packaging entry point for captured extract envelopes.

    Writes the rejected lines, adds the packages to the package store with
    their job id and load date, purges expired packages, and writes each
    batch's package envelopes in package order.
    """
    ctx = job_context(spark, data_dir, "package_extract_envelopes", out_dir)
    now = now or wall_clock_now()
    packages, rejects = extract_line_packages(ctx.tables.envelope_lines, ctx.tables.etl_jobs)
    write_table(rejects, ctx.path("rejects"))
    packages = write_table(packages, ctx.path("packages"))
    new_rows = packages.select(
        # By the line itself: another capture may number other lines alike.
        uuid_from(F.lit("line-package"), F.col("line_digest"), F.col("package_number")).alias("uid"),
        "job_id", "package", "table_name", "package_number", "packages_total",
    )
    stamp = F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    new_rows = new_rows.withColumn("load_date", stamp).withColumn("load_day", stamp.cast("date"))
    store = expire(append_new(ctx.tables.stored_packages, new_rows.select(*STORE_COLUMNS)), now.date(), days)
    write_store(store, ctx.path("package_store"))
    envelopes = (
        packages.groupBy("seq")
        .agg(F.sort_array(F.collect_list(F.struct(
            "package_number",
            P.package_envelope_json(F.col("package"), F.col("table_name"), F.col("package_number"), F.col("packages_total")).alias("text"))))
            .alias("items"))
        .select("seq", F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["text"]), ","), F.lit("]")).alias("envelopes"))
    )
    write_table(envelopes, ctx.path("package_envelopes"))
    return packages.drop("line_digest")
