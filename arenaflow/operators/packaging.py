"""Cut the records of each batch into ordered fixed-size packages.

A batch is the responses of one job (uid compared ignoring case) for one
source. Within a batch only the latest ok response per url counts. Records
are numbered from 0 by (parent_id NULLs first, url, position); package ``p``
holds numbers ``p*size`` to ``p*size + size - 1``.

A package is a data value, not a Spark partition: the records of a batch
are numbered with a distributed running sum and then grouped by
(batch, package number), so every group holds at most ``size`` records no
matter how large the batch is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.functions.ids import uuid_from
from arenaflow.functions.logs import PACKAGE_MESSAGE
from arenaflow.functions.time import ntz_text
from arenaflow.operators.jobs import job_ids
from arenaflow.operators.ordering import exclusive_running_sum
from arenaflow.operators.records import ID_FIELD, fanout_tables, record_count_text
from arenaflow.session import materialize
from arenaflow.sources.responses import batches, latest_ok_per_url

BATCH = ["job_key", "table_name"]
#: What all packages of a batch share.
OF_BATCH = ["job_id", "data_length", "batch_end_time"]


def check_size(size) -> int:
    """A package size must be a positive integer."""
    if isinstance(size, bool) or not isinstance(size, int) or size < 1:
        raise ValueError(f"package size must be a positive integer, got {size!r}")
    return size


def packages_needed(n: Column, size: int) -> Column:
    """ceil(n / size) with integer arithmetic; 0 records need 0 packages."""
    return ((n + F.lit(size - 1)) / F.lit(size)).cast("bigint")


def response_counts(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """The responses that count, each with its record count ``n`` (and its body with ``keep_body``)."""
    winners = latest_ok_per_url(responses).withColumn("n", record_count_text(F.col("body")))
    return winners if keep_body else winners.drop("body")


def first_ordinals(counts: DataFrame) -> DataFrame:
    """The responses that count, without bodies, each with the ``offset`` its first record has in the batch."""
    return exclusive_running_sum(counts.select(*BATCH, "url", "parent_id", "n"), BATCH, ["parent_id", "url"], "n", "offset")


def batch_sizes(responses: DataFrame, counted: DataFrame) -> DataFrame:
    """Records per batch for every batch with at least one response row (0 when none count).

    ``counted`` is :func:`response_counts`.
    """
    per_batch = counted.groupBy(*BATCH).agg(F.sum("n").alias("data_length"))
    return (
        batches(responses)
        .join(per_batch, BATCH, "left")
        .select(*BATCH, "batch_end_time", F.coalesce("data_length", F.lit(0)).cast("bigint").alias("data_length"))
    )


def count_packages(responses: DataFrame, size: int) -> DataFrame:
    size = check_size(size)
    return batch_sizes(responses, response_counts(responses)).select(
        F.col("job_key").alias("job_uid"),
        "table_name",
        "data_length",
        packages_needed(F.col("data_length"), size).alias("packages_total"),
    )


def split_packages(responses: DataFrame, size: int) -> DataFrame:
    """Each record's package number and slot for package size ``size``.

    Records are numbered from the count of each response, so bodies are read once and not carried along.
    """
    size = check_size(size)
    firsts = first_ordinals(materialize(response_counts(responses))).filter((F.col("n") > 0) & F.col("url").isNotNull())
    recs = firsts.select(*BATCH, "url", "offset", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("position"))
    recs = recs.withColumn("ordinal", F.col("offset") + F.col("position"))
    return recs.select(
        F.col("job_key").alias("job_uid"),
        "table_name",
        "ordinal",
        "url",
        "position",
        F.floor(F.col("ordinal") / size).cast("bigint").alias("package_number"),
        (F.col("ordinal") % size).alias("slot"),
    )


def package_uid(job: Column, table_name: Column, package_number: Column) -> Column:
    """Deterministic package uid, so a rerun recognises packages it already stored."""
    return uuid_from(F.lit("package"), job, table_name, package_number)


def record_texts() -> Column:
    """JSON texts of the records of ``body``, those of fan-out sources with the request id as a field."""
    def text(rec: Column) -> Column:
        return F.when(F.col("_fanout"), J.with_field(rec, ID_FIELD, F.col("parent_id"))).otherwise(F.to_json(rec))

    return F.transform(J.records(F.col("body")), text)


def package_pieces(texts: Column, offset: Column, size: int) -> Column:
    """What a response gives to each package: ``package_number, ordinal`` (of its first record), ``n`` and the records' joined ``text``.

    A row for each piece, not for each record, repeats the batch's columns less often on the way to the package.
    """
    def pieces(records: Column) -> Column:
        n = F.size(records)

        def piece(number: Column) -> Column:
            first = F.greatest(number * size, offset)
            count = F.least((number + 1) * size, offset + n) - first
            own = F.slice(records, (first - offset + 1).cast("int"), count.cast("int"))
            return F.struct(number.alias("package_number"), first.alias("ordinal"), count.alias("n"), F.nullif(F.array_join(own, ","), F.lit("")).alias("text"))

        numbers = F.sequence(F.floor(offset / size).cast("bigint"), F.floor((offset + n - 1) / size).cast("bigint"))
        return F.when(n > 0, F.transform(numbers, piece))

    # As the element of an array the texts are made once, however many pieces use them.
    return F.flatten(F.transform(F.array(texts), pieces))


def build_packages(responses: DataFrame, sources: DataFrame, jobs: DataFrame, size: int) -> DataFrame:
    """One row per package of the responses' batches.

    Columns: job_uid (lower-cased), table_name, package_number, job_id,
    packages_total, n_records, package (JSON array text), uid, and
    batch_end_time (latest end_time of the batch, used to order new packages).
    Records of fan-out sources carry the request id as field ``<id>``.
    """
    size = check_size(size)
    counted = materialize(response_counts(responses, keep_body=True))
    # What is known of a batch meets the responses before their bodies do, so packages need no further join.
    batch = batch_sizes(responses, counted).join(job_ids(jobs), "job_key", "left")
    known = first_ordinals(counted).filter(F.col("n") > 0).join(batch, BATCH).select(*BATCH, "url", "offset", *OF_BATCH)
    # Hashing the narrow side spares sorting the bodies.
    placed = counted.filter(F.col("n") > 0).join(known.hint("shuffle_hash"), [*BATCH, "url"])
    fan = fanout_tables(sources).withColumn("_fanout", F.lit(True))
    placed = placed.join(fan, "table_name", "left")
    pieces = placed.select(*BATCH, *OF_BATCH, F.explode(package_pieces(record_texts(), F.col("offset"), size)).alias("piece"))
    grouped = pieces.groupBy(*BATCH, *OF_BATCH, F.col("piece.package_number").alias("package_number")).agg(
        F.sum("piece.n").alias("n_records"), F.sort_array(F.collect_list(F.struct("piece.ordinal", "piece.text"))).alias("items"))
    packages = grouped.select(
        *BATCH, *OF_BATCH,
        "package_number",
        "n_records",
        F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["text"]), ","), F.lit("]")).alias(
            "package"
        ),
    )
    return packages.select(
        F.col("job_key").alias("job_uid"),
        "table_name",
        "package_number",
        "job_id",
        packages_needed(F.col("data_length"), size).alias("packages_total"),
        "n_records",
        "package",
        package_uid(F.col("job_key"), F.col("table_name"), F.col("package_number")).alias("uid"),
        "batch_end_time",
    )


def package_envelope_json(
    package: Column, table_name: Column, package_number: Column, packages_total: Column,
    uid: Column | None = None, load_date: Column | None = None,
) -> Column:
    """JSON text of the package-stage envelope. Earlier logs, the job uid and the size are not carried over.

    The package's own text becomes the envelope's data, so a package may be of any size.
    """
    meta = [table_name.alias("table_name")]
    if uid is not None:
        meta.append(uid.alias("package_uid"))
    meta += [package_number.alias("package_number"), packages_total.alias("packages_total")]
    fields = [F.lit("package").alias("stage")]
    if load_date is not None:
        fields += [ntz_text(load_date).alias("start_time"), ntz_text(load_date).alias("end_time")]
    rest = F.struct(F.lit(PACKAGE_MESSAGE).alias("logs"), F.struct(*meta).alias("meta"))
    return J.object_text(F.struct(*fields), "data", J.normal_text(package), rest)


def package_envelopes(store: DataFrame) -> DataFrame:
    """The package-stage envelope of each stored package."""
    env = package_envelope_json(
        F.col("package"), F.col("table_name"), F.col("package_number"), F.col("packages_total"),
        uid=F.col("uid"), load_date=F.col("load_date"),
    )
    return store.select("uid", env.alias("envelope"))


def collect_package_envelopes(responses: DataFrame, sources: DataFrame, jobs: DataFrame, size: int) -> DataFrame:
    """Each batch's package envelopes as one JSON array in package order; ``[]`` for an empty batch.

    This is an export view: one output value holds a whole batch, so the
    pipeline itself keeps one row per package.
    """
    packages = build_packages(responses, sources, jobs, size)
    env = package_envelope_json(
        F.col("package"), F.col("table_name"), F.col("package_number"), F.col("packages_total")
    )
    per_batch = (
        packages.select(
            F.col("job_uid").alias("job_key"), "table_name",
            F.struct("package_number", env.alias("text")).alias("item"),
        )
        .groupBy(*BATCH)
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    all_batches = batches(responses).select(*BATCH)
    return all_batches.join(per_batch, BATCH, "left").select(
        F.col("job_key").alias("job_uid"),
        "table_name",
        F.concat(
            F.lit("["),
            F.coalesce(F.array_join(F.transform("items", lambda x: x["text"]), ","), F.lit("")),
            F.lit("]"),
        ).alias("envelopes"),
    )
