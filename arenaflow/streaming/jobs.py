"""Streaming jobs.

Every job keeps a checkpoint, so a restart resumes where it stopped, and
writes each micro-batch idempotently (a replayed batch overwrites its own
output), so stopping and restarting does not change the final result. The
``(spark, data_dir)`` jobs run the stream until all available input is
consumed and return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.operators import envelopes as E
from arenaflow.operators.keys import latest_per_key, non_null_keys
from arenaflow.operators.mapping import typed_columns
from arenaflow.operators.packaging import build_packages
from arenaflow.operators.store import ordered_records
from arenaflow.plans.common import job_context
from arenaflow.plans.packaging import PACKAGE_COLUMNS
from arenaflow.session import checkpoint_dir, materialize, prepare
from arenaflow.sources.responses import RESPONSE_KEY, job_key
from arenaflow.sources.tables import SCHEMAS
from arenaflow.specs import LOADS
from arenaflow.streaming.sources import read_stream

WINDOW = "10 minutes"
# Width of the key ranges the streamed pro_matches_fact is bucketed by: a micro-batch rewrites only the
# buckets its keys fall in. Match ids grow over time, so fresh packages touch the newest ranges only.
FACT_BUCKET_WIDTH = 100_000_000


# Keyed state (the copies of every response ever seen) lives in RocksDB on local disk, not on the heap.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a state store already.

    Counting late rows exactly and copies once means remembering every
    response key without a watermark; that state grows with the input.
    """
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def run_available(query_builder, checkpoint: str):
    """Start a streaming write that processes all available input, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def route_envelopes(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Typed envelope rows to ``<out>/envelopes``; lines that are not JSON objects to ``<out>/rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        prepare(batch.sparkSession)
        parsed = E.parsed_lines(batch)
        good = parsed.filter(J.is_object(F.col("env"))).select("seq", *E.unpack(F.col("line"), F.col("env")))
        bad = parsed.filter(~J.is_object(F.col("env"))).select("seq", "line")
        good.write.mode("overwrite").parquet(f"{out}/envelopes/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")

    run_available(lines.writeStream.foreachBatch(handle), checkpoint)


def stream_route_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously turn captured stage lines into typed envelope rows, setting other lines aside."""
    ctx = job_context(spark, data_dir, "stream_route_envelopes", out_dir)
    route_envelopes(read_stream(spark, data_dir, "envelope_lines"), ctx.out_dir, ctx.path("checkpoint"))
    return spark.read.parquet(ctx.path("envelopes")).select(*E.ENVELOPE_COLUMNS)


def fetch_health(responses: DataFrame) -> DataFrame:
    """Streaming counts per source and ten-minute window of end_time.

    No watermark: a response counts in its window however late it arrives.
    Copies of a response are dropped with keyed state on (job_uid,
    start_time, url).
    """
    distinct = responses.dropDuplicates(RESPONSE_KEY)
    return distinct.groupBy("table_name", F.window("end_time", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_failed"),
        F.count(F.when(F.size("attempts") > 1, 1)).alias("n_retried"),
        F.sum(F.size("attempts")).cast("bigint").alias("n_attempts"),
    ).select("table_name", F.col("w.start").alias("window_start"), "n_responses", "n_failed", "n_retried", "n_attempts")


def job_progress(responses: DataFrame) -> DataFrame:
    """Streaming per-job progress: requests, successes, failures and time range."""
    distinct = responses.dropDuplicates(RESPONSE_KEY)
    return distinct.groupBy(job_key().alias("job_uid")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("ok"), 1)).alias("n_ok"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_failed"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


def write_complete(result: DataFrame, out: str, checkpoint: str) -> None:
    """Keep ``out`` equal to the current complete result of a streaming aggregation."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_available(result.writeStream.outputMode("complete").foreachBatch(handle), checkpoint)


def stream_fetch_health(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetch health per source in ten-minute windows of end time, late responses included."""
    ctx = job_context(spark, data_dir, "stream_fetch_health", out_dir)
    use_disk_state(spark)
    write_complete(fetch_health(read_stream(spark, data_dir, "api_responses")), ctx.path("fetch_health"), ctx.path("checkpoint"))
    return spark.read.parquet(ctx.path("fetch_health"))


def stream_job_progress(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-job fetch progress while responses stream in."""
    ctx = job_context(spark, data_dir, "stream_job_progress", out_dir)
    use_disk_state(spark)
    write_complete(job_progress(read_stream(spark, data_dir, "api_responses")), ctx.path("job_progress"), ctx.path("checkpoint"))
    return spark.read.parquet(ctx.path("job_progress"))


STORE_SCHEMA = (
    "table_name string, job_uid string, package_number bigint, job_id bigint, packages_total bigint, "
    "n_records bigint, package string, uid string"
)


def package_stream(responses: DataFrame, sources: DataFrame, jobs: DataFrame, out: str, checkpoint: str,
                   size: int = 500) -> None:
    """Keep ``<out>/package_store`` equal to packaging all responses seen so far.

    Each micro-batch is kept under ``<out>/seen``, partitioned by batch; the
    batches it touches are repackaged from all their responses seen so far and
    their partitions of the store (one per source and job) are replaced, so a
    late row rewrites its batch's packages and leaves the other batches alone.
    The touched batches join on the partition column, so the scan can skip the
    folders of all others. A batch that has lost its last record keeps one row
    without a package number; :func:`streamed_packages` leaves it out.
    """
    seen_path, store_path = f"{out}/seen", f"{out}/package_store"
    seen_schema = SCHEMAS["api_responses"] + ", batch string, micro_batch bigint"
    spark = responses.sparkSession
    spark.createDataFrame([], STORE_SCHEMA).write.mode("ignore").partitionBy("table_name", "job_uid").parquet(store_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepare(spark)
        name = F.concat(F.coalesce("table_name", F.lit("")), F.lit(" "), F.coalesce(job_key(), F.lit("")))
        keyed = batch.withColumn("batch", name).withColumn("micro_batch", F.lit(batch_id).cast("bigint"))
        keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "micro_batch").parquet(seen_path)
        seen = spark.read.schema(seen_schema).parquet(seen_path)
        touched = seen.filter(F.col("micro_batch") == batch_id).select("batch").distinct()
        affected = seen.join(touched, "batch", "left_semi").drop("batch", "micro_batch")
        packages = materialize(build_packages(affected, sources, jobs, size).select(*PACKAGE_COLUMNS))
        stored = spark.read.schema(STORE_SCHEMA).parquet(store_path).select("table_name", "job_uid").distinct()
        of_batch = ["table_name", "job_uid"]
        touched_batches = batch.select("table_name", job_key().alias("job_uid")).distinct()
        emptied = stored.join(touched_batches, of_batch, "left_semi").join(packages.select(*of_batch), of_batch, "left_anti")
        packages.unionByName(materialize(emptied), allowMissingColumns=True).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*of_batch).parquet(store_path)

    run_available(responses.writeStream.foreachBatch(handle), checkpoint)


def streamed_packages(spark: SparkSession, out: str) -> DataFrame:
    """The packages that :func:`package_stream` keeps under ``out``."""
    store = spark.read.schema(STORE_SCHEMA).parquet(f"{out}/package_store")
    return store.filter(F.col("package_number").isNotNull()).select(*PACKAGE_COLUMNS)


def stream_package_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Package fetched responses continuously as they arrive."""
    ctx = job_context(spark, data_dir, "stream_package_responses", out_dir)
    t = ctx.tables
    package_stream(read_stream(spark, data_dir, "api_responses"), t.api_sources, t.etl_jobs, ctx.out_dir, ctx.path("checkpoint"))
    return streamed_packages(spark, ctx.out_dir)


def upsert_stream(packages: DataFrame, out: str, checkpoint: str, fallback_checkpoint: str, source: str = "pro_matches") -> None:
    """Apply each micro-batch of stored packages to the warehouse table by key.

    The table keeps each row's load order; an incoming record replaces a row
    only when it comes later in load order, whatever the arrival order. The
    table is bucketed by ranges of its first key column (ids that grow over
    time), so a bucket holds a bounded key range and a micro-batch of recent
    packages rewrites only the newest buckets, after checkpointing the merged
    rows so the write never reads its own output.
    """
    spec = LOADS[source]
    key = list(spec.key)
    values = [c for c in spec.columns if c not in key]
    table = f"{out}/{spec.table}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepare(spark)
        checkpoint_dir(spark, fallback_checkpoint)
        recs = ordered_records(batch.filter(F.col("table_name") == source)).filter(J.is_object(F.col("rec")))
        typed = recs.select(*typed_columns(F.col("rec"), spec), "_order")
        keyed = typed.filter(non_null_keys(typed, key))
        incoming = latest_per_key(keyed, key, "_order", [*values, "_order"])
        incoming = incoming.withColumn("bucket", F.floor(F.col(key[0]) / F.lit(FACT_BUCKET_WIDTH)).cast("bigint"))
        # The first micro-batch may hold no package of this source: the table exists, empty, from the start.
        incoming.limit(0).write.mode("ignore").partitionBy("bucket").parquet(table)
        current = spark.read.schema(incoming.schema).parquet(table)
        touched = incoming.select("bucket").distinct()
        current = current.join(touched, "bucket", "left_semi").select(*incoming.columns)
        merged = latest_per_key(current.unionByName(incoming), [*key, "bucket"], "_order", [*values, "_order"])
        merged = merged.checkpoint()
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)

    run_available(packages.writeStream.foreachBatch(handle), checkpoint)


def stream_upsert_pro_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply stored match-summary packages to pro_matches_fact as they arrive."""
    ctx = job_context(spark, data_dir, "stream_upsert_pro_matches", out_dir)
    upsert_stream(read_stream(spark, data_dir, "stored_packages"), ctx.out_dir, ctx.path("checkpoint"), ctx.path("checkpoints"))
    spec = LOADS["pro_matches"]
    return spark.read.schema(spec.sql_schema()).parquet(ctx.path("pro_matches_fact")).select(*spec.columns)
