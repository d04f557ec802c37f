"""Incremental loads by high-water mark, and the audit of what a refresh changed."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.operators.keys import upsert_by_key
from arenaflow.plans.common import job_context
from arenaflow.plans.loads import load_source
from arenaflow.plans.refresh import WAREHOUSE_TABLES, warehouse, written_initial_warehouse
from arenaflow.session import write_table
from arenaflow.specs import LOADS, WAREHOUSE_KEYS

def _stamp(ts: _dt.datetime) -> Column:
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def packages_since(store: DataFrame, mark: _dt.datetime) -> DataFrame:
    """Packages loaded at or after ``mark``: a plain filter that reaches the Parquet scan."""
    return store.filter(F.col("load_date") >= _stamp(mark))


def packages_before(store: DataFrame, mark: _dt.datetime) -> DataFrame:
    return store.filter(F.col("load_date").isNull() | (F.col("load_date") < _stamp(mark)))


def apply_increment(existing: DataFrame, store: DataFrame, source: str, mark: _dt.datetime) -> DataFrame:
    """Upsert the records of packages at or after ``mark`` over ``existing``.

    Those packages all come after the existing table's packages in load order,
    so per key the newest record replaces the stored row whole.
    """
    spec = LOADS[source]
    incoming = load_source(packages_since(store.filter(F.col("table_name") == source), mark), source)
    return upsert_by_key(existing.select(*spec.columns), incoming, list(spec.key)).select(*spec.columns)


def incremental_load(spark: SparkSession, data_dir: str, existing: DataFrame, mark: _dt.datetime,
                     source: str = "pro_matches", out_dir: str | None = None) -> DataFrame:
    """Apply the packages of ``source`` stored at or after the previous run's ``mark`` over ``existing``.

    Only those packages are read (the mark filter reaches the scan). The
    merged table is written to a new location, never over ``existing``, and
    the new high-water mark (the latest load date read, or ``mark`` when
    nothing newer was stored) is recorded next to it as one JSON line.
    """
    ctx = job_context(spark, data_dir, f"incremental_load_{source}", out_dir)
    store = ctx.tables.stored_packages
    table = write_table(apply_increment(existing, store, source, mark), ctx.path(LOADS[source].table))
    latest = packages_since(store.filter(F.col("table_name") == source), mark).agg(F.max("load_date")).first()[0]
    new_mark = (latest or mark).strftime("%Y-%m-%d %H:%M:%S")
    spark.createDataFrame([(json.dumps({"source": source, "high_water_mark": new_mark}),)], "value string").coalesce(
        1
    ).write.mode("overwrite").text(ctx.path("high_water_mark"))
    return table


def comparable(col: str, df: DataFrame) -> Column:
    """A column in a form where equal values compare equal: JSON text is compared parsed."""
    if col == "picks_bans":
        return F.to_json(J.parse(F.col(col)))
    return F.col(col)


def change_counts(before: DataFrame, after: DataFrame, key: list[str], name: str) -> DataFrame:
    values = [c for c in after.columns if c not in key]
    b = before.select(*key, F.struct(*[comparable(c, before).alias(c) for c in values]).alias("_b"))
    a = after.select(*key, F.struct(*[comparable(c, after).alias(c) for c in values]).alias("_a"))
    joined = b.join(a, key, "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col("_b")[c].eqNullSafe(F.col("_a")[c])
    status = (
        F.when(F.col("_b").isNull(), "inserted").when(F.col("_a").isNull(), "removed").when(same, "unchanged").otherwise("updated")
    )
    counted = joined.select(status.alias("s")).agg(
        *[F.count(F.when(F.col("s") == s, 1)).alias(s) for s in ("inserted", "removed", "updated", "unchanged")]
    )
    return counted.select(F.lit(name).alias("table_name"), "inserted", "removed", "updated", "unchanged")


def refresh_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse table: keys inserted, removed, updated and unchanged by the refresh."""
    ctx = job_context(spark, data_dir, "refresh_change_summary")
    before = written_initial_warehouse(ctx)
    after = warehouse(spark, data_dir)
    out = None
    for name in WAREHOUSE_TABLES:
        part = change_counts(before[name], after[name], list(WAREHOUSE_KEYS[name]), name)
        out = part if out is None else out.unionByName(part)
    return out
