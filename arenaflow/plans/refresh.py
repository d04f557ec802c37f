"""The whole load: package new responses, purge expired packages, load all warehouse tables."""

from __future__ import annotations

import datetime as _dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.operators.keys import merge_partial_columns
from arenaflow.operators.mapping import failing_sources, validate_field_mappings_from
from arenaflow.operators.store import STORE_COLUMNS, unread_packages, with_package_rank
from arenaflow.plans.common import JobContext, job_context
from arenaflow.plans.loads import load_heroes_dict_from, load_source
from arenaflow.plans.packaging import update_store
from arenaflow.session import write_table
from arenaflow.specs import (
    DEFAULT_PACKAGE_SIZE, HEROES_DICT_COLUMNS, LOADS, RETENTION_DAYS, WAREHOUSE_KEYS, MappingError, SourceLoad,
    specs_from_mappings,
)

REFRESH_NOW = _dt.datetime(2026, 9, 1)
WAREHOUSE_TABLES = list(WAREHOUSE_KEYS)


def refreshed_store(ctx: JobContext, now: _dt.datetime, size: int, days: int, previous: str | None = None) -> DataFrame:
    """The package store with the new packages and without expired ones; unreadable packages are listed beside it."""
    t = ctx.tables
    old = t.stored_packages.select(*STORE_COLUMNS)
    _, store = update_store(t.api_responses, t.api_sources, t.etl_jobs, old, ctx.out_dir, size, now, days, previous)
    write_table(unread_packages(store), ctx.path("unread_packages"))
    return store


def load_in_priority_order(ctx: JobContext, store: DataFrame, specs: dict[str, SourceLoad] | None = None) -> dict[str, DataFrame]:
    """Load every source in api_sources priority order; returns the written warehouse tables.

    Each table starts empty and takes its source's rows by key; heroes_dict is
    fed by two sources, each replacing only the columns it owns. ``specs``
    (by default the library's) say which record field feeds each column.
    """
    specs = specs or LOADS
    order = [r["table_name"] for r in ctx.tables.api_sources.select("priority", "table_name").orderBy("priority").collect()]
    written: dict[str, DataFrame] = {}
    hero_feeds = [s for s in order if s in specs and specs[s].table == "heroes_dict"]
    heroes_stage = None
    ranked = with_package_rank(store)
    for source in order:
        if source not in specs:
            continue
        spec = specs[source]
        rows = load_source(ranked, source, spec=spec)
        if spec.table == "heroes_dict":
            owned = [c for c in spec.columns if c != "hero_id"]
            base = heroes_stage if heroes_stage is not None else ctx.spark.createDataFrame(
                [], "hero_id bigint, primary_attr string, localized_name string, pro_ban bigint, pro_win bigint, pro_pick bigint"
            )
            merged = merge_partial_columns(base, rows, ["hero_id"], owned, HEROES_DICT_COLUMNS)
            # Each feed's merge is written before the next reads it; the last one is the table.
            last = source == hero_feeds[-1]
            path = ctx.path("warehouse/heroes_dict" if last else f"stage/heroes_dict_after_{source}")
            heroes_stage = written["heroes_dict"] = write_table(merged, path)
        else:
            written[spec.table] = write_table(rows, ctx.path(f"warehouse/{spec.table}"))
    return written


def check_mappings(ctx: JobContext) -> dict[str, SourceLoad]:
    """Stop before loading when a source's mapping fails validation; return the load specs it gives."""
    report = validate_field_mappings_from(ctx.tables.field_mappings, ctx.tables.api_sources)
    bad = failing_sources(report)
    if bad:
        raise MappingError(f"field mappings fail validation for sources: {sorted(bad)}")
    cols = ["table_name_source", "source_field", "target_field", "table_name_dwh", "transformation"]
    rows = ctx.tables.field_mappings.filter(F.col("table_name_source").isin(*LOADS)).select(*cols).distinct().collect()
    return specs_from_mappings([r.asDict() for r in rows])


def refresh_into(ctx: JobContext, now: _dt.datetime = REFRESH_NOW, size: int = DEFAULT_PACKAGE_SIZE,
                 days: int = RETENTION_DAYS, previous: str | None = None) -> dict[str, DataFrame]:
    """Validate the mapping, package, purge and load; returns the written warehouse tables."""
    specs = check_mappings(ctx)
    return load_in_priority_order(ctx, refreshed_store(ctx, now, size, days, previous), specs)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    frames = [tables[name].select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
              for name in WAREHOUSE_TABLES if name in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refresh_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      now: _dt.datetime = REFRESH_NOW, previous: str | None = None) -> DataFrame:
    """Run the whole load and return the row count of each warehouse table.

    ``previous`` names the output folder of the last refresh, to continue from
    its package store and package only what has been fetched since.
    """
    ctx = job_context(spark, data_dir, "refresh_warehouse", out_dir)
    tables = refresh_into(ctx, now, previous=previous)
    if now == REFRESH_NOW:
        with _LOCK:
            _WAREHOUSES[spark.sparkContext.applicationId, data_dir] = ctx.out_dir
    return table_counts(tables)


_WAREHOUSES: dict[tuple[str, str], str] = {}
_LOCK = threading.Lock()


def warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The warehouse tables as the refresh leaves them for ``data_dir``.

    The refresh runs once per session and data folder; later readers read
    the written tables.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    with _LOCK:
        out = _WAREHOUSES.get(key)
        if out is None:
            ctx = job_context(spark, data_dir, "warehouse")
            refresh_into(ctx)
            out = _WAREHOUSES[key] = ctx.out_dir
    return {name: spark.read.parquet(f"{out}/warehouse/{name}") for name in WAREHOUSE_TABLES}


def written_initial_warehouse(ctx: JobContext) -> dict[str, DataFrame]:
    """:func:`initial_warehouse` of the job's stored packages, each table written once under the job's folder.

    Reports that use a table several times (with different columns) then read
    it instead of parsing its packages again for every use.
    """
    tables = initial_warehouse(with_package_rank(ctx.tables.stored_packages))
    return {name: write_table(df, ctx.path(f"initial_warehouse/{name}")) for name, df in tables.items()}


def initial_warehouse(store: DataFrame) -> dict[str, DataFrame]:
    """Each warehouse table as its load job builds it from the given store alone."""
    tables = {LOADS[s].table: load_source(store, s) for s in LOADS if LOADS[s].table != "heroes_dict"}
    tables["heroes_dict"] = load_heroes_dict_from(store)
    return tables
