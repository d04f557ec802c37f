"""A warehouse that is kept up to date run by run, each run reading and writing only what is new.

Everything lies under one folder. A run writes its packages, the keys of the
responses in them, its rejects and the changed parts of the warehouse tables to
a folder of its own, and then adds one row to the table ``runs``. Readers
follow that table, so a run that was stopped leaves nothing behind that counts,
and no file is ever changed or removed:

* The package store is the packages of all runs since the retention's cutoff. Folders of earlier runs
  are no longer read, and may be deleted by whoever looks after the storage.
* A warehouse table is cut into buckets by ranges of its first key column. A run writes the buckets its
  records fall in anew; the latest version of each bucket is the table. Rows outlive their packages.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.ids import uuid_from
from arenaflow.operators import packaging as P
from arenaflow.operators.keys import merge_partial_columns, non_null_keys, upsert_by_key
from arenaflow.operators.records import rejected_responses
from arenaflow.operators.retention import retention_cutoff
from arenaflow.operators.store import STORE_COLUMNS
from arenaflow.plans.increments import change_counts
from arenaflow.plans.loads import latest_rows, typed_source_records
from arenaflow.session import materialize, new_run_dir, prepare, write_table
from arenaflow.sources.responses import RESPONSE_KEY
from arenaflow.specs import DEFAULT_PACKAGE_SIZE, HEROES_DICT_COLUMNS, LOADS, RETENTION_DAYS, WAREHOUSE_KEYS, SourceLoad

RUNS = (
    "run int, load_date timestamp_ntz, cutoff timestamp_ntz, folder string, "
    "tables array<struct<name:string,folder:string,buckets:array<bigint>,inserted:bigint,updated:bigint,n_rows:bigint>>"
)
PACKAGES = (
    "run int, job_uid string, table_name string, package_number bigint, job_id bigint, packages_total bigint, n_records bigint, "
    "package string, load_date timestamp_ntz, uid string, batch_end_time timestamp_ntz"
)
#: The run that stands for what was there before the first one.
BEFORE = -1
#: Width of the key ranges that warehouse tables are cut into. Match ids grow, so new matches touch the last ranges.
BUCKET_WIDTH = 100_000_000
# Packages from before the first run that have no load date never expire.
_UNDATED = _dt.datetime(9999, 1, 1)


def _schema(name: str) -> str:
    if name == "heroes_dict":
        return "hero_id bigint, primary_attr string, localized_name string, pro_ban bigint, pro_win bigint, pro_pick bigint"
    return next(spec.sql_schema() for spec in LOADS.values() if spec.table == name)


def _bucket(name: str) -> Column:
    return F.floor(F.col(WAREHOUSE_KEYS[name][0]) / F.lit(BUCKET_WIDTH)).cast("bigint")


@dataclass
class StandingWarehouse:
    """The package store and warehouse tables under ``folder``, as their last complete run left them."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        prepare(self.spark)
        self.spark.createDataFrame([], RUNS).write.mode("ignore").parquet(f"{self.folder}/runs")
        self._load_runs()

    def _load_runs(self) -> None:
        """Read the complete runs, one small row each."""
        self.runs: list[Row] = self.spark.read.schema(RUNS).parquet(f"{self.folder}/runs").orderBy("run").collect()

    def _read(self, schema: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def packages(self) -> DataFrame:
        """The package store: what runs have added, without expired packages."""
        runs = self.runs
        cutoff = max((r.cutoff for r in runs), default=_dt.datetime.min)
        live = self._read(PACKAGES, [f"{r.folder}/packages" for r in runs if r.load_date >= cutoff])
        keep = F.col("load_date").isNull() | (F.col("load_date") >= F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz"))
        return live.filter(keep) if runs else live

    def packaged(self) -> DataFrame:
        """Keys of all responses that were ever packaged or rejected."""
        kinds = "job_uid string, start_time timestamp_ntz, url string"
        return self._read(kinds, [f"{r.folder}/packaged" for r in self.runs if r.run != BEFORE])

    def table(self, name: str, buckets: set[int] | None = None) -> DataFrame:
        """A warehouse table, or only some of its buckets."""
        latest = {b: part.folder for r in self.runs for part in r.tables if part.name == name for b in part.buckets}
        wanted = [f"{folder}/bucket={b}" for b, folder in latest.items() if buckets is None or b in buckets]
        return self._read(_schema(name), wanted)

    def start(self, packages: DataFrame, tables: dict[str, DataFrame]) -> None:
        """Take over a package store and warehouse tables from elsewhere, before the first run."""
        if self.runs:
            raise ValueError("the warehouse has been started already")
        folder = new_run_dir(self.spark, "before", self.folder)
        rows = packages.select(
            F.lit(BEFORE).alias("run"), F.lit(None).cast("string").alias("job_uid"), "table_name", "package_number", "job_id", "packages_total",
            F.lit(None).cast("bigint").alias("n_records"), "package", "load_date", "uid", F.lit(None).cast("timestamp_ntz").alias("batch_end_time"),
        )
        rows.write.parquet(f"{folder}/packages")
        parts = [self._write(name, rows, f"{folder}/{name}") for name, rows in tables.items()]
        counted = [(*part, 0, 0, self._read(_schema(part[0]), [f"{part[1]}/bucket={b}" for b in part[2]]).count()) for part in parts]
        self._finish(BEFORE, _UNDATED, _dt.datetime(1, 1, 1), folder, counted)

    def _write(self, name: str, rows: DataFrame, folder: str) -> tuple[str, str, list[int]]:
        rows.withColumn("bucket", _bucket(name)).write.partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema(f"{_schema(name)}, bucket bigint").parquet(folder)
        return name, folder, sorted(r.bucket for r in written.select("bucket").distinct().collect())

    def _finish(self, run: int, now: _dt.datetime, cutoff: _dt.datetime, folder: str, tables: list[tuple]) -> None:
        self.spark.createDataFrame([(run, now, cutoff, folder, tables)], RUNS).coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")
        self._load_runs()

    def add(self, responses: DataFrame, sources: DataFrame, jobs: DataFrame, now: _dt.datetime, size: int = DEFAULT_PACKAGE_SIZE,
            days: int = RETENTION_DAYS, specs: dict[str, SourceLoad] | None = None) -> int | None:
        """Package the responses that no earlier run has seen, and expire old packages; returns the run's number.

        With ``specs``, the loads of the sources, the new records are also applied to the warehouse tables.
        ``responses`` may hold all that were ever fetched. They are told apart by their keys, so the bodies of earlier
        ones are not read again while the new keys are few. Without new responses nothing is written, unless packages
        expire.
        """
        self._load_runs()
        runs = self.runs
        number = max((r.run for r in runs), default=BEFORE) + 1
        cutoff = max([retention_cutoff(now.date(), days), *(r.cutoff for r in runs)])
        keys = responses.select(*RESPONSE_KEY).distinct().join(self.packaged(), RESPONSE_KEY, "left_anti")
        keys = materialize(keys)
        if keys.isEmpty() and all(cutoff == r.cutoff for r in runs[-1:]):
            return None
        folder = new_run_dir(self.spark, f"run-{number}", self.folder)
        keys = write_table(keys, f"{folder}/packaged")
        new = responses.join(keys, RESPONSE_KEY, "left_semi")
        write_table(rejected_responses(new), f"{folder}/rejects")
        built = P.build_packages(new, sources, jobs, size).withColumns({
            "run": F.lit(number), "load_date": F.lit(now.isoformat(" ")).cast("timestamp_ntz"), "uid": uuid_from(F.col("uid"), F.lit(number)),
        })
        packages = write_table(built.select(*self.spark.createDataFrame([], PACKAGES).columns), f"{folder}/packages")
        changes = []
        if specs:
            packaged = {r.table_name for r in packages.select("table_name").distinct().collect()}
            feeds = {name: {s: spec for s, spec in specs.items() if spec.table == name and s in packaged} for name in WAREHOUSE_KEYS}
            changes = [self._apply(name, packages, loads, folder) for name, loads in feeds.items()]
        self._finish(number, now, cutoff, folder, changes)
        return number

    def _apply(self, name: str, packages: DataFrame, specs: dict[str, SourceLoad], folder: str) -> tuple:
        """Merge the new records of a table's sources into the buckets that they fall in."""
        key = list(WAREHOUSE_KEYS[name])
        n_rows = next((t.n_rows for r in reversed(self.runs) for t in r.tables if t.name == name), 0)
        if not specs:
            return name, folder, [], 0, 0, n_rows
        feeds = {}
        for source, spec in specs.items():
            typed = materialize(typed_source_records(packages, source, spec=spec))
            write_table(typed.filter(~non_null_keys(typed, key)).drop("_order"), f"{folder}/keyless/{source}")
            feeds[source] = materialize(latest_rows(typed, spec))
        keys = reduce(DataFrame.unionByName, [rows.select(*key) for rows in feeds.values()])
        touched = {r.bucket for r in keys.select(_bucket(name).alias("bucket")).distinct().collect()}
        before = after = self.table(name, touched)
        for source, rows in feeds.items():
            if name == "heroes_dict":
                owned = [c for c in specs[source].columns if c not in key]
                after = merge_partial_columns(after, rows, key, owned, HEROES_DICT_COLUMNS)
            else:
                after = upsert_by_key(after, rows, key)
        part = self._write(name, after.select(*before.columns), f"{folder}/{name}")
        written = self._read(_schema(name), [f"{part[1]}/bucket={b}" for b in part[2]])
        counts = change_counts(before, written, key, name).first()
        return (*part, counts.inserted, counts.updated, n_rows + counts.inserted)


def package_arrivals(spark: SparkSession, arrivals: list[tuple[_dt.datetime, DataFrame]], sources: DataFrame, jobs: DataFrame,
                     folder: str) -> DataFrame:
    """Package responses as they arrive, run after run; returns the package store after the last run.

    ``arrivals`` gives the time of each run and the responses it finds.
    """
    warehouse = StandingWarehouse(spark, folder)
    for now, responses in arrivals:
        warehouse.add(responses, sources, jobs, now)
    return warehouse.packages().drop("batch_end_time")


def refresh_on_arrival(spark: SparkSession, arrivals: list[tuple[_dt.datetime, DataFrame]], sources: DataFrame, jobs: DataFrame,
                       store: DataFrame, tables: dict[str, DataFrame], specs: dict[str, SourceLoad], folder: str) -> DataFrame:
    """Refresh a warehouse run after run, starting from ``store`` and ``tables``.

    Returns what each run did to each table: ``run, table_name, inserted, updated, n_rows``.
    """
    warehouse = StandingWarehouse(spark, folder)
    warehouse.start(store.select(*STORE_COLUMNS), tables)
    for now, responses in arrivals:
        warehouse.add(responses, sources, jobs, now, specs=specs)
    changes = spark.read.schema(RUNS).parquet(f"{folder}/runs").filter(F.col("run") != BEFORE).select("run", F.explode("tables").alias("t"))
    return changes.select("run", F.col("t.name").alias("table_name"), "t.inserted", "t.updated", "t.n_rows")
