"""Warehouse loads: typed, one-row-per-key tables from the package store.

Each load reads the packages of one source, keeps the object elements of
packages that are JSON arrays, converts the mapped fields, drops records
whose key converts to NULL, and keeps per key the last record in load order
(load_date, job_id, package_number, uid, position; NULLs first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.operators.keys import combine_feeds, latest_per_key, non_null_keys
from arenaflow.operators.mapping import typed_columns
from arenaflow.operators.store import ordered_records, unread_packages
from arenaflow.plans.common import job_context
from arenaflow.session import materialize, write_table
from arenaflow.specs import HEROES_DICT_COLUMNS, LOADS, SourceLoad


def typed_source_records(store: DataFrame, source: str, tz: str = "UTC", spec: SourceLoad | None = None) -> DataFrame:
    """Typed rows of every object record of ``source``, with their load ``_order``."""
    spec = spec or LOADS[source]
    packages = store.filter(F.col("table_name") == source)
    recs = ordered_records(packages).filter(J.is_object(F.col("rec")))
    return recs.select(*typed_columns(F.col("rec"), spec, tz), "_order")


def load_source(store: DataFrame, source: str, tz: str = "UTC", key: tuple[str, ...] | None = None,
                spec: SourceLoad | None = None) -> DataFrame:
    """The warehouse rows ``source`` gives: one per key, the last record in load order winning whole.

    ``spec`` defaults to the library's load of ``source``; the refresh passes
    the one the declarative field mapping gives.
    """
    spec = spec or LOADS[source]
    return latest_rows(typed_source_records(store, source, tz, spec), spec, key)


def latest_rows(typed: DataFrame, spec: SourceLoad, key: tuple[str, ...] | None = None) -> DataFrame:
    """From typed records with ``_order``: one row per non-NULL key, the last in load order."""
    key_cols = list(key or spec.key)
    keyed = typed.filter(non_null_keys(typed, key_cols))
    values = [c for c in spec.columns if c not in key_cols]
    return latest_per_key(keyed, key_cols, "_order", values).select(*spec.columns)


def load_heroes_dict_from(store: DataFrame) -> DataFrame:
    """heroes_dict from both hero feeds; each feed owns its columns, so load order does not matter."""
    return combine_feeds(load_source(store, "heroes"), load_source(store, "hero_stats"), ["hero_id"], HEROES_DICT_COLUMNS)


def _load_job(spark: SparkSession, data_dir: str, source: str, table: str, out_dir: str | None,
              tz: str = "UTC", key: tuple[str, ...] | None = None) -> DataFrame:
    """Write ``table`` from the stored packages of ``source``, and its keyless records to ``<table>_rejects``.

    Packages that cannot be read are listed in ``<table>_unread_packages``.

    The records are converted once into compact typed rows and materialized;
    the table and the rejects both start from them.
    """
    ctx = job_context(spark, data_dir, f"load_{table}", out_dir)
    spec = LOADS[source]
    packages = ctx.tables.stored_packages
    write_table(unread_packages(packages.filter(F.col("table_name") == source)), ctx.path(f"{table}_unread_packages"))
    typed = materialize(typed_source_records(packages, source, tz, spec))
    write_table(typed.filter(~non_null_keys(typed, list(key or spec.key))).drop("_order"), ctx.path(f"{table}_rejects"))
    return write_table(latest_rows(typed, spec, key), ctx.path(table))


def load_teams_dict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """teams_dict: one row per team id from stored team packages."""
    return _load_job(spark, data_dir, "teams", "teams_dict", out_dir)


def load_pro_players_dict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """pro_players_dict: one row per account id; team ids naming no team are kept."""
    return _load_job(spark, data_dir, "pro_players", "pro_players_dict", out_dir)


def load_leagues_dict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """leagues_dict: one row per league id."""
    return _load_job(spark, data_dir, "leagues", "leagues_dict", out_dir)


def load_heroes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hero-owned columns of heroes_dict, from the heroes feed."""
    return _load_job(spark, data_dir, "heroes", "heroes_dict_heroes", out_dir)


def load_hero_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The statistics columns of heroes_dict, from the hero statistics feed."""
    return _load_job(spark, data_dir, "hero_stats", "heroes_dict_stats", out_dir)


def load_pro_matches_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None, tz: str = "UTC") -> DataFrame:
    """pro_matches_fact: one row per match, the epoch start time converted in time zone ``tz``."""
    return _load_job(spark, data_dir, "pro_matches", "pro_matches_fact", out_dir, tz=tz)


def load_matches_dim(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """matches_dim: one row per match, with the draft as JSON text and the advantage series."""
    return _load_job(spark, data_dir, "matches", "matches_dim", out_dir)


def load_pro_players_heroes_dim(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, key: tuple[str, ...] | None = None
) -> DataFrame:
    """pro_players_heroes_dim: one row per (account_id, hero_id); ``key=("account_id",)`` gives the declared key."""
    return _load_job(spark, data_dir, "pro_players_heroes", "pro_players_heroes_dim", out_dir, key=key)


def load_heroes_matchups_dim(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, key: tuple[str, ...] | None = None
) -> DataFrame:
    """heroes_matchups_dim: one row per (requested hero, opponent hero)."""
    return _load_job(spark, data_dir, "heroes_matchups", "heroes_matchups_dim", out_dir, key=key)


def load_heroes_dict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """heroes_dict from both hero feeds under one key."""
    ctx = job_context(spark, data_dir, "load_heroes_dict", out_dir)
    return write_table(load_heroes_dict_from(ctx.tables.stored_packages), ctx.path("heroes_dict"))
