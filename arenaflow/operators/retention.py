"""Retention of the package store."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def retention_cutoff(as_of: _dt.date, days: int) -> _dt.datetime:
    """Midnight starting the day ``as_of - days``."""
    day = as_of - _dt.timedelta(days=days)
    return _dt.datetime(day.year, day.month, day.day)


def expire_packages(store: DataFrame, as_of: _dt.date, days: int = 60) -> DataFrame:
    """Keep packages loaded on or after the cutoff, and those without a load date.

    Every job and source is judged by its own load date; jobs are never purged.
    The predicate is a plain column filter, so it reaches the Parquet scan.
    """
    cutoff = F.lit(retention_cutoff(as_of, days).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return store.filter(F.col("load_date").isNull() | (F.col("load_date") >= cutoff))
