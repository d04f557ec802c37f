"""Broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Configuration tables (sources, mappings) hold a handful of rows.
CONFIG_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = CONFIG_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` for a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
