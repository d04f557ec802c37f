"""A filter of fixed size for 64-bit hashes, to leave most rows out before a join."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_filter(df: DataFrame, column: str, size: int) -> Broadcast:
    """A broadcast bit table of ``2**size`` bits holding the hashes in ``column``.

    Its size does not depend on the number of hashes. The more there are, the
    more other hashes pass, so what passes must still be joined.
    """
    spot = F.col(column).bitwiseAND(F.lit(2**size - 1))
    words = df.select(F.shiftright(spot, 6).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
    held = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(2 ** (size - 6), np.uint64)
    table[held["word"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)
    return df.sparkSession.sparkContext.broadcast(table)


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the table; none that is in it is left out."""
    spot = hashes & np.uint64(64 * len(table) - 1)
    return table[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63)) & np.uint64(1) == 1
